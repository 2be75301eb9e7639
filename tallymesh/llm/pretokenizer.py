r"""Pre-tokenize texts for byte-level BPE without using a regular expression.

The resulting pieces, which BPE encodes separately, are the matches of this pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The pattern is implemented as a small finite automaton over character classes. Each code point maps
to a state transition function. Function composition is associative, so all states can be computed
with a vectorized prefix scan (Hillis and Steele, 1986). Whether a piece starts at a code point
depends only on the previous, current and next states.
"""

import itertools
import sys
import unicodedata
from types import SimpleNamespace

import numpy as np

from tallymesh.llm.texts import Texts

# Character classes. LETTER and above are letters; the last four appear in contractions.
OTHER, DIGIT, SPACE, OTHER_SPACE, APOSTROPHE, LETTER, S_T_M_D, R_V, E, L = CLASSES = (
    range(10)
)
# Automaton states after reading a code point. QUOTE is an apostrophe that starts a piece, QUOTE_RV
# and QUOTE_L are partial contractions, and SUFFIX is the last letter of a contraction.
START, WORD, NUMBER, SYMBOLS, BLANK, WHITE, QUOTE, QUOTE_RV, QUOTE_L, SUFFIX = (
    STATES
) = range(10)

# The code points with Unicode's White_Space property.
_WHITE_SPACE = "9-D 20 85 A0 1680 2000-200A 2028-2029 202F 205F 3000"
# Letters and numbers added in Unicode 15.0 to 16.0, which Python's unicodedata may not include.
_RECENT_LETTERS = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 1123F-11240
    11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 11F02 11F04-11F10 11F12-11F33
    1342F 13441-13446 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1B132 1B155 1DF25-1DF2A 1E030-1E06D
    1E4D0-1E4EB 1E5D0-1E5ED 1E5F0 2EBF0-2EE5D 31350-323AF
"""
_RECENT_NUMBERS = """
    10D40-10D49 116D0-116E3 11BF0-11BF9 11F50-11F59 16130-16139 16D70-16D79 1CCF0-1CCF9 1D2C0-1D2D3
    1E4F0-1E4F9 1E5F1-1E5FA
"""


def build_tables() -> SimpleNamespace:
    """Build the lookup tables for :func:`piece_bounds`, about 1 MB in total.

    Each transition function gets an integer id. Constant functions come first, with ids equal to
    their target states, so a completed scan contains the states themselves.
    """
    class_transitions = [
        tuple(_next_state(state, char_class) for state in STATES)
        for char_class in CLASSES
    ]
    transitions = list(
        dict.fromkeys([(state,) * len(STATES) for state in STATES] + class_transitions)
    )
    for transition in transitions:
        transitions += sorted(
            {_compose_transitions(transition, step) for step in class_transitions}
            - set(transitions)
        )
    transition_ids = {transition: i for i, transition in enumerate(transitions)}
    composed = np.zeros((256, 256), np.uint8)
    for first, second in itertools.product(transitions, repeat=2):
        composed[transition_ids[first], transition_ids[second]] = transition_ids[
            _compose_transitions(first, second)
        ]
    return SimpleNamespace(
        functions=np.array(
            [transition_ids[step] for step in class_transitions], np.uint8
        )[_build_char_classes()],
        composed=composed.ravel(),
        starts=np.array(
            [_starts_piece(*triple) for triple in itertools.product(STATES, repeat=3)]
        ),
    )


def piece_bounds(tables: SimpleNamespace, texts: Texts) -> np.ndarray:
    """Return the start byte offset of each piece, followed by the end offset of the last piece."""
    code_points = np.frombuffer(texts.raw.decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero(texts.octets >> 6 != 0b10)
    text_bounds = np.unique(np.searchsorted(byte_offsets, texts.bounds))
    first_chars = text_bounds[:-1]
    last_chars = text_bounds[1:] - 1

    states = tables.functions.take(code_points)
    states[first_chars] = tables.composed.take(START << 8 | states[first_chars])
    stride = 1
    # A state depends only on the last few code points, so the scan converges in three iterations.
    while states.max(initial=0) >= len(STATES):
        pairs = states[:-stride].astype(np.uint16) << 8 | states[stride:]
        states[stride:] = tables.composed.take(pairs)
        stride *= 2

    prev_states = np.roll(states, 1).astype(np.uint16)
    next_states = np.roll(states, -1)
    prev_states[first_chars], next_states[last_chars] = START, START
    is_piece_start = tables.starts.take(
        (prev_states * len(STATES) + states) * len(STATES) + next_states
    )
    return np.append(byte_offsets.take(np.flatnonzero(is_piece_start)), len(texts.raw))


def _next_state(state: int, char_class: int) -> int:
    if (state, char_class) in ((QUOTE, S_T_M_D), (QUOTE_RV, E), (QUOTE_L, L)):
        return SUFFIX
    if char_class >= LETTER:
        return {(QUOTE, R_V): QUOTE_RV, (QUOTE, L): QUOTE_L}.get(
            (state, char_class), WORD
        )
    if char_class == APOSTROPHE:
        return SYMBOLS if state in (SYMBOLS, QUOTE, BLANK) else QUOTE
    return {OTHER: SYMBOLS, DIGIT: NUMBER, SPACE: BLANK, OTHER_SPACE: WHITE}[char_class]


def _starts_piece(prev_state: int, state: int, next_state: int) -> bool:
    """Return whether a piece starts at ``state``. Positions outside the text have state START."""
    if state in (BLANK, WHITE):
        return prev_state not in (BLANK, WHITE) or next_state not in (
            BLANK,
            WHITE,
            START,
        )
    if state in (QUOTE_RV, QUOTE_L):
        return next_state != SUFFIX
    same_piece_predecessors = {
        WORD: (WORD, BLANK, QUOTE_RV, QUOTE_L),
        NUMBER: (NUMBER, BLANK),
        SYMBOLS: (SYMBOLS, BLANK, QUOTE),
        SUFFIX: STATES,
    }
    return prev_state not in same_piece_predecessors.get(state, ())


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _build_char_classes() -> np.ndarray:
    """Build an array that maps every code point to its character class."""
    categories = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    major_categories = np.frombuffer(categories.encode(), "S1")[::2]
    classes = np.select(
        [major_categories == b"L", major_categories == b"N"], [LETTER, DIGIT], OTHER
    )
    range_overrides = {
        LETTER: _RECENT_LETTERS,
        DIGIT: _RECENT_NUMBERS,
        OTHER_SPACE: _WHITE_SPACE,
    }
    for char_class, ranges in range_overrides.items():
        for bounds in (item.split("-") for item in ranges.split()):
            classes[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = char_class
    char_overrides = {
        SPACE: " ",
        APOSTROPHE: "'",
        S_T_M_D: "stmd",
        R_V: "rv",
        E: "e",
        L: "l",
    }
    for char_class, characters in char_overrides.items():
        classes[list(map(ord, characters))] = char_class
    return classes
