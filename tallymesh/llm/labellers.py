"""Heuristic labelling functions that vote on whether a text is good prose or junk, in any script.

They overlap by design: most junk triggers several, and their agreement is used to estimate the
accuracy of each.
"""

from typing import NamedTuple

import numpy as np

from tallymesh.llm.segments import (
    FULL_STOP,
    LETTER,
    LOWER,
    MARK,
    SYMBOL,
    UNSPACED,
    UPPER,
    Segments,
)
from tallymesh.llm.texts import Words, mix64

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Detect repeats within chunks of this many words, so text length does not inflate the repeat rate.
_CHUNK_WORDS = 256


class LabellingFunction(NamedTuple):
    """A threshold rule on the fraction of a text's words with a trait from :func:`word_traits`.

    It votes junk at or beyond the ``junk`` threshold and good at or beyond the ``good`` threshold.
    It abstains between the two, and on texts with fewer than ``min_words`` words.
    """

    trait: str
    good: float
    junk: float
    min_words: int


LABELLING_FUNCTIONS = (
    LabellingFunction("has_symbol", good=0.1, junk=0.3, min_words=3),
    LabellingFunction("has_no_letter", good=0.15, junk=0.3, min_words=8),
    LabellingFunction("ends_in_marks", good=0.1, junk=0.4, min_words=3),
    LabellingFunction("is_shouted", good=0.2, junk=0.5, min_words=4),
    LabellingFunction("repeats_last_word", good=0.1, junk=0.3, min_words=8),
    LabellingFunction("repeats_recent_word", good=0.2, junk=0.35, min_words=12),
    LabellingFunction("repeats_phrase", good=0.25, junk=0.5, min_words=12),
    LabellingFunction("repeats_characters", good=0.7, junk=0.9, min_words=60),
    LabellingFunction("is_plain", good=0.55, junk=0.45, min_words=40),
    LabellingFunction("is_short_and_plain", good=0.08, junk=0.03, min_words=40),
    LabellingFunction("ends_sentence", good=0.02, junk=0.01, min_words=100),
    LabellingFunction("is_fragment", good=0.1, junk=0.6, min_words=12),
)


def compute_votes(
    words: Segments, traits: dict[str, np.ndarray] | None = None
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labelling function."""
    traits = traits or word_traits(words)
    columns = []
    for trait, good, junk, min_words in LABELLING_FUNCTIONS:
        junk_score = (mean_by_text(words, traits[trait]) - good) / (junk - good)
        vote = np.select([junk_score <= 0, junk_score >= 1], [GOOD, JUNK], ABSTAIN)
        columns.append(np.where(words.counts >= min_words, vote, ABSTAIN))
    return np.column_stack(columns).astype(np.int8)


def word_traits(words: Segments) -> dict[str, np.ndarray]:
    """Map each trait name to a boolean mask over the words, or the n-grams used in their place."""
    char_flags = np.bitwise_or.reduceat(words.kinds, words.starts)
    last, second_last, third_last = words.last_characters
    ends_in_marks = (last > words.starts) & (words.kinds[last] & MARK > 0)
    ends_in_marks &= words.kinds[second_last] & MARK > 0
    # In scripts that do not separate words with spaces, a space marks a sentence boundary.
    is_boundary = (words.kinds[last] == UNSPACED) & (
        words.ends != np.roll(words.starts, -1)
    )
    is_boundary[words.first[1:][words.counts > 0] - 1] = False
    is_plain = (char_flags | LETTER == LETTER) & ~words.is_fragment
    return {
        "has_symbol": char_flags & SYMBOL > 0,
        "has_no_letter": char_flags & LETTER == 0,
        "ends_in_marks": ends_in_marks,
        "is_shouted": (char_flags & (UPPER | LOWER) == UPPER)
        & (second_last > words.starts),
        "repeats_last_word": _repeats_within(words, 1),
        "repeats_recent_word": _repeats_within(words, 3),
        "repeats_phrase": _is_repeat_in_chunk(words, *words.windows(3)),
        "repeats_characters": _is_repeat_in_chunk(
            words, np.arange(len(words)), words.ending_hashes
        ),
        "is_plain": is_plain,
        "is_short_and_plain": is_plain & (third_last == words.starts),
        "ends_sentence": ((words.kinds[last] == FULL_STOP) & ~ends_in_marks)
        | is_boundary,
        "is_fragment": words.is_fragment,
    }


def mean_by_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Average per-word values over each text, returning 0 for texts without words."""
    sums = np.zeros(len(words.counts))
    non_empty = words.counts > 0
    sums[non_empty] = np.add.reduceat(values, words.first[:-1][non_empty], dtype=float)
    return sums / np.maximum(words.counts, 1)


def _repeats_within(words: Words, max_lag: int) -> np.ndarray:
    keys = words.hashes + words.owners.view(np.uint64)
    is_repeat = np.zeros(len(words), bool)
    for lag in range(1, max_lag + 1):
        is_repeat[lag:] |= keys[lag:] == keys[:-lag]
    return is_repeat


def _is_repeat_in_chunk(
    words: Words, positions: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Flag the words at ``positions`` whose hash occurred earlier in the same chunk of the text."""
    offset = (positions - words.first[words.owners[positions]]) % _CHUNK_WORDS
    # Pack the chunk start, 24 hash bits and the offset into one key so a single sort is enough.
    keys = np.sort(
        (positions - offset) << 32 | (mix64(hashes) >> 40).view(np.int64) << 8 | offset
    )
    duplicates = keys[1:][keys[1:] >> 8 == keys[:-1] >> 8]
    is_repeat = np.zeros(len(words), bool)
    is_repeat[(duplicates >> 32) + (duplicates & 0xFF)] = True
    return is_repeat
