"""Word segmentation and Unicode character classification for text in any script."""

import unicodedata
from functools import cached_property

import numpy as np

from tallymesh.llm.texts import Texts, Words, concat_ranges

# Character class bit flags. Whitespace has no flag set.
LOWER, UPPER, CASELESS, UNSPACED, DIGIT, FULL_STOP, PUNCTUATION, SYMBOL = (
    1 << n for n in range(8)
)
LETTER = LOWER | UPPER | CASELESS | UNSPACED
MARK = FULL_STOP | PUNCTUATION | SYMBOL

# Unicode name prefixes of scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
    "TIBETAN",
)
# Unicode name suffixes of sentence-ending punctuation.
_SENTENCE_MARKS = ("FULL STOP", "QUESTION MARK", "EXCLAMATION MARK", "DANDA")
_ASCII_PUNCTUATION = ",;:'\"()-"
_ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"

# Runs longer than _LONGEST_WORD are not real words and are split every _PIECE_CHARACTERS.
_LONGEST_WORD, _PIECE_CHARACTERS = 80, 8


class Segments(Words):
    """Words delimited by Unicode whitespace, falling back to character n-grams without it.

    Runs in an unspaced script are split into character bigrams, which approximate its word length.
    Any other overlong run is split into longer fragments, each flagged in ``is_fragment``.
    ``kinds`` holds the character class for each byte of the texts.
    """

    def __init__(self, texts: Texts):
        self.kinds = _classify_chars(texts)
        self._continues = texts.octets & 0xC0 == 0x80
        split_offsets = self._pair_cuts(texts)
        super().__init__(texts, self.kinds > 0, split_offsets)
        fragment_starts = self._fragment_starts()
        if len(fragment_starts):
            super().__init__(
                texts, self.kinds > 0, np.append(split_offsets, fragment_starts)
            )
        self.is_fragment = np.zeros(len(self), bool)
        self.is_fragment[np.searchsorted(self.starts, fragment_starts)] = True

    @cached_property
    def last_characters(self) -> list[np.ndarray]:
        """Byte offsets of each segment's last three characters, last first, clamped to its start."""
        char_starts, offsets = [], self.ends
        for _ in range(3):
            offsets = np.maximum(offsets - 1, self.starts)
            mid_char_indices = np.flatnonzero(self._continues[offsets])
            while len(mid_char_indices):
                offsets[mid_char_indices] -= 1
                mid_char_indices = mid_char_indices[
                    self._continues[offsets[mid_char_indices]]
                ]
            char_starts.append(offsets)
        return char_starts

    @cached_property
    def ending_hashes(self) -> np.ndarray:
        """A 64-bit hash of the last three characters of each segment."""
        return self.hashes_from(self.last_characters[-1])

    def _pair_cuts(self, texts: Texts) -> np.ndarray:
        """Return split offsets before each bigram of an unspaced run and any word that follows."""
        unspaced_offsets = np.flatnonzero(self.kinds == UNSPACED)
        char_starts = unspaced_offsets[~self._continues[unspaced_offsets]]
        is_run_start = (self.kinds[char_starts - 1] != UNSPACED) | np.isin(
            char_starts, texts.bounds
        )
        indices = np.arange(len(char_starts))
        run_positions = indices - np.maximum.accumulate(indices * is_run_start)
        next_offsets = unspaced_offsets[unspaced_offsets + 1 < len(self.kinds)] + 1
        next_offsets = next_offsets[self.kinds[next_offsets] & (UNSPACED | MARK) == 0]
        return np.append(char_starts[run_positions % 2 == 0], next_offsets)

    def _fragment_starts(self) -> np.ndarray:
        sizes = self.ends - self.starts
        starts = self.starts[sizes > _LONGEST_WORD]
        sizes = sizes[sizes > _LONGEST_WORD]
        offsets = concat_ranges(starts, sizes)
        offsets = offsets[~self._continues[offsets]]
        first_chars = np.searchsorted(offsets, starts)
        lengths = np.diff(first_chars, append=len(offsets))
        is_fragment_start = (
            concat_ranges(np.zeros_like(first_chars), lengths) % _PIECE_CHARACTERS == 0
        )
        return offsets[is_fragment_start & np.repeat(lengths > _LONGEST_WORD, lengths)]


def character_kind(character: str) -> int:
    """Return the class flag for a character. Combining marks and joiners count as letters."""
    category = unicodedata.category(character)
    name = unicodedata.name(character, "")
    if character.isspace() or character == _ZERO_WIDTH_SPACE:
        return 0
    if category[0] in "LM" or category == "Cf":
        case_flag = {"Ll": LOWER, "Lu": UPPER, "Lt": UPPER}.get(category, CASELESS)
        return UNSPACED if name.startswith(_UNSPACED_SCRIPTS) else case_flag
    if category[0] == "N":
        return DIGIT
    if category[0] != "P":
        return SYMBOL
    if name.endswith(_SENTENCE_MARKS):
        return FULL_STOP
    return (
        PUNCTUATION
        if character in _ASCII_PUNCTUATION or not character.isascii()
        else SYMBOL
    )


def _classify_chars(texts: Texts) -> np.ndarray:
    ascii_kinds = bytes(character_kind(chr(byte)) for byte in range(128)).ljust(256)
    kinds = np.frombuffer(bytearray(texts.raw.translate(ascii_kinds)), np.uint8)
    non_ascii = np.flatnonzero(texts.octets > 0x7F)
    code_points = np.frombuffer(
        texts.octets[non_ascii].tobytes().decode().encode("utf-32-le"), np.int32
    )
    lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        character_kind(chr(code_point)) for code_point in distinct_code_points
    ]
    kinds[non_ascii] = np.repeat(
        lookup[code_points], 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
    )
    return kinds
