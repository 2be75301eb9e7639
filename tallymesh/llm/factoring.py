"""Relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010) of one block against another."""

import bisect
import itertools
from collections.abc import Callable, Iterator

from tallymesh.llm.texts import Span, merge_spans


def find_copied_spans(
    target: bytes, reference: bytes, min_words: int, same_offset: bool
) -> list[Span]:
    """Return the target's word ranges covered by runs of ``min_words`` also in the reference.

    Factors of at least ``min_words`` match directly. A run can also straddle one factor boundary,
    but never two, since a greedy factor that starts inside the run extends at least to its end.
    Only the windows crossing each boundary therefore need an extra check.

    Set ``same_offset`` when both blocks start at the same position in a document. A run then
    counts only if it starts earlier in the reference than in the target.
    """
    target_symbols, reference_symbols = _encode_as_symbols(
        target.split(), reference.split()
    )

    def occurs(start: int, end: int) -> bool:
        return (
            reference_symbols.find(
                target_symbols[start:end], 0, end - 1 if same_offset else None
            )
            >= 0
        )

    spans, prev_start = [], 0
    for start, end in greedy_factors(len(target_symbols), occurs):
        if end - start >= min_words and occurs(start, end):
            spans.append((start, end))
        window_starts = range(
            max(prev_start, start - min_words + 1), min(start, end - min_words + 1)
        )
        spans += [
            (pos, pos + min_words)
            for pos in window_starts
            if occurs(pos, pos + min_words)
        ]
        prev_start = start
    return merge_spans(spans)


def greedy_factors(length: int, occurs: Callable[[int, int], bool]) -> Iterator[Span]:
    """Factorize a sequence left to right into longest matches, falling back to single literals."""
    start = 0
    while start < length:
        step = 1
        while start + step < length and occurs(start, min(start + 2 * step, length)):
            step *= 2
        end = min(start + step, length)
        if candidate_ends := range(end + 1, min(start + 2 * step, length)):
            end += bisect.bisect(
                candidate_ends, False, key=lambda stop: not occurs(start, stop)
            )
        yield start, end
        start = end


def _encode_as_symbols(target: list[bytes], reference: list[bytes]) -> tuple[str, str]:
    """Encode both lists as one character per word, mapping words not in the target to NUL."""
    symbols = dict(zip(target, map(chr, itertools.count(1))))
    unknown = itertools.repeat("\0")
    return "".join(map(symbols.get, target)), "".join(
        map(symbols.get, reference, unknown)
    )
