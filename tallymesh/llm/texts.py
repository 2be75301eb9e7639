"""Text batches stored as flat arrays, for vectorized byte- and word-level work on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

Span = tuple[int, int]

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_TERM_TRANSLATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()
_WHITESPACE_BYTES = b" \t\n\v\f\r"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Small enough that a chunk's working arrays fit in the CPU cache.
_CHUNK_BYTES = 1 << 19
# An odd multiplier, and its inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class Texts:
    """Concatenated UTF-8 texts: text ``i`` is ``raw[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, raw: bytes, bounds: np.ndarray):
        self.raw, self.bounds = raw, bounds
        self.octets = np.frombuffer(raw, np.uint8)

    @classmethod
    def of(cls, array: pa.Array) -> "Texts":
        """Build a batch from an Arrow string or binary array that contains no nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        raw = data[int(bounds[0]) : int(bounds[-1])].to_pybytes() if data else b""
        return cls(raw, bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.raw[self.bounds[index] : self.bounds[index + 1]]

    def as_terms(self) -> "Texts":
        """Return a copy with A-Z lowercased and non-term bytes blanked, preserving offsets."""
        return Texts(self.raw.translate(_TERM_TRANSLATION_TABLE), self.bounds)


class Words:
    """The words in a batch of texts, delimited by ASCII whitespace.

    Word ``w`` is the bytes ``starts[w]:ends[w]``; text ``i`` has the words ``first[i]:first[i+1]``.
    For custom tokenization, ``word_mask`` marks the bytes that belong to words, and
    ``split_offsets`` lists additional word starts.
    """

    def __init__(
        self,
        texts: Texts,
        word_mask: np.ndarray | None = None,
        split_offsets: Sequence[int] = (),
    ):
        self.texts = texts
        if word_mask is None:
            word_mask = (texts.octets != 0x20) & (
                (texts.octets < 0x09) | (texts.octets > 0x0D)
            )
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[texts.bounds] = continues_word[
            np.asarray(split_offsets, int)
        ] = False
        self.starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        self.ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hashes_from(self.starts)

    def hashes_from(self, starts: np.ndarray) -> np.ndarray:
        """Hash each word's suffix from its offset in ``starts``, by summing hashed 8-byte parts."""
        raw = self.texts.raw
        uint64_view = np.ndarray(len(raw), "<u8", raw + bytes(8), strides=1)
        n_parts = (self.ends - starts + 7) >> 3
        first_part = np.cumsum(n_parts) - n_parts
        relative_offsets = 8 * (
            np.arange(n_parts.sum()) - np.repeat(first_part, n_parts)
        )
        offsets = np.repeat(starts, n_parts) + relative_offsets
        widths = np.minimum(np.repeat(self.ends, n_parts) - offsets, 8)
        parts = uint64_view[offsets] << (64 - 8 * widths).view(np.uint64)
        return np.add.reduceat(
            mix64(parts ^ (relative_offsets + widths).view(np.uint64) * _HASH_BASE),
            first_part,
        )

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array. Assumes only ASCII whitespace separates them."""
        bounds = np.append(0, np.cumsum(self.ends - self.starts))
        buffers = (
            None,
            pa.py_buffer(bounds),
            pa.py_buffer(self.texts.raw.translate(None, _WHITESPACE_BYTES)),
        )
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and 64-bit rolling hash of each ``size``-word window in a text."""
        prefix_sums, inverse_powers = self._polynomial
        n = max(len(self) - size + 1, 0)
        window_starts = np.flatnonzero(self.owners[:n] == self.owners[size - 1 :])
        return (
            window_starts,
            ((prefix_sums[size:] - prefix_sums[:n]) * inverse_powers[:n])[
                window_starts
            ],
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        return (
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]),
            inverse_powers,
        )

    def code_point_spans(self, index: int, spans: Iterable[Span]) -> list[Span]:
        """Convert sorted, disjoint word ranges of one text to code point spans in that text."""
        first = self.first[index]
        prev_byte_offset = self.texts.bounds[index]
        char_offset = 0
        boundaries = []
        for start, end in spans:
            for byte_offset in (self.starts[first + start], self.ends[first + end - 1]):
                char_offset += len(
                    self.texts.raw[prev_byte_offset:byte_offset].decode()
                )
                boundaries.append(char_offset)
                prev_byte_offset = byte_offset
        return list(zip(boundaries[::2], boundaries[1::2]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint ranges."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_utf8_bytes(text: Column) -> Column:
    """Encode text as UTF-8 for UDF input, mapping null to empty and malformed bytes to U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit(""))).cast("binary")


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices that split an array into chunks of whole texts, about ``_CHUNK_BYTES`` each."""
    return slices_by_size(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose size exceeds ``limit`` by at most the last item."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def batch_by_size(
    items: Iterable, size_of: Callable[..., int], size: int
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each once its total reaches ``size``."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += size_of(item)
        if total >= size:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def map_texts(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    result_type: str,
    *extra_columns: Column
) -> Column:
    """Apply ``function`` as an Arrow UDF to size-bounded :class:`Texts` chunks of ``text``.

    It also receives the matching values of ``extra_columns``. No other column leaves the JVM.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_arrays = batch.flatten()
            for chunk in chunk_slices(texts):
                yield function(
                    Texts.of(texts[chunk]), *(values[chunk] for values in extra_arrays)
                )

    use_small_batches(spark)
    # Marked nondeterministic so that Spark does not re-evaluate the UDF in each filter on its result.
    text_udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    return text_udf(F.struct(to_utf8_bytes(F.col("text")), *extra_columns))


def remove_spans(text: bytes, spans: list[Span]) -> bytes:
    """Remove sorted, disjoint code point ``spans`` from a text, leaving the rest unchanged."""
    if not spans:
        return text
    decoded = text.decode()
    boundaries = [0, *(offset for span in spans for offset in span), len(decoded)]
    return "".join(
        decoded[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    ).encode()
