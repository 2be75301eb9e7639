"""Byte-level byte-pair encoding (BPE) and decoding using a token rank table."""

import base64
from array import array
from collections.abc import Sequence
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymesh.llm.frames import with_struct_fields
from tallymesh.llm.merging import (
    MAX_TOKENS,
    Ranks,
    build_merge_tables,
    merge_pairs,
    merge_pairs_batch,
)
from tallymesh.llm.pretokenizer import build_tables, piece_bounds
from tallymesh.llm.texts import Texts, map_texts, struct_array, use_small_batches

_MAX_CACHED_PIECES = 400_000
_SHORT_PIECE_BYTES = 48
_COLUMN_TYPES = {
    "token_ids": "ARRAY<INT>",
    "token_offsets": "ARRAY<INT>",
    "decoded": "BINARY",
}


def load_ranks(path: str) -> Ranks:
    """Load token ranks from a local file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        entries = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_texts(
    docs: DataFrame,
    ranks: Ranks,
    columns: Sequence[str] = ("token_ids", "token_offsets"),
) -> DataFrame:
    """Tokenize the full ``text`` of each row and add the requested ``columns``.

    ``token_ids`` holds the token ranks and ``token_offsets`` their UTF-8 byte offsets in the text.
    ``decoded`` matches the output of :func:`decode_tokens`, but is computed in the same pass.

    Text is split into pieces by :mod:`tallymesh.llm.pretokenizer`; there are no special tokens.
    Null or empty text yields no tokens, and malformed UTF-8 is read as U+FFFD. Rows are encoded
    independently, with no shuffle. Encoding a piece of n bytes takes O(n log n) time.
    """
    spark = docs.sparkSession
    vocabulary = _build_vocabulary(ranks)
    model = SimpleNamespace(
        ranks=ranks,
        vocabulary=vocabulary,
        sizes=pc.binary_length(vocabulary).fill_null(0).to_numpy(),
        tables=build_tables(),
        joins=build_merge_tables(ranks),
    )
    # Each task deserializes its own copy of this empty cache.
    encode = partial(_encode_batch, spark.sparkContext.broadcast(model), columns, {})
    schema = ", ".join(f"{name} {_COLUMN_TYPES[name]}" for name in columns)
    return with_struct_fields(docs, map_texts(spark, encode, schema))


def decode_tokens(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    Null ids and null arrays decode to empty bytes. An id missing from ``ranks`` raises an error.
    """
    spark = encoded_df.sparkSession
    use_small_batches(spark)
    broadcast_vocabulary = spark.sparkContext.broadcast(_build_vocabulary(ranks))

    def decode(ids: pa.Array) -> pa.Array:
        return _decode_batch(broadcast_vocabulary.value, ids)

    ids = F.coalesce("token_ids", F.array().cast("array<int>"))
    return encoded_df.withColumn("decoded", F.arrow_udf(decode, "BINARY")(ids))


def _build_vocabulary(ranks: Ranks) -> pa.BinaryArray:
    """Validate the ranks and return the tokens indexed by id, with null for unused ids."""
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError("The table needs a rank for each of the 256 single bytes.")
    if not 0 <= min(ranks.values()) <= max(ranks.values()) < MAX_TOKENS:
        raise ValueError(f"Ranks must be from 0 to {MAX_TOKENS - 1}.")
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def _encode_batch(
    shared: Broadcast, columns: Sequence[str], cache: dict[bytes, bytes], texts: Texts
) -> pa.StructArray:
    model = shared.value
    pieces = _to_binary_array(
        texts.raw, piece_bounds(model.tables, texts)
    ).dictionary_encode()
    packed = _encode_pieces(model, cache, pieces.dictionary.to_numpy(False).tolist())
    ids = np.frombuffer(
        Texts.of(pa.array(packed, pa.large_binary()).take(pieces.indices)).raw, "i"
    )
    sizes = model.sizes.take(ids)
    starts = np.cumsum(sizes) - sizes
    first_token = np.searchsorted(starts, texts.bounds).astype(np.int32)
    outputs = {"token_ids": pa.ListArray.from_arrays(first_token, ids)}
    if "token_offsets" in columns:
        offsets = starts - np.repeat(texts.bounds[:-1], np.diff(first_token))
        outputs["token_offsets"] = pa.ListArray.from_arrays(
            first_token, offsets.astype(np.int32)
        )
    if "decoded" in columns:
        outputs["decoded"] = _decode_batch(model.vocabulary, outputs["token_ids"])
    return struct_array(**{name: outputs[name] for name in columns})


def _encode_pieces(
    model: SimpleNamespace, cache: dict[bytes, bytes], pieces: list[bytes]
) -> list[bytes]:
    """Return each piece's token ids as packed int32 values, caching results for short pieces."""
    packed = list(map(cache.get, pieces))
    ranks = model.ranks
    if len(cache) >= _MAX_CACHED_PIECES:
        cache.clear()
    cache_misses = [i for i, cached in enumerate(packed) if cached is None]
    short = [pieces[i] for i in cache_misses if len(pieces[i]) <= _SHORT_PIECE_BYTES]
    ids, bounds = merge_pairs_batch(
        Texts.of(pa.array(short, pa.large_binary())), model.joins
    )
    cache.update(
        zip(
            short,
            _to_binary_array(ids.tobytes(), bounds * ids.itemsize).to_numpy(False),
        )
    )
    # A piece that is in the vocabulary encodes as one token, even if no merge sequence produces it.
    cache.update(
        (piece, array("i", [ranks[piece]]).tobytes())
        for piece in short
        if piece in ranks
    )
    for i in cache_misses:
        packed[i] = (
            cache.get(pieces[i]) or array("i", merge_pairs(pieces[i], ranks)).tobytes()
        )
    return packed


def _decode_batch(vocabulary: pa.BinaryArray, ids: pa.ListArray) -> pa.BinaryArray:
    tokens = vocabulary.take(ids.flatten())
    if tokens.null_count > ids.flatten().null_count:
        raise IndexError("A token id is not in the table of ranks.")
    concatenated = Texts.of(tokens.fill_null(b""))
    first_token = ids.offsets.to_numpy()
    return _to_binary_array(
        concatenated.raw, concatenated.bounds[first_token - first_token[0]]
    )


def _to_binary_array(raw: bytes, bounds: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(raw)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
