"""Group near-duplicates by the Hamming distance of their SimHash fingerprints (Charikar, 2002).

Two fingerprints within a given distance share a bit-flipped variant halfway between them. Each
distinct fingerprint therefore emits all variants within half that distance, and candidates are
bucketed by variant. Fingerprints are deduplicated first, which bounds each bucket by the size of
one Hamming ball regardless of corpus size.
"""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymesh.llm.frames import document_key, one_row_per_key, materialize_and_release
from tallymesh.llm.texts import Texts, map_texts
from tallymesh.operators.graph.components import connected_components
from tallymesh.plans.joins import join_group_summary

FINGERPRINT_BITS = 64
# Larger distances need a Hamming ball of radius 3, or 43,745 variants per fingerprint.
MAX_DISTANCE = 4

_SHINGLE_BATCH_SIZE = 1 << 15


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``doc_id``, signed 64-bit ``fingerprint`` and ``component_id`` of each row.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's word
    shingles, after ASCII lowercasing. A text shorter than a shingle counts as one shingle. Null,
    empty or blank text has fingerprint zero, which is matched like any other. Fingerprints are
    linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component.

    Each row is grouped by its own full text, without truncation, even if its id is duplicated or
    null. A group with only null ids has a null ``component_id``.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    grouped = _group_fingerprints(fingerprints, max_distance)
    labels = join_group_summary(
        grouped.drop("first"), _group_representatives(grouped), ["group"], "n_prints"
    )
    labels = labels.select(
        "fingerprint", "n", F.col("first.document.doc_id").alias("component_id")
    )
    return join_group_summary(fingerprints, labels, ["fingerprint"], "n").select(
        "document.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per :func:`simhash_groups` group, choosing the smallest id.

    Null ids sort last. Ties between rows with the same id and text are broken arbitrarily.
    """
    representatives = _group_representatives(
        _group_fingerprints(_compute_fingerprints(docs, shingle_words), max_distance)
    )
    return one_row_per_key(
        docs,
        document_key(),
        materialize_and_release(representatives.select("first.document")),
    )


def hamming_ball_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``src, dst`` edges connecting distinct ``fingerprint`` values within ``max_distance``.

    Among the fingerprints that share a variant, one within ``max_distance // 2`` of that variant is
    within ``max_distance`` of all the others. Linking them to it gives the same connected
    components as emitting every matching pair.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {MAX_DISTANCE} bits.")
    flip_masks = F.split(
        F.lit(",".join(map(str, _bit_flip_masks((max_distance + 1) // 2)))), ","
    )
    variants = fingerprints.select(
        "fingerprint", F.explode(flip_masks.cast("array<bigint>")).alias("flip")
    ).selectExpr("fingerprint ^ flip AS variant", "flip")
    fingerprint = F.expr("variant ^ flip")
    hub_candidate = F.when(F.bit_count("flip") <= max_distance // 2, fingerprint)
    candidate_edges = variants.select(
        F.min(hub_candidate).over(Window.partitionBy("variant")).alias("src"),
        fingerprint.alias("dst"),
    )
    return candidate_edges.filter(
        F.expr("bit_count(src ^ dst)").between(1, max_distance)
    ).distinct()


def _bit_flip_masks(radius: int) -> list[int]:
    """Return every signed 64-bit mask with at most ``radius`` bits set."""
    bit_combinations = (
        itertools.combinations(range(FINGERPRINT_BITS), n) for n in range(radius + 1)
    )
    masks = [
        sum(1 << bit for bit in bits)
        for bits in itertools.chain.from_iterable(bit_combinations)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = map_texts(
        docs.sparkSession, partial(_simhash_texts, size=shingle_words), "BIGINT"
    )
    return materialize_and_release(
        docs.select(document_key().alias("document"), fingerprint.alias("fingerprint"))
    )


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its row count ``n``, ``first`` row and ``group``."""
    sort_key = F.struct(
        F.col("document.doc_id").isNull().alias("has_no_id"), "document"
    )
    distinct = materialize_and_release(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )
    components = connected_components(
        materialize_and_release(hamming_ball_edges(distinct, max_distance))
    )
    return materialize_and_release(
        distinct.join(components, F.col("fingerprint") == F.col("id"), "left").select(
            "fingerprint",
            "first",
            "n",
            F.coalesce("component", "fingerprint").alias("group"),
        )
    )


def _group_representatives(grouped: DataFrame) -> DataFrame:
    return grouped.groupBy("group").agg(
        F.min("first").alias("first"), F.count("*").alias("n_prints")
    )


def _simhash_texts(texts: Texts, size: int) -> pa.Array:
    fingerprints = b"".join(
        _simhash_words(texts[i].lower().split(), size) for i in range(len(texts))
    )
    return pa.array(np.frombuffer(fingerprints, ">i8").astype(np.int64))


def _simhash_words(words: list[bytes], size: int) -> bytes:
    shifted = (
        itertools.islice(words, offset, None) for offset in range(min(size, len(words)))
    )
    digests = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), itertools.repeat(42)
    )
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while batch := b"".join(itertools.islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return np.packbits(bit_votes > 0).tobytes()
