"""Set similarity join to find sources that contact nearly the same destinations.

A prefix filter (Bayardo et al. 2007) generates candidate pairs with no false negatives, and each
candidate is then verified exactly against its full destination sets. Join keys combine several of
a source's rarer destinations, so a popular destination such as a shared DNS resolver generates no
candidates but still counts toward the similarity. Sources with identical sets are deduplicated to
one representative before the search and expanded again afterward.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymesh.functions import ipv4
from tallymesh.operators.pairs.network import address_links
from tallymesh.plans.joins import (
    HotKeys,
    join_group_summary,
    join_in_blocks,
    materialize_with_hot_keys,
)
from tallymesh.plans.running import with_position
from tallymesh.plans.scratch import materialize

# These settings trade off the number of join keys against the number of candidates. They do not
# affect the result as long as _SHARED_PER_BUCKET >= _DESTINATIONS_PER_KEY.
_DESTINATIONS_PER_KEY = 3
_SHARED_PER_BUCKET = 4


def approx_similar_sources(
    flows: DataFrame, threshold: float = 0.6, min_targets: int = 5
) -> DataFrame:
    """Find sources ``ip_a < ip_b`` whose destination sets have Jaccard ``similarity >= threshold``.

    Every such pair of sources with at least ``min_targets`` destinations each is returned.
    """
    edges = materialize(address_links(flows).drop("n"))
    sources = materialize(
        _source_signatures(edges).filter(F.col("size") >= min_targets)
    )
    distinct_sets, hot_sources = materialize_with_hot_keys(
        sources.groupBy("digest", "size", "bits").agg(
            F.min("src").alias("src"), F.count("*").alias("n")
        ),
        ["src"],
        "size",
    )
    set_elements = hot_sources.join(
        edges, distinct_sets.select("src", "size", "bits"), ["src"]
    )
    candidates = _candidates(
        _rank_by_rarity(set_elements, edges, hot_sources), threshold
    )
    matches = _verify_candidates(materialize(candidates), edges).filter(
        F.col("similarity") >= threshold
    )
    pairs = matches.union(distinct_sets.filter("n > 1").selectExpr("src", "src", "1D"))
    representatives = distinct_sets.selectExpr("digest", "n", "src AS first")
    source_mapping = materialize(
        join_group_summary(sources, representatives, ["digest"], "n").select(
            "first", "src"
        )
    )
    for side in "ab":
        pairs = join_in_blocks(
            materialize(pairs), source_mapping.toDF(side, f"src_{side}"), [side]
        )
    return pairs.filter("a <> b OR src_a < src_b").select(
        ipv4.to_dotted_quad(F.least("src_a", "src_b")).alias("ip_a"),
        ipv4.to_dotted_quad(F.greatest("src_a", "src_b")).alias("ip_b"),
        "similarity",
    )


def _source_signatures(edges: DataFrame) -> DataFrame:
    """Return each source's set ``size``, 128-bit ``digest`` and 64-bit hash bitmap ``bits``."""
    digest_halves = (
        F.bit_xor(F.xxhash64(F.lit(half), "dst")).alias(half)
        for half in ("high", "low")
    )
    digest = F.struct(*digest_halves).alias("digest")
    bitmap = F.expr("bit_or(shiftleft(1L, hash(dst) & 63))").alias("bits")
    return edges.groupBy("src").agg(F.count("*").alias("size"), digest, bitmap)


def _jaccard(overlap: Column, size_a: str = "size_a", size_b: str = "size_b") -> Column:
    return overlap / (F.col(size_a) + F.col(size_b) - overlap)


def _verify_candidates(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each candidate's exact ``similarity`` by looking up the smaller set in the larger."""
    return (
        join_in_blocks(candidates, edges.toDF("a", "dst"), ["a"])
        .join(edges.toDF("b", "dst"), ["b", "dst"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(_jaccard(F.count("*")).alias("similarity"))
        .drop("size_a", "size_b")
    )


def _rank_by_rarity(
    set_elements: DataFrame, edges: DataFrame, hot_sources: HotKeys
) -> DataFrame:
    """Add each destination's ``position`` in its source's set, ordered by ascending frequency."""
    dst_frequencies = edges.groupBy("dst").agg(F.count("*").alias("n_sources"))
    set_elements = join_group_summary(
        set_elements, dst_frequencies, ["dst"], "n_sources"
    )
    return with_position(
        set_elements,
        ["src"],
        ["n_sources", "dst"],
        "position",
        sliced=bool(hot_sources),
    )


def _candidates(ranked: DataFrame, threshold: float) -> DataFrame:
    """Return distinct candidate pairs ``a, b`` with their set sizes, the smaller set first."""
    keys = materialize(_keys(_prefix_filter_keys(ranked, threshold)))
    # The smaller set's overlap bound must meet the threshold against a set at least as large.
    smaller_set_keys = keys.filter(_jaccard(F.col("most"), "size", "size") >= threshold)
    # Each bit set in only one bitmap implies at least one destination that is not shared.
    bitmap_overlap_bound = F.expr(
        "(size_a + size_b - bit_count(bits_a ^ bits_b)) div 2"
    )
    return (
        join_in_blocks(
            smaller_set_keys.toDF("key", "a", "size_a", "bits_a", "most_a"),
            keys.toDF("key", "b", "size_b", "bits_b", "most_b"),
            ["key"],
        )
        .filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(
            _jaccard(F.least("most_a", "most_b", bitmap_overlap_bound)) >= threshold
        )
        .select("a", "size_a", "b", "size_b")
        .distinct()
    )


def _prefix_filter_keys(ranked: DataFrame, threshold: float) -> DataFrame:
    """Bucket each source's rarest destinations so that similar sources share a join key.

    Each overlap range ``[fewest, 2 * fewest)``, where ``fewest`` is a power of two, has its own
    buckets. By the pigeonhole principle, one ``bucket`` must contain a full key among the
    ``n_required`` rarest destinations that two sets share. All other shared destinations come later
    in both sets, so a destination's position gives an upper bound on the overlap (``most``).
    """
    min_overlaps = F.expr(
        "transform(sequence(1, length(bin(size))), n -> shiftleft(1L, n - 1))"
    )
    n_buckets = F.expr(f"greatest(fewest div {_SHARED_PER_BUCKET}, 1)")
    n_required = F.least("fewest", (_DESTINATIONS_PER_KEY - 1) * n_buckets + 1)
    max_overlap = F.least(
        "size", 2 * F.col("fewest") - 1, n_required + F.col("size") - F.col("position")
    )
    return (
        ranked.filter("n_sources > 1")
        .withColumn("fewest", F.explode(min_overlaps))
        .withColumns(
            {"bucket": F.pmod(F.xxhash64("dst"), n_buckets), "most": max_overlap}
        )
        .filter("most >= fewest")
        .filter(F.col("most") / F.col("size") >= threshold)
    )


def _keys(prefixes: DataFrame) -> DataFrame:
    """Generate a join ``key`` for each combination of destinations within a bucket.

    Each key carries the overlap bound ``most`` of its last destination. Larger sets use more
    buckets rather than larger ones, so the number of keys grows linearly with set size.
    """
    keys = (
        prefixes.groupBy("src", "size", "bits", "fewest", "bucket")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "dst", "most"))).alias(
                "choices"
            )
        )
        .withColumn("key", F.col("fewest"))
    )
    for n_chosen in range(1, _DESTINATIONS_PER_KEY + 1):
        # If the minimum overlap is too small to fill a key, pad by repeating the last destination.
        remaining_choices = f"if(fewest > {n_chosen}, slice(choices, i + 2, size(choices)), array(chosen))"
        keys = (
            keys.selectExpr("*", "posexplode(choices) AS (i, chosen)")
            .withColumns(
                {"key": F.xxhash64("key", "chosen.dst"), "most": F.col("chosen.most")}
            )
            .withColumn("choices", F.expr(remaining_choices))
            .drop("i", "chosen")
        )
    return keys.select("key", "src", "size", "bits", "most")
