"""Upsample and downsample documents so that each source reaches its target share of the corpus.

A source's repetition rate is its target divided by its token count. Each document is emitted
``floor(rate)`` times, plus once more with probability equal to the rate's fractional part. Sampling
is hash-based, so reruns and task retries emit identical rows. There may be as many sources as web
hosts, so the source table is never collected, and is broadcast only if its measured size is small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymesh import settings
from tallymesh.functions.numbers import is_finite, uniform
from tallymesh.llm.frames import (
    WHITESPACE,
    document_key,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
    with_lookup_column,
)
from tallymesh.plans.joins import join_null_safe
from tallymesh.plans.running import with_position, with_running_total
from tallymesh.plans.scratch import materialize, measure


def word_count() -> Column:
    """Count the words in the ``text`` column, split on ASCII whitespace. Null counts as 0."""
    normalized = text_or_empty()
    for char in WHITESPACE.replace(" ", ""):
        normalized = F.replace(normalized, F.lit(char), F.lit(" "))
    return F.size(F.array_remove(F.split(normalized, " "), "")).cast("long")


def source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum ``size`` (word count by default) into ``source_size`` per ``source``, including null.

    Null and negative sizes count as 0. Duplicate rows are counted each time.
    """
    return materialize(
        docs.groupBy("source").agg(
            F.sum(_size_or_word_count(size)).alias("source_size")
        )
    )


def assign_round_robin_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` round-robin from ``cycle``, in code point order, null last."""
    is_large = sizes.count() > settings.rows_per_task(sizes.sparkSession)
    numbered = with_position(
        sizes, [], [F.asc_nulls_last("source")], "place", sliced=is_large
    )
    cycle_idx = ((F.col("place") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", F.lit(list(map(float, cycle)))[cycle_idx].alias("weight")
    )


def repetition_rates(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Add each source's token ``target`` and ``rate`` to the output of :func:`source_sizes`.

    The budget, ``share`` times the total token count, is allocated in proportion to ``weight``.
    Each target is capped at ``max_repeats`` times the source's size, and the excess is
    redistributed among the other sources in the same way. If every source is capped, the mix is
    smaller than requested. A source that is empty, or whose weight is missing, non-finite or not
    positive, gets a target and rate of 0. If a source has several weights, the largest is used.
    """
    if not (share >= 0 and 0 < max_repeats < float("inf")):
        raise ValueError(
            "share must not be negative, and max_repeats must be finite and above 0."
        )
    valid_weights = weights.filter(is_finite("weight") & (F.col("weight") > 0))
    valid_weights = valid_weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources, metrics = measure(
        join_null_safe(
            sizes.select("source", "source_size"), valid_weights, ["source"], "left"
        )
        .fillna(0.0, ["weight"])
        .withColumn("ceiling", float(max_repeats) * F.col("source_size")),
        n=F.count("*"),
        n_tokens=F.sum("source_size"),
    )
    is_large = metrics.n > settings.rows_per_task(sizes.sparkSession)
    tokens_per_weight = _tokens_per_weight(
        sources.filter("weight > 0"), share * (metrics.n_tokens or 0), is_large
    )
    target = F.least("ceiling", tokens_per_weight * F.col("weight"))
    rate = F.when(target == 0, 0.0).when(target == F.col("ceiling"), float(max_repeats))
    rate = rate.otherwise(target / F.col("source_size"))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    key: Column | None = None,
    keep_unused: bool = False,
) -> DataFrame:
    """Resample rows at their source's rate, adding a zero-based ``copy`` index.

    Also adds ``source_size``, ``target`` and ``rate`` from :func:`repetition_rates`. Sampling of
    the fractional copy is determined by ``seed`` and ``key`` (by default the id and full text), so
    duplicate rows get the same outcome. Null, empty and very long texts and null ids are sampled
    like any others. Rows whose source has no rate are never sampled. With ``keep_unused``, each
    unsampled row is returned once, with a null ``copy``.
    """
    temp_col = unused_column_name(docs)
    rate_struct = F.struct("source_size", "target", "rate")
    with_rates = with_lookup_column(
        docs, temp_col, F.col("source"), rates.select("source", rate_struct)
    )
    with_rates = with_struct_fields(with_rates, F.col(temp_col)).drop(temp_col)
    rate = F.col("rate")
    draw = uniform(document_key() if key is None else key, seed=seed)
    n_copies = (F.floor(rate) + (draw < rate % 1).cast("long")).cast("int")
    copies = F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1))
    return with_rates.withColumn(
        "copy", (F.explode_outer if keep_unused else F.explode)(copies)
    )


def mix_report(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    key: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Summarize per source what :func:`mix_sources` would sample, without copying any text.

    Returns ``source_size, target, rate`` along with ``n_documents``, ``n_unused`` (documents not
    sampled), ``n_copies`` and ``taken`` (tokens sampled). ``spread`` is the standard deviation of
    ``taken`` across seeds, assuming unique keys; it is large when a few long documents dominate.
    Sizes are computed as in :func:`source_sizes`. A source without a rate has null rate columns and
    contributes no tokens.
    """
    key = document_key() if key is None else key
    doc_sizes = docs.select(
        "source", _size_or_word_count(size).alias("size"), key.alias("document")
    )
    is_first = F.coalesce("copy", F.lit(0)) == 0
    probability = F.col("rate") % 1
    variance = F.when(is_first, probability * (1 - probability) * F.pow("size", 2))
    return (
        mix_sources(doc_sizes, rates, seed, F.col("document"), keep_unused=True)
        .groupBy("source", "source_size", "target", "rate")
        .agg(
            F.count_if(is_first).alias("n_documents"),
            F.count_if(F.isnull("copy")).alias("n_unused"),
            F.count("copy").alias("n_copies"),
            F.sum(F.when(F.isnull("copy"), 0).otherwise(F.col("size"))).alias("taken"),
            F.sqrt(F.coalesce(F.sum(variance), F.lit(0.0))).alias("spread"),
        )
    )


def _size_or_word_count(size: Column | None) -> Column:
    return F.greatest(word_count() if size is None else size, F.lit(0)).cast("long")


def _tokens_per_weight(sources: DataFrame, budget: float, sliced: bool) -> float:
    """Compute the tokens per unit of weight after redistributing all excess (water-filling).

    Sources reach their caps in a known order, so no iteration is needed. For each prefix of that
    order, assume its sources are capped and split the remaining budget among the rest. A wrong
    prefix underestimates the result, so the maximum is the answer.
    """
    cap_level = F.col("ceiling") / F.col("weight")
    asc_order = [cap_level, "source"]
    desc_order = [cap_level.desc(), F.desc("source")]
    sources = with_running_total(sources, [], asc_order, "ceiling", "filled", sliced)
    sources = with_running_total(
        sources, [], desc_order, "weight", "open_weight", sliced
    )
    level = (budget - (F.col("filled") - F.col("ceiling"))) / F.col("open_weight")
    return sources.agg(F.max(level)).first()[0] or 0.0
