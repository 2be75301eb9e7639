"""Predefined corpus queries, each applying one operator to a full table in a data directory.

When an operator returns texts or long lists, the query reports their SHA-256 digests instead, which
is enough to compare two runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymesh.llm import bpe, mixing, secret_scan, warc, whitening
from tallymesh.llm.decontamination import find_contamination
from tallymesh.llm.frames import WHITESPACE, document_key, materialize_and_release
from tallymesh.llm.lexical_search import search_documents
from tallymesh.llm.lines import dedup_lines
from tallymesh.llm.moments import QuantizationGrid
from tallymesh.llm.neighbours import nearest_neighbours
from tallymesh.llm.quality import score_quality, train_quality_model
from tallymesh.llm.simhash import simhash_groups
from tallymesh.llm.substrings import dedup_substrings
from tallymesh.plans.scratch import new_folder
from tallymesh.sources.tables import table_path


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir`` with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def load_multilingual_ranks(tokenizer_dir: str | None = None) -> bpe.Ranks:
    """Load the multilingual BPE vocabulary from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("Name the folder of tokenizer files, or set TOKENIZER_DIR.")
    return bpe.load_ranks(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, and read the records back."""
    archive_dir = new_folder(spark, "archives")
    warc.archive_pages(load_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of contaminated words and a digest of the matched item ids."""
    docs, items = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(load_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate passages and a digest of the rest."""
    stripped = F.btrim("kept_text", F.lit(WHITESPACE))
    single_spaced = F.regexp_replace(stripped, r"[ \t-\r]{2,}|[\t-\r]", " ")
    return dedup_substrings(load_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", _sha256(single_spaced).alias("kept_sha256")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return bpe.encode_texts(
        docs, load_multilingual_ranks(), ["token_ids", "decoded"]
    ).select(
        "doc_id",
        _count("token_ids").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id that is a multiple of 100."""
    vectors = load_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus and return each document's score and keep flag."""
    docs = load_corpus_table(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_model(docs))
    return scored.select("doc_id", "quality", F.col("is_good").alias("keep"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's rule-based secrets, and list all spans including the model's."""
    docs = load_corpus_table(spark, data_dir, "documents")
    model = secret_scan.train_secret_model(secret_scan.build_labelled_samples(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    rule_kinds = "assign", "access", "hex"
    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in rule_kinds),
        _sha256(format_spans(filter_by_kind(*rule_kinds))).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of lines found in 10+ documents and a digest of the rest."""
    return dedup_lines(load_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        _sha256(F.col("kept_text")).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document in a mix with round-robin source weights 5, 2, 1."""
    docs = materialize_and_release(
        load_corpus_table(spark, data_dir, "documents").select(
            "doc_id",
            "source",
            mixing.word_count().alias("size"),
            document_key().alias("document"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    sizes = mixing.source_sizes(docs, F.col("size"))
    weights = mixing.assign_round_robin_weights(sizes, [5, 2, 1])
    rates = mixing.repetition_rates(sizes, weights, share=1, max_repeats=3)
    n_copies = F.count("copy")
    return (
        mixing.mix_sources(docs, rates, key=F.col("document"), keep_unused=True)
        .groupBy("row", "doc_id", "size", "source_size", "target")
        .agg((n_copies * F.col("size")).alias("taken"), n_copies.alias("n_copies"))
        .drop("row")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding and project it onto eight whitened components.

    The quantization grid has a step of 1/1024 and a large offset from the origin, which exposes
    fits that do not centre the data first. Values that overflow 64 bits when quantized are treated
    as non-finite. ``deviation`` is the exact squared distance from the mean times ``n`` squared, or
    null if that overflows 64 bits, as happens with millions of vectors. ``wide_deviation`` is the
    same value with up to 38 digits.
    """
    vectors = load_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    model = whitening.fit_whitening(
        vectors, n_components=8, grid=QuantizationGrid(1024, offset=100_000)
    )
    whitened = materialize_and_release(
        whitening.whiten(vectors, model).drop("embedding")
    )
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    deviation = F.col("deviation")
    return whitened.select("vec_id", deviation, F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.moments.n).cast("long").alias("n"),
        F.when(deviation <= 2**63 - 1, deviation.cast("long")).alias("deviation"),
        F.col("col").alias("whitened"),
        explained[F.col("pos")].alias("explained"),
        F.lit(whitening.identity_error(whitened, model)).alias("identity_error"),
        deviation.alias("wide_deviation"),
    )


def best_matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    docs, items = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search_documents(docs, items, k=10)


def _count(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)
