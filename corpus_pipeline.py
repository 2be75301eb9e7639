"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last preserve their input columns, including
any extra ones. Every stage accepts an empty DataFrame, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymesh.llm.bpe import encode_texts
from tallymesh.llm.decontamination import drop_contaminated
from tallymesh.llm.frames import WHITESPACE, materialize_and_release, text_or_empty
from tallymesh.llm.lines import drop_common_lines
from tallymesh.llm.quality import drop_low_quality, train_quality_model
from tallymesh.llm.queries import load_corpus_table, load_multilingual_ranks
from tallymesh.llm.simhash import drop_near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``docs`` and drop low-quality, null and blank texts."""
    return drop_low_quality(docs, train_quality_model(docs))


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and recompute ``n_chars``.

    Rows are dropped if their text is null or only whitespace remains. A text with ten or more
    copies is therefore dropped entirely, since all of its lines are common.
    """
    stripped_df = drop_common_lines(docs, min_documents=10)
    # Drop rows with explode, since a row filter would reassemble each text a second time.
    non_blank_text = F.filter(
        F.array("text"), lambda text: text.rlike(f"[^{WHITESPACE}]")
    )
    non_blank_df = stripped_df.withColumn("text", F.explode(non_blank_text))
    return non_blank_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the row with the smallest id per group.

    Null, empty and blank texts count as duplicates of each other, as do repeated rows.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts have no overlap and are kept. Duplicate rows get the same result.
    """
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` and a round-trip check. Null texts yield no tokens."""
    return encode_texts(
        docs, load_multilingual_ranks(), ["token_ids", "decoded"]
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == text_or_empty().cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_common_lines),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir), spent=[docs])
    return docs
