"""Small test corpora and helpers. All texts are synthetic."""

import hashlib
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import create_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r "),
    (9004, "one"),
    (9005, "\nÉté İ ǅ \u00a0\u2003\u0085 日本語 🙂\x00\x1c 'LL\r\n"),
    (9006, "the very same row"),
    (9006, "the very same row"),
    (9006, "another text under that id"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "x" * 70_000),
    (2**63 - 1, "the largest id"),
]

# Column names that the operators use internally, in upper or lower case, and one that needs quoting.
CONFLICTING_COLUMNS = [
    "_work0",
    "_WORK1",
    "key",
    "value",
    "n",
    "document",
    "position",
    "block",
    "a.b",
]


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate uniformly sampled words, some of them non-ASCII or longer than eight bytes."""
    stems = "w", "Wort", "été", "unusuallylongword"
    word_ids = (rng.randrange(vocab_size) for _ in range(n_words))
    return " ".join(f"{stems[n % len(stems)]}{n}" for n in word_ids)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame of (id, text) rows, plus ``CONFLICTING_COLUMNS``."""
    extra_columns = (F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return (
        create_df(spark, DOCS_SCHEMA, rows).repartition(3).select("*", *extra_columns)
    )


def collect_and_check_passthrough(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns``, asserting that :func:`create_documents_df`'s extra columns are intact."""
    rows = result.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    return [tuple(row[name] for name in columns) for row in rows]


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that no node in the physical plan runs Python."""
    assert not any(node in plan(df) for node in ("Python", "InPandas", "InArrow"))
