"""Read text, CSV and Parquet records, and write output directories."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallymesh import settings
from tallymesh.functions.numbers import finite_or_null
from tallymesh.plans.scratch import materialize
from tallymesh.sources.filesystem import FileSystem, replacing

FORMATS = ("text", "csv", "parquet")

# Strict CSV field formats. Spark's casts alone would also accept "NaN", " 1", "1d" and "2025".
_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = rf"{_DATE} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"

_FIELD = r'(?:(?:"[^"]*+")++|[^",]*+)'
_MALFORMED_COLUMN = "_misshapen"
# Empty field prepended to each line, since the parser strips U+FEFF from the first one it reads.
_LEADING_COLUMN = "_lead"
# Spark's CSV parser fails the whole task on a line with more fields than this.
_PARSER_MAX_FIELDS = 20_480
# By default Spark lists each subdirectory in its own task, whose overhead exceeds the listing cost.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_log = logging.getLogger(__name__)


def read_records(
    spark: SparkSession,
    path: str,
    format: str,
    schema: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Read records from a file or directory.

    Text input returns ``file_name`` and ``line``. Parquet input uses ``schema`` if provided. CSV
    input requires a ``schema`` and returns the records that :func:`parse_csv` accepts; rejected
    lines are written with their reason to the ``quarantine`` directory, if provided.

    A byte order mark in a file's first three bytes is stripped. Any other U+FEFF, even one that
    directly follows the BOM, is preserved as data.
    """
    if format not in FORMATS:
        raise ValueError(
            f"Unknown format {format!r}; expected one of {', '.join(FORMATS)}."
        )
    if format == "parquet":
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if format == "csv" and not schema:
        raise ValueError("CSV input needs a declared schema.")
    with settings.unless_set(
        spark, _LISTING_PARALLELISM_KEY, str(settings.shuffle_partitions(spark))
    ):
        lines = select_lines_with_file_name(
            spark.read.text(path, recursiveFileLookup=True)
        )
    if format == "text":
        return lines
    parsed = parse_csv(lines, schema)
    if quarantine:
        parsed = materialize(_nullify_accepted_text(parsed))
        quarantine_rejected(parsed.drop("record"), quarantine)
    return parsed.filter(F.col("reason").isNull()).select("record.*")


def select_lines_with_file_name(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line`` from a batch or streaming text source."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def parse_csv(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each ``line`` into a typed ``record`` and a rejection ``reason`` (null if valid).

    Whitespace is not trimmed, and empty fields, quoted or not, are null. Lines are parsed from text
    because the CSV file reader skips blank lines silently, and every line must be accounted for.
    """
    fields = StructType.fromDDL(schema).fields
    # explode() stops downstream filters from being pushed below the parser and re-evaluating it.
    split_df = lines.withColumn(
        "_pieces", F.explode(F.array(_split_csv_fields(fields)))
    )

    reason = F.when(F.coalesce("line", F.lit("")) == "", "blank")
    is_malformed = F.expr(f"_pieces IS NULL OR _pieces.{_MALFORMED_COLUMN} IS NOT NULL")
    reason = reason.when(is_malformed, "field_count")
    values = []
    for field in fields:
        text = F.nullif(F.col("_pieces")[field.name], F.lit(""))
        value = _try_cast(text, field.dataType)
        reason = reason.when(text.isNotNull() & value.isNull(), f"bad_{field.name}")
        values.append(value.alias(field.name))
    return split_df.select(
        *lines.columns, F.struct(*values).alias("record"), reason.alias("reason")
    )


def _split_csv_fields(fields: Sequence[StructField]) -> Column:
    """Split ``line`` into string fields, or return null if it could crash the CSV parser."""
    names = [_LEADING_COLUMN, *(field.name for field in fields), _MALFORMED_COLUMN]
    is_well_formed = F.col("line").rlike(rf"\A{','.join([_FIELD] * len(fields))}\z")
    prefixed = F.concat(F.lit(","), "line")
    safe_line = F.when(
        (F.octet_length(prefixed) < _PARSER_MAX_FIELDS) | is_well_formed, prefixed
    )
    options = {"escape": '"', "columnNameOfCorruptRecord": _MALFORMED_COLUMN}
    return F.from_csv(
        safe_line, ", ".join(f"`{name}` STRING" for name in names), options
    )


def _try_cast(text: Column, data_type: DataType) -> Column:
    """Strictly cast a string column to ``data_type``, returning null for invalid values."""

    def cast_if_matches(pattern: str) -> Column:
        return F.when(text.rlike(rf"\A{pattern}\z"), text).try_cast(data_type)

    if isinstance(data_type, IntegralType):
        return cast_if_matches(_INTEGER)
    if isinstance(data_type, FractionalType):
        return finite_or_null(cast_if_matches(_DECIMAL))
    if isinstance(data_type, DateType):
        return cast_if_matches(_DATE)
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return cast_if_matches(_TIMESTAMP)
    return text.try_cast(data_type)


def quarantine_rejected(df: DataFrame, quarantine: str, **metrics: Column) -> Row:
    """Write rows with a rejection ``reason`` to the quarantine directory and log their count.

    Returns ``n_rejected`` and the given ``metrics``, computed over all rows in the same pass.
    """
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    observed_df = df.observe(
        observation, F.count("reason").alias("n_rejected"), *metric_cols
    )
    overwrite_parquet(observed_df.filter(F.col("reason").isNotNull()), quarantine)
    stats = Row(**observation.get)
    _log.info("Set %d rows aside in %s", stats.n_rejected, quarantine)
    return stats


def aggregate_accepted(
    df: DataFrame, keys: Sequence[str], aggregations: Sequence[Column], quarantine: str
) -> DataFrame:
    """Aggregate valid lines by ``keys`` and write rejected lines to the ``quarantine`` directory.

    The raw files are scanned once without caching: each rejected line forms its own group in the
    aggregation, and the small result is then split into valid and rejected rows.
    """
    is_rejected = F.col("reason").isNotNull()
    rejection_cols = ["file_name", "line", "reason", "_number"]
    aggregated_df = materialize(
        _nullify_accepted_text(df)
        .withColumn("_number", F.when(is_rejected, F.monotonically_increasing_id()))
        .groupBy(*keys, *rejection_cols)
        .agg(*aggregations)
    )
    quarantine_rejected(aggregated_df.select("file_name", "line", "reason"), quarantine)
    return aggregated_df.filter(~is_rejected).drop(*rejection_cols)


def _nullify_accepted_text(df: DataFrame) -> DataFrame:
    is_rejected = F.col("reason").isNotNull()
    return df.withColumns(
        {c: F.when(is_rejected, F.col(c)) for c in ("file_name", "line")}
    )


def overwrite_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet to ``path``, replacing any existing or partial output, and read it back."""
    with replacing(df.sparkSession, path) as write_path:
        df.write.partitionBy(*partition_by).parquet(write_path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def validate_disjoint_paths(
    spark: SparkSession, inputs: Iterable[str], outputs: Iterable[str]
) -> None:
    """Raise ``ValueError`` if an output path contains, or is inside, an input or another output."""

    def normalize_path(path: str) -> str:
        return FileSystem(spark, path).qualified(path).rstrip("/") + "/"

    seen_paths = [normalize_path(path) for path in inputs]
    for output in map(normalize_path, outputs):
        for other in seen_paths:
            if output.startswith(other) or other.startswith(output):
                raise ValueError(f"The output folder {output} overlaps {other}.")
        seen_paths.append(output)
