"""Tests for reading record files and publishing output directories and stores."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tallymesh.queries import pairs
from tallymesh.sources.files import (
    read_records,
    validate_disjoint_paths,
    overwrite_parquet,
)
from tallymesh.sources.filesystem import FileSystem
from tallymesh.sources.tables import MEASUREMENT_SCHEMA
from tests.support.rows import assert_same_rows, timestamp_at


def test_every_csv_line_is_parsed_or_quarantined_with_reason(spark, tmp_path):
    # The malformed lines are synthetic test data.
    reason_by_invalid_line = {
        "": "blank",
        "a,b,": "field_count",
        "a,b,,1,": "field_count",
        "," * 30_000: "field_count",
        "site,metric,measured_at,val": "bad_measured_at",
        "a,b,2025-02-30 00:00:00,1": "bad_measured_at",
        "a,b,,NaN": "bad_val",
        "a,b,, 1": "bad_val",
    }
    valid_lines = ['"x, ""y"" ",rtt ,2025-03-09 02:30:00,-2.5e1', '"",,,']
    (tmp_path / "in.csv").write_text("\n".join([*reason_by_invalid_line, *valid_lines]))
    quarantine_path = str(tmp_path / "quarantine")
    records_df = read_records(
        spark, str(tmp_path / "in.csv"), "csv", MEASUREMENT_SCHEMA, quarantine_path
    )
    assert_same_rows(
        records_df,
        [('x, "y" ', "rtt ", datetime(2025, 3, 9, 2, 30), -25.0), [None] * 4],
    )
    assert_same_rows(
        spark.read.parquet(quarantine_path).select("line", "reason"),
        reason_by_invalid_line.items(),
    )


@pytest.mark.parametrize(
    ("format", "message"), [("csv", "schema"), ("xml", "Unknown format")]
)
def test_rejects_missing_schema_or_unknown_format(spark, tmp_path, format, message):
    with pytest.raises(ValueError, match=message):
        read_records(spark, str(tmp_path), format)


@pytest.mark.parametrize(
    "outputs", [["in"], ["in/below"], ["."], ["out", "out/../out"]]
)
def test_rejects_outputs_overlapping_inputs_or_each_other(spark, tmp_path, outputs):
    validate_disjoint_paths(spark, [f"{tmp_path}/in"], [f"{tmp_path}/in2"])
    with pytest.raises(ValueError, match="overlaps"):
        validate_disjoint_paths(
            spark, [f"{tmp_path}/in"], [f"{tmp_path}/{name}" for name in outputs]
        )


def test_overwrite_replaces_output_only_on_success_and_archives_previous_version(
    spark, tmp_path
):
    path = str(tmp_path / "result")
    overwrite_parquet(spark.range(2), path)
    with pytest.raises(PySparkException):
        overwrite_parquet(spark.range(9).selectExpr("1 div (id - 8) AS id"), path)
    assert_same_rows(spark.read.parquet(path), [(0,), (1,)])
    assert_same_rows(overwrite_parquet(spark.range(5, 6), path), [(5,)])
    [archived_path] = tmp_path.glob("_history/result/*-replaced")
    assert_same_rows(spark.read.parquet(str(archived_path)), [(0,), (1,)])
