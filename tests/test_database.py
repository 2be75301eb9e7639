"""Tests for database writes: save modes, exact string handling, upserts and interrupted loads."""

from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tallymesh.settings import DATABASE_READERS
from tallymesh.sources.database import (
    SETTINGS_PREFIX,
    Database,
    TableExistsError,
    write_database,
)
from tests.support.failures import stopped_at
from tests.support.rows import assert_same_rows, create_df, to_tuples
from tests.support.sessions import session_with_config

SCHEMA = "name STRING, n BIGINT"


def table_names(database):
    subquery = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') AS t"
    return {
        name for [name] in to_tuples(database.spark.read.jdbc(database.url, subquery))
    }


def test_round_trip_preserves_values_and_types(spark, database):
    schema = "name STRING, n BIGINT, color INT, mean DOUBLE, day DATE, at TIMESTAMP_NTZ"
    edge_case_values = (
        2**63 - 1,
        -1,
        0.1 + 0.2,
        date(2025, 3, 9),
        datetime(2025, 3, 9, 2, 30, 0, 1),
    )
    rows = [
        (name, *edge_case_values)
        for name in ("a", "A", "a ", "", "é'\"", "😀" * 20_000)
    ] + [[None] * 6]
    source_df = create_df(spark, schema, rows)
    database.write(source_df, "t", keys=["name"])
    assert database.read("t").dtypes == source_df.dtypes
    assert_same_rows(database.read("t"), rows)


def test_write_modes(spark, database):
    def write_and_read(n, **kwargs):
        write_database(
            create_df(spark, SCHEMA, [("a", n)]), database.url, "t", **kwargs
        )
        return sorted(n for _, n in to_tuples(database.read("t")))

    assert write_and_read(1) == [1]
    with pytest.raises(TableExistsError):
        write_and_read(2)
    with pytest.raises(ValueError, match="Unknown mode"):
        write_and_read(2, mode="replace")
    assert write_and_read(3, mode="ignore") == [1]
    assert write_and_read(4, mode="append") == [1, 4]
    assert write_and_read(5, mode="overwrite") == [5]
    assert table_names(database) == {"T"}


def test_upsert_matches_keys_exactly_and_is_idempotent(spark, database):
    existing_rows = [("a", 1), ("a ", 2), ("A", 3), (None, 4), ("null", 5)]
    database.write(create_df(spark, SCHEMA, existing_rows), "app.t", keys=["name"])
    updates_df = create_df(spark, SCHEMA, [("a", 10), (None, 40), ("new", 60)])
    for _ in range(2):
        database.upsert(
            updates_df, "app.t", ["name"], deleted=create_df(spark, SCHEMA, [("A", 0)])
        )
    expected = [("a", 10), ("a ", 2), (None, 40), ("null", 5), ("new", 60)]
    assert_same_rows(database.read("app.t"), expected)


def test_append_with_duplicate_key_fails_atomically(spark, database):
    database.write(create_df(spark, SCHEMA, [("a", 1)]), "t", keys=["name"])
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.write(
            create_df(spark, SCHEMA, [("b", 2), ("a", 3)]), "t", "append", keys=["name"]
        )
    assert_same_rows(database.read("t"), [("a", 1)])


@pytest.mark.parametrize(("made_with", "added_with"), [(["name"], []), ([], ["name"])])
def test_append_rejects_mismatched_keys(spark, database, made_with, added_with):
    database.write(create_df(spark, SCHEMA, [("a", 1)]), "t", keys=made_with)
    with pytest.raises(ValueError, match="keys"):
        database.write(
            create_df(spark, SCHEMA, [("b", 2)]), "t", "append", keys=added_with
        )
    assert_same_rows(database.read("t"), [("a", 1)])


def test_partitioned_read_balances_duplicates_and_includes_external_rows(
    spark, database
):
    database.write(spark.range(900).selectExpr("7 AS n"), "t")
    database._execute('INSERT INTO t ("n") VALUES (8)')
    reader = Database(session_with_config(spark, {DATABASE_READERS: "3"}), database.url)
    partition_sizes = [
        n for _, n in reader.read("t").groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 901 and partition_sizes == pytest.approx(
        [300] * 3, abs=60
    )


def test_append_does_not_index_staging_table(spark, database, monkeypatch):
    statements = []
    original_execute = Database._execute
    monkeypatch.setattr(
        Database,
        "_execute",
        lambda *args: statements.extend(args[1:]) or original_execute(*args),
    )
    for _ in range(2):
        database.write(create_df(spark, SCHEMA, [("a", 1)]), "app.t", "append")
        assert sum(sql.startswith("CREATE INDEX") for sql in statements) == 1
    assert_same_rows(database.read("app.t"), [("a", 1)] * 2)


def test_append_to_externally_created_table(spark, database):
    database._execute('CREATE TABLE t ("n" INT)')
    database.write(spark.range(1).selectExpr("7 AS n"), "t", "append")
    assert_same_rows(database.read("t"), [(7,)])


def test_only_portable_predicates_are_pushed_down(spark, database):
    rows = [
        (name, n, 1.0, datetime(2025, 3, n)) for name in ("a", "a ") for n in (1, 2, 3)
    ]
    database.write(
        create_df(spark, f"{SCHEMA}, mean DOUBLE, at TIMESTAMP_NTZ", rows), "t"
    )
    predicate = "name = 'a' AND n > 1 AND mean < double('inf') AND at < TIMESTAMP_NTZ '2025-03-03'"
    filtered_df = database.read("t").filter(predicate)
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(n,1)" in plan and "EqualTo(name" not in plan
    assert_same_rows(filtered_df, [rows[1]])


def test_interrupted_overwrite_preserves_existing_table(spark, database):
    database.write(create_df(spark, SCHEMA, [("old", 1)]), "t")
    with stopped_at(Database, "_load", after=True):
        database.write(create_df(spark, SCHEMA, [("new", 2)]), "t", "overwrite")
    assert_same_rows(database.read("t"), [("old", 1)])
    assert table_names(database) == {"T"}


def test_task_retry_does_not_publish_duplicate_rows(spark, database, monkeypatch):
    original_load = Database._load

    def duplicate_first_load(self, df, *args):
        monkeypatch.undo()
        original_load(self, df.union(df), *args)

    monkeypatch.setattr(Database, "_load", duplicate_first_load)
    database.write(create_df(spark, SCHEMA, [("a", 1)]), "t")
    assert_same_rows(database.read("t"), [("a", 1)])


def test_rejects_sql_injection_in_table_name(spark, database):
    with pytest.raises(ValueError, match="plain table name"):
        database.write(spark.range(1), "t; DROP TABLE u")


def test_from_session_reads_config_and_hides_password_in_repr(spark):
    # The URL and credentials are dummy values and are never used to connect.
    options = {
        "url": "jdbc:postgresql://db.example/stats",
        "user": "ada",
        "password": "not-real",
    }
    session = session_with_config(
        spark, {SETTINGS_PREFIX + name: value for name, value in options.items()}
    )
    database = Database.from_session(session)
    assert {"url": database.url, **database.options} == options
    assert "not-real" not in repr(database)
