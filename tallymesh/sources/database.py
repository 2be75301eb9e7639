"""Read and write result tables in a relational database over JDBC.

Spark's JDBC writer commits each partition separately, so an interrupted job leaves a partial table
and a retried task writes duplicates. To avoid this, executors load a staging table in parallel.
Its row count is validated, and a single transaction then publishes the rows to the target table.
"""

import logging
import os
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from tallymesh.plans.scratch import measure, release
from tallymesh.settings import database_readers, is_local_mode

MODES = ("error", "ignore", "append", "overwrite")
SETTINGS_PREFIX = "spark.tallymesh.jdbc."

# Keyed tables store a hash of their key columns. Databases differ on null equality, case
# sensitivity and trailing spaces, and cannot index long strings; the hash compares exactly.
ROW_KEY = "row_key"
# Unkeyed tables store four hex digits instead. Either column gives evenly partitioned reads.
ROW_SLICE = "row_slice"

_KEEP_ROW = "keep_row"
_MAX_LOAD_ATTEMPTS = 3
_WRITE_DEFAULTS = {"batchsize": "10000", "numPartitions": "16"}
_TABLE_NAME = re.compile(r"([A-Za-z_]\w*\.)?[A-Za-z_]\w*", re.ASCII)

_log = logging.getLogger(__name__)


class TableExistsError(RuntimeError):
    """Raised when the table already exists and the write mode does not allow modifying it."""


@dataclass(frozen=True)
class Database:
    """A JDBC URL and Spark JDBC options, such as ``user``, ``password`` and ``batchsize``."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``spark.tallymesh.jdbc.*``, or else an embedded one."""
        options = get_jdbc_options(spark)
        return (
            cls(spark, options.pop("url"), options)
            if "url" in options
            else cls.embedded(spark)
        )

    @classmethod
    def embedded(cls, spark: SparkSession, name: str = "tallymesh") -> "Database":
        """Return an in-memory Derby database. It runs in-process, so it requires local mode."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that executors can reach."
            )
        properties = spark._jvm.java.lang.System.getProperties()
        properties.putIfAbsent("derby.stream.error.file", os.devnull)
        return cls(spark, f"jdbc:derby:memory:{name};create=true")

    def exists(self, table: str) -> bool:
        """Return whether the table exists and can be queried."""
        with self._transaction() as statement:
            try:
                statement.executeQuery(
                    f"SELECT 1 FROM {_validate_table_name(table)} WHERE 1 = 0"
                ).close()
            except Py4JJavaError as error:
                if not self._dialect().isObjectNotFoundException(error.java_exception):
                    raise
                statement.getConnection().rollback()
                return False
        return True

    def accepts(self, table: str, mode: str) -> bool:
        """Return whether a write in this mode would proceed, or raise if it would fail."""
        return _should_write(table, mode, self.exists(table))

    def read(self, table: str) -> DataFrame:
        """Read a table, using parallel connections if it was created by this class.

        Filters on integer, date and timestamp columns are pushed down. Filters on string and
        floating-point columns run in Spark, because the database may compare them differently.
        """
        df = self._scan(table)
        if column := _find_partition_column(df):
            df = self._scan(
                table,
                _build_partition_predicates(
                    self._quote(column), database_readers(self.spark)
                ),
            )
        return df.select(
            *(
                _block_inexact_pushdown(field)
                for field in df.schema
                if field.name != column
            )
        )

    def write(
        self,
        df: DataFrame,
        table: str,
        mode: str = "error",
        keys: Sequence[str] = (),
        column_types: Mapping[str, str] | None = None,
    ) -> None:
        """Write a DataFrame to a table atomically.

        If the table exists, ``error`` fails, ``ignore`` does nothing, ``append`` adds the rows and
        ``overwrite`` replaces the table. ``keys`` creates a keyed table, which enforces unique keys
        and supports :meth:`upsert`; appends to it must also pass ``keys``. ``column_types``
        overrides SQL column types, for example with ``VARCHAR(15)``.
        """
        exists = self.exists(table)
        if not _should_write(table, mode, exists):
            return
        output_df = _with_row_key(df, keys) if keys else _with_row_slice(df)
        if exists and mode == "append":
            output_df = self._fitted(output_df, table)
        with self._staged(output_df, table, column_types) as staging:
            if exists and mode == "append":
                self._execute(
                    self._insert_sql(table, staging, output_df.columns),
                    f"DROP TABLE {staging}",
                )
                return
            if not keys:
                self._index(staging, ROW_SLICE)
            rename_sql = self._rename_sql(staging, table)
            self._execute(
                *([f"DROP TABLE {table}", rename_sql] if exists else [rename_sql])
            )

    def upsert(
        self,
        df: DataFrame,
        table: str,
        keys: Sequence[str],
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert rows into a keyed table and delete the keys in ``deleted``.

        The operation is atomic and idempotent, and leaves other rows unchanged. The table is
        created if it does not exist.
        """
        if not self.exists(table):
            self.write(df, table, keys=keys)
            return
        changes = df.withColumn(_KEEP_ROW, F.lit(1))
        if deleted is not None:
            tombstones = deleted.select(*keys, F.lit(0).alias(_KEEP_ROW))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        row_key = self._quote(ROW_KEY)
        with self._staged(
            self._fitted(_with_row_key(changes, keys), table), table
        ) as staging:
            insert_sql = self._insert_sql(table, staging, [*df.columns, ROW_KEY])
            self._execute(
                f"DELETE FROM {table} WHERE {row_key} IN (SELECT {row_key} FROM {staging})",
                f"{insert_sql} WHERE {self._quote(_KEEP_ROW)} = 1",
                f"DROP TABLE {staging}",
            )

    def _scan(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        reader = self.spark.read
        options = {"preferTimestampNTZ": "true", **self.options}
        return reader.jdbc(
            self.url,
            _validate_table_name(table),
            predicates=predicates,
            properties=options,
        )

    def _fitted(self, df: DataFrame, table: str) -> DataFrame:
        """Align ``df`` with an existing table. Both must be keyed, or both unkeyed."""
        columns = self._scan(table).columns
        if (ROW_KEY in columns) != (ROW_KEY in df.columns):
            requirement = "its keys" if ROW_KEY in columns else "no keys"
            raise ValueError(
                f"Rows can be added to the table {table} only with {requirement}."
            )
        return df if ROW_SLICE in columns else df.drop(ROW_SLICE)

    @contextmanager
    def _staged(
        self, df: DataFrame, table: str, column_types: Mapping[str, str] | None = None
    ) -> Iterator[str]:
        """Load ``df`` exactly once into a staging table in the target's schema and yield its name.

        The caller must rename or drop it in the transaction that publishes the rows, so that no
        later statement can fail a write that has already been committed.
        """
        measured_df, expected = measure(df, n_rows=F.count("*"))
        index_column = _find_partition_column(df)
        types = {
            **(column_types or {}),
            **({index_column: "VARCHAR(64)"} if index_column else {}),
        }
        schema_prefix = table[: table.rfind(".") + 1]
        for _ in range(_MAX_LOAD_ATTEMPTS):
            staging = f"{schema_prefix}stage_{uuid.uuid4().hex[:20]}"
            try:
                self._load(measured_df, staging, types)
                # Check the row count, since a task retried after committing inserts duplicates.
                if self._count(staging) == expected.n_rows:
                    release(measured_df)
                    if index_column == ROW_KEY:
                        self._index(staging, ROW_KEY)
                    yield staging
                    _log.info("Applied %d rows to table %s", expected.n_rows, table)
                    return
            except BaseException:
                if self.exists(staging):
                    self._execute(f"DROP TABLE {staging}")
                raise
            _log.warning("Rows for %s were loaded twice; loading them afresh", table)
            self._execute(f"DROP TABLE {staging}")
        raise RuntimeError(f"Could not load the rows for {table} exactly once.")

    def _load(
        self, df: DataFrame, staging: str, column_types: Mapping[str, str]
    ) -> None:
        options = {**_WRITE_DEFAULTS, **self.options}
        if column_types:
            ddl = ", ".join(
                f"`{name}` {sql_type}" for name, sql_type in column_types.items()
            )
            options["createTableColumnTypes"] = ddl
        df.write.jdbc(self.url, staging, "error", options)

    def _index(self, staging: str, column: str) -> None:
        kind = "UNIQUE INDEX" if column == ROW_KEY else "INDEX"
        name = staging.rpartition(".")[2]
        self._execute(
            f"CREATE {kind} {name}_{column} ON {staging} ({self._quote(column)})"
        )

    def _count(self, table: str) -> int:
        with self._transaction() as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result.next()
            return result.getLong(1)

    def _insert_sql(self, table: str, staging: str, columns: Sequence[str]) -> str:
        column_list = ", ".join(map(self._quote, columns))
        return (
            f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging}"
        )

    def _rename_sql(self, staging: str, table: str) -> str:
        unqualified_name = table.rpartition(".")[2]
        if self.url.startswith(("jdbc:derby:", "jdbc:db2:")):
            return f"RENAME TABLE {staging} TO {unqualified_name}"
        if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
            return f"RENAME TABLE {staging} TO {table}"
        return f"ALTER TABLE {staging} RENAME TO {unqualified_name}"

    def _execute(self, *statements: str) -> None:
        with self._transaction() as statement:
            for sql in statements:
                statement.executeUpdate(sql)

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement in a transaction, committing on success and rolling back on error."""
        jvm = self.spark._jvm
        params = jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "dbtable": "none"}
        )
        options_cls = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        connection = (
            self._dialect().createConnectionFactory(options_cls(params)).apply(-1)
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _quote(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def _dialect(self):
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )


def get_jdbc_options(spark: SparkSession) -> dict[str, str]:
    """Return the JDBC options configured under ``spark.tallymesh.jdbc.*``."""
    return {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }


def write_database(
    df: DataFrame, url: str, table: str, mode: str = "error", **options: str
) -> None:
    """Write a DataFrame to a table in the database at ``url``; see :meth:`Database.write`."""
    Database(df.sparkSession, url, options).write(df, table, mode)


def _should_write(table: str, mode: str, exists: bool) -> bool:
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; expected one of {', '.join(MODES)}.")
    if exists and mode == "error":
        raise TableExistsError(
            f"Table {table} exists; use the mode 'overwrite' to replace it."
        )
    return not (exists and mode == "ignore")


def _validate_table_name(table: str) -> str:
    if not _TABLE_NAME.fullmatch(table):
        raise ValueError(f"{table!r} is not a plain table name or schema.table.")
    return table


def _with_row_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_json = F.to_json(F.array(*(F.col(key).cast("string") for key in keys)))
    return df.withColumn(ROW_KEY, F.sha2(key_json, 256))


def _with_row_slice(df: DataFrame) -> DataFrame:
    return df.withColumn(
        ROW_SLICE, F.expr("left(md5(string(monotonically_increasing_id())), 4)")
    )


def _find_partition_column(df: DataFrame) -> str | None:
    return next((name for name in (ROW_KEY, ROW_SLICE) if name in df.columns), None)


def _build_partition_predicates(column: str, num_partitions: int) -> list[str]:
    """Build predicates that split a hex column into even ranges covering all values and nulls."""
    bounds = [
        f"'{0x10000 * i // num_partitions:04x}'" for i in range(1, num_partitions)
    ]
    if not bounds:
        return ["1 = 1"]
    ranges = [
        f"{column} >= {low} AND {column} < {high}"
        for low, high in zip(bounds, bounds[1:])
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *ranges,
        f"{column} >= {bounds[-1]}",
    ]


def _block_inexact_pushdown(field: StructField) -> Column:
    """Wrap string and floating-point columns in a no-op expression to block predicate pushdown."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType | FloatType | DoubleType):
        return F.greatest(column, column).alias(field.name)
    return column
