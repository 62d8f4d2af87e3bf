"""JDBC access to tables in relational databases such as MySQL or PostgreSQL."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowline.operators.literals import literal_table

_IDENTIFIER_PATTERN = r"[A-Za-z_][A-Za-z0-9_]*"
_TABLE_NAME_PATTERN = re.compile(rf"{_IDENTIFIER_PATTERN}(\.{_IDENTIFIER_PATTERN})?")
_BATCH_KEY = "batch_key"


@dataclass(frozen=True)
class JdbcTable:
    """A database table, read and written in parallel by the executors.

    `properties` are Spark's JDBC options, such as user, password, batchsize and numPartitions.
    If `split_column` is set, reads are partitioned into `splits` ranges of that integer column.

    Writes go to a staging table first and are copied to the target in a single transaction, so
    readers never see a partial load. This guarantee assumes a single writer at a time.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_column: str | None = None
    splits: int = 16

    def __post_init__(self) -> None:
        if not _TABLE_NAME_PATTERN.fullmatch(self.name):
            raise ValueError(f"not a table name: {self.name!r}")
        if self.split_column is not None and not re.fullmatch(
            _IDENTIFIER_PATTERN, self.split_column
        ):
            raise ValueError(f"not a column name: {self.split_column!r}")

    def read(self) -> DataFrame:
        """Read the table. Filters and projections are pushed down to the database."""
        lower_bound, upper_bound = self._split_range()
        if lower_bound is None:
            return self._scan(self.name)
        return self._scan(
            self.name,
            partitionColumn=self.split_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.splits,
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, creating the table if it does not exist."""
        self._load(df, f"DELETE FROM {self.name}")

    def append(self, df: DataFrame, batch_key: str) -> None:
        """Append `df` tagged with `batch_key`, replacing any existing rows from the same batch."""
        self._load(
            df.withColumn(_BATCH_KEY, lit(batch_key)),
            f"DELETE FROM {self.name} WHERE {self._quoted(_BATCH_KEY)} = ?",
            batch_key,
            createTableColumnTypes=f"{_BATCH_KEY} VARCHAR(128)",
        )

    def _scan(self, table: str, **options: object) -> DataFrame:
        settings = {"fetchsize": 10_000, **self.properties, **options}
        reader = self.spark.read.format("jdbc").options(
            url=self.url, dbtable=table, **settings
        )
        return reader.load()

    def _split_range(self) -> tuple[int | None, int | None]:
        if self.split_column is None:
            return None, None
        column = self._quoted(self.split_column)
        bounds_sql = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {self.name}) bounds"
        return tuple(self._scan(bounds_sql).first())

    def _load(
        self, df: DataFrame, delete_sql: str, *parameters: str, **options: str
    ) -> None:
        staging_table = f"{self.name}_staging"
        properties = {**options, **self.properties}
        empty_nullable_df = literal_table(self.spark, df.schema.toDDL())
        empty_nullable_df.write.jdbc(self.url, self.name, "ignore", properties)
        df.write.jdbc(self.url, staging_table, "overwrite", properties)
        # A task lost just after committing is retried, which duplicates its staged rows.
        staged_count = self._scan(
            f"(SELECT COUNT(*) AS staged FROM {staging_table}) counted"
        ).first()[0]
        if staged_count != df.count():
            raise RuntimeError(
                f"{staging_table} holds {staged_count} rows, not those sent; run the load again"
            )
        columns = ", ".join(map(self._quoted, df.columns))
        insert_sql = (
            f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
        )
        with self._transaction() as connection:
            _execute(connection, delete_sql, *parameters)
            _execute(connection, insert_sql)

    def _quoted(self, column: str) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a connection whose transaction commits on success and rolls back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _execute(connection: JavaObject, sql: str, *parameters: str) -> None:
    statement = connection.prepareStatement(sql)
    for position, value in enumerate(parameters, start=1):
        statement.setString(position, value)
    statement.executeUpdate()
