"""Tests for JDBC tables, using the embedded Derby database that ships with Spark."""

from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from flowline.sources.jdbc import JdbcTable
from tests.support import (
    assert_rows_equal,
    utc_from_epoch,
    create_df,
    get_physical_plan,
)


def test_replace_creates_table_and_is_idempotent(spark, database):
    rows = [
        (2**40, None, Decimal("1.50"), utc_from_epoch(0.000001)),
        (None, 2, None, None),
    ]
    table = JdbcTable(spark, database, "orders")
    for _ in range(2):
        table.replace(create_df(spark, "warehouse_orders", rows))
    assert_rows_equal(table.read(), rows)


def test_read_is_partitioned_and_pushes_down_filters(spark, database):
    table = JdbcTable(spark, database, "numbers", split_column="id", splits=4)
    table.replace(spark.range(0))
    assert table.read().count() == 0
    table.replace(create_df(spark, "id bigint", zip([None, *range(100)])))
    assert table.read().rdd.getNumPartitions() == 4
    assert table.read().count() == 101
    assert "*GreaterThan(id,90)" in get_physical_plan(table.read().where("id > 90"))


def test_append_is_idempotent_per_batch_key(spark, database):
    table = JdbcTable(spark, database, "anomalies")
    for key in ("a", "b", "b"):
        table.append(spark.range(2), key)
    assert_rows_equal(table.read(), [(0, "a"), (1, "a"), (0, "b"), (1, "b")])


def test_failed_replace_preserves_existing_rows(spark, database):
    table = JdbcTable(spark, database, "small")
    table.replace(create_df(spark, "n int", [(1,)]))
    with pytest.raises(Py4JJavaError, match="outside the range"):
        table.replace(create_df(spark, "n bigint", [(2,), (2**40,)]))
    assert_rows_equal(table.read(), [(1,)])


def test_replace_aborts_when_task_retry_duplicates_staged_rows(
    spark, database, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, name, mode, properties):
        original_jdbc(writer, url, name, mode, properties)
        original_jdbc(writer, url, name, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    table = JdbcTable(spark, database, "orders")
    with pytest.raises(RuntimeError, match="run the load again"):
        table.replace(spark.range(3))
    assert table.read().count() == 0


def test_rejects_sql_injection_in_table_name(spark, database):
    with pytest.raises(ValueError, match="not a table name"):
        JdbcTable(spark, database, "orders; DROP TABLE orders")


def test_repr_omits_credentials(spark):
    # The password is made up for the test.
    table = JdbcTable(
        spark, "jdbc:x://db?password=hunter2", "orders", {"password": "hunter2"}
    )
    assert "hunter2" not in repr(table)
