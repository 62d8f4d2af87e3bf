import math
import time
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col

from flowline.operators.cleaning import (
    TimePolicy,
    cast_columns,
    conform_to_schema,
    resolve_event_time,
    fill_defaults,
    drop_null_rows,
    with_run_time,
)
from tests.support import (
    RUN_EPOCH,
    assert_rows_equal,
    utc_from_epoch,
    create_df,
    get_physical_plan,
)


def test_cast_columns_returns_null_on_overflow_and_preserves_other_columns(spark):
    raw_df = create_df(
        spark, "small string, note string, large string", [("2147483648",) * 3]
    )
    typed_df = cast_columns(raw_df, {"small": "int", "large": "bigint"})
    assert_rows_equal(typed_df, [(None, "2147483648", 2**31)])


def test_cast_columns_parses_once_with_multiple_downstream_filters(spark):
    typed_df = cast_columns(
        spark.range(3).select(col("id").cast("string")), {"id": "bigint"}
    )
    assert (
        get_physical_plan(typed_df.where("id > 0").where("id < 2")).count("RLIKE") == 1
    )


def test_conform_to_schema_selects_orders_and_casts(spark):
    df = create_df(spark, "extra string, amount double, id int", [("x", 1.005, 1)])
    assert_rows_equal(
        conform_to_schema(df, "id bigint, amount decimal(10,2)"), [(1, Decimal("1.01"))]
    )


def test_conform_to_schema_raises_on_overflow(spark):
    with pytest.raises(ArithmeticException):
        conform_to_schema(
            create_df(spark, "amount double", [(1e9,)]), "amount decimal(10,2)"
        ).collect()


def test_drop_null_rows_keeps_zero_nan_and_empty_string(spark):
    non_null_rows = [("", 0.0), ("a", math.nan)]
    df = create_df(
        spark, "a string, b double", [*non_null_rows, (None, 1.0), ("a", None)]
    )
    assert_rows_equal(drop_null_rows(df, ["a", "b"]), non_null_rows)


def test_fills_defaults_and_adds_run_time(spark):
    df = create_df(spark, "amount double", [(None,), (math.nan,), (2.0,)])
    result = with_run_time(fill_defaults(df, {"amount": 0.0}), utc_from_epoch(5))
    assert_rows_equal(
        result,
        [(0.0, utc_from_epoch(5)), (0.0, utc_from_epoch(5)), (2.0, utc_from_epoch(5))],
    )


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (TimePolicy.OWN_OR_RUN_TIME, [5, RUN_EPOCH]),
        (TimePolicy.OWN_OR_ZERO, [5, 0]),
        (TimePolicy.RUN_TIME, [RUN_EPOCH, RUN_EPOCH]),
    ],
)
def test_event_time_policies(spark, policy, expected):
    df = create_df(spark, "event_time bigint", [(5,), (None,)])
    assert_rows_equal(
        resolve_event_time(df, policy, utc_from_epoch(RUN_EPOCH)), zip(expected)
    )


def test_run_time_defaults_to_current_time(spark):
    df = create_df(spark, "event_time bigint", [(None,)])
    result = resolve_event_time(df, TimePolicy.OWN_OR_RUN_TIME)
    assert result.first().event_time == pytest.approx(time.time(), abs=60)
