import math

import pytest

from flowline.errors import EmptyInputError, ValidationError
from flowline.operators.quality import (
    Between,
    NotNull,
    Unique,
    broken_rule_names,
    enforce,
    first_failed_rule,
    require_non_empty,
    validate,
)
from flowline.plans.orders.rules import BATCH_SUITE, EXTRACT_SUITE
from flowline.plans.sensors.readings import READING_SCHEMA, SENSOR_SUITE
from tests.support import assert_rows_equal, create_df

ORDER = "order_id bigint, customer_id bigint, amount double"


def test_validate_reports_row_counts_per_rule_and_flags_first_failure(spark):
    df = create_df(
        spark, "k int, x double", [(1, 0.0), (1, math.nan), (2, math.inf), (None, None)]
    )
    suite = [Between("k", 1), Between("x", 0, 100), NotNull("x"), Unique("k")]
    assert_rows_equal(
        validate(df, suite),
        [
            (1, "k_range", 4, 3, 0, True, False),
            (2, "x_range", 4, 2, 1, False, True),
            (3, "x_not_null", 4, 4, 1, False, False),
            (4, "k_unique", 4, 3, 1, False, False),
        ],
    )


def test_strict_bounds_are_exclusive(spark):
    df = create_df(spark, "x int", [(0,), (1,), (2,)])
    assert validate(df, [Between("x", 0, 2, strict=True)]).first().failed_rows == 2


@pytest.mark.parametrize(
    ("suite", "schema", "row", "failed_rule"),
    [
        (BATCH_SUITE, ORDER, (1, None, None), None),
        (BATCH_SUITE, ORDER, (1, 1, 0.01), None),
        (BATCH_SUITE, ORDER, (1, 1, 0.0), "amount_range"),
        (BATCH_SUITE, ORDER, (None, 0, 1.0), "order_id_not_null"),
        (BATCH_SUITE, ORDER, (1, 1, 1e7), None),
        (EXTRACT_SUITE, ORDER, (1, 1, 1e7), "amount_range"),
        (SENSOR_SUITE, READING_SCHEMA, ("", 1, 1, 0.0), None),
        (SENSOR_SUITE, READING_SCHEMA, ("e", 1, 1, 100.0), None),
        (SENSOR_SUITE, READING_SCHEMA, ("e", 1, 1, 100.01), "reading_value_range"),
    ],
)
def test_standard_suites_handle_boundary_values(spark, suite, schema, row, failed_rule):
    assert (
        create_df(spark, schema, [row]).agg(first_failed_rule(suite)).first()[0]
        == failed_rule
    )


def test_enforce_rejects_batch_and_reports_first_failed_rule(spark):
    df = create_df(spark, ORDER, [(1, 1, 5.0), (2, 1, 0.0), (3, 0, 5.0)])
    with pytest.raises(ValidationError, match="monday: 1 row.* customer_id_range"):
        enforce(df, BATCH_SUITE, "monday")
    enforce(df.where("order_id = 1"), BATCH_SUITE)


def test_broken_rule_names_lists_all_violations_per_row(spark):
    df = create_df(spark, ORDER, [(1, 1, 5.0), (None, 1, 0.0)])
    assert_rows_equal(
        df.select(broken_rule_names(BATCH_SUITE)),
        [(None,), ("order_id_not_null,amount_range",)],
    )


def test_require_non_empty_raises_on_empty_input(spark):
    require_non_empty(spark.range(1))
    with pytest.raises(EmptyInputError):
        require_non_empty(spark.range(0))
