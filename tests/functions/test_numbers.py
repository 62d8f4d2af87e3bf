import math

import pytest
from pyspark.sql.functions import lit

from flowline.functions.numbers import floor_to, int_div, normalize


def evaluate(spark, expression):
    return spark.range(1).select(expression).first()[0]


@pytest.mark.parametrize(
    ("value", "maximum", "expected"),
    [
        (20.0, 60.0, 0.3333),
        (90.0, 60.0, 1.5),
        (1.0, 32.0, 0.0312),
        (3.0, 32.0, 0.0938),
        (20.0, 0.0, None),
        (20.0, None, None),
        (20.0, math.inf, None),
        (20.0, math.nan, None),
    ],
)
def test_normalize(spark, value, maximum, expected):
    assert evaluate(spark, normalize(lit(value), lit(maximum))) == expected


def test_integer_arithmetic_is_exact_beyond_double_precision(spark):
    assert evaluate(spark, int_div(lit(2**63 - 1), 3)) == (2**63 - 1) // 3
    assert evaluate(spark, floor_to(lit(2**63 - 1), 300)) == (2**63 - 1) // 300 * 300
    assert evaluate(spark, floor_to(lit(-1), 300)) == -300
