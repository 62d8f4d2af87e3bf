import math
import random

import pytest
from pyspark.sql.functions import col

from flowline.operators.smoothing import with_decayed_sum
from tests.support import assert_rows_equal, create_df


def compute_sequential_decayed_sums(steps):
    total, prev_position = 0.0, 0
    for position, gain in steps:
        total = math.ldexp(total, prev_position - position) + gain
        prev_position = position
        yield position, total


RNG = random.Random(5)
SEQUENCES = {
    "three readings": [(1, 20.0), (2, 30.0), (3, 10.0)],
    "across a stretch": [(n, RNG.uniform(-50, 50)) for n in range(63_000, 67_000)],
    "largest double": [(65_000, 8e307)] + [(n, 1.0) for n in range(65_001, 66_200)],
    "skipped positions": [
        (0, 1e300),
        (3, 1.0),
        (700, 2.0),
        (1030, 3.0),
        (5000, 4.0),
        (5001, 0.0),
    ],
}


@pytest.mark.parametrize("steps", SEQUENCES.values(), ids=SEQUENCES)
def test_decayed_sum_matches_sequential_reference(spark, steps):
    df = create_df(
        spark, "key int, position bigint, gain double", [(1, *step) for step in steps]
    )
    result = with_decayed_sum(df, ["key"], "position", col("gain"), "total")
    assert_rows_equal(
        result.select("position", "total"), compute_sequential_decayed_sums(steps)
    )
