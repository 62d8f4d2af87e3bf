import itertools
import random

import pytest
from pyspark.sql.functions import col

from flowline.operators.lookback import find_last_outside_range
from tests.support import assert_rows_equal, create_df


@pytest.mark.parametrize("block_size", [4, 200])
def test_find_last_outside_range_matches_backward_scan(spark, block_size):
    rng = random.Random(7)
    walks = {
        key: list(itertools.accumulate(rng.randint(-3, 3) for _ in range(length)))
        for key, length in [(1, 130), (2, 16), (3, 1)]
    }
    rows = [
        (key, position, value, rng.choice([0, 2, 8, 20, 1000]))
        for key, walk in walks.items()
        for position, value in enumerate(walk)
    ]

    def scan_backward(key, position, value, width):
        prior_positions = reversed(range(position))
        return next(
            (n for n in prior_positions if not -width < walks[key][n] - value <= width),
            None,
        )

    df = create_df(spark, "key int, position bigint, value bigint, width int", rows)
    bounds = col("value") - col("width"), col("value") + col("width")
    result = find_last_outside_range(df, df, ["key"], *bounds, block_size)
    assert_rows_equal(result, [(*row, scan_backward(*row)) for row in rows])
