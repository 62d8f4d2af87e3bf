import random

import pytest

from flowline.operators.renewals import find_renewals
from tests.support import assert_rows_equal, measure_result_bytes, create_df


@pytest.mark.usefixtures("cut_heavy_keys")
def test_renewals_match_sequential_reference_for_regular_and_skewed_keys(spark):
    rng = random.Random(1)
    key_counts = {1: 1, 2: 8, 3: 300, None: 40}
    events = [
        (key, rng.randint(-50, 150))
        for key, count in key_counts.items()
        for _ in range(count)
    ]
    expected = []
    for key in key_counts:
        expiry = -50
        for time in sorted(time for event_key, time in events if event_key == key):
            if time >= expiry:
                expected.append((key, time))
                expiry = time + 10
    df = create_df(spark, "key int, time bigint", events)
    assert_rows_equal(find_renewals(df, ["key"], "time", 10), expected)


def test_skewed_key_timestamps_are_not_collected_to_driver(spark):
    hour_us, num_hours = 3_600_000_000, 20

    def measure_driver_bytes(num_rows):
        step = num_hours * hour_us // num_rows
        df = spark.range(0, num_hours * hour_us, step, 4).selectExpr(
            "1 AS key", "id AS time"
        )
        expected = [(1, hour * hour_us) for hour in range(num_hours)]
        return measure_result_bytes(
            spark,
            lambda: assert_rows_equal(
                find_renewals(df, ["key"], "time", hour_us), expected
            ),
        )

    small_run_bytes = measure_driver_bytes(50_000)
    large_run_bytes = measure_driver_bytes(200_000)
    assert small_run_bytes > 0 and large_run_bytes - small_run_bytes < 8 * 150_000
