from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from flowline.functions.times import epoch_seconds, utc_day, utc_hour, utc_month
from tests.support import RUN_EPOCH, assert_rows_equal, utc_from_epoch, create_df


@pytest.mark.usefixtures("foreign_time_zone")
def test_truncates_in_utc_regardless_of_session_time_zone(spark):
    df = create_df(
        spark,
        "t timestamp",
        [(utc_from_epoch(RUN_EPOCH - 0.5),), (utc_from_epoch(-0.5),), (None,)],
    )
    assert_rows_equal(
        df.select(*(truncate(col("t")) for truncate in (utc_hour, utc_day, utc_month))),
        [
            (utc_from_epoch(RUN_EPOCH - 3600), date(2025, 6, 30), date(2025, 6, 1)),
            (utc_from_epoch(-3600), date(1969, 12, 31), date(1969, 12, 1)),
            (None, None, None),
        ],
    )


def test_epoch_seconds_treats_naive_datetime_as_utc():
    assert epoch_seconds(datetime(2025, 7, 1)) == RUN_EPOCH
    assert (
        epoch_seconds(datetime(2025, 7, 1, 2, tzinfo=timezone(timedelta(hours=2))))
        == RUN_EPOCH
    )
