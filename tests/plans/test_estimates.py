"""Compare estimates and forecasts with exact results computed in pandas."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_seconds, when

from flowline.plans.sensors import fleet
from flowline.registry import JOBS
from tests.support import RUN_EPOCH, assert_rows_equal, utc_from_epoch, run_sql


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def busy_fleet(spark):
    """Return two hours of readings with too many devices and events for any sketch to be exact."""
    row_id = col("id")
    device_id = (
        when(row_id % 100 < 3, row_id % 100)
        .when(row_id % 250 == 7, 7)
        .otherwise(row_id)
    )
    return spark.range(400_000, numPartitions=8).select(
        row_id.cast("string").alias("event_id"),
        lit(1).alias("event_time"),
        device_id.alias("device_id"),
        (row_id % 10_007 / 101).alias("reading_value"),
        timestamp_seconds(RUN_EPOCH + floor(row_id / 200_000) * 3600).alias(
            "arrived_at"
        ),
    )


def near(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def load_dated_orders(data_dir):
    query = "SELECT order_date::DATE AS day, customer_id FROM source_orders WHERE day NOTNULL"
    return run_sql(data_dir, query).to_pandas()


def check_active_devices(readings):
    pdf = readings.toPandas()
    periods = {("all", None): pdf}
    for grain, unit in [("hour", "h"), ("day", "D")]:
        periods |= {
            (grain, t): group for t, group in pdf.groupby(pdf.arrived_at.dt.floor(unit))
        }
    estimates = fleet.estimate_active_devices(readings).toPandas()
    assert len(estimates) == len(periods)
    for row in estimates.itertuples():
        group = periods[row.grain, None if row.grain == "all" else row.period_start]
        assert row.readings == len(group)
        assert row.devices == near(group.device_id.nunique())
        assert row.event_ids == near(group.event_id.nunique())


def check_quantiles(readings):
    pdf = readings.toPandas().dropna()
    valid_pdf = pdf.query(
        "event_time >= 1 and device_id >= 1 and 0 <= reading_value <= 100"
    )
    values_by_day = dict(
        list(valid_pdf.groupby(valid_pdf.arrived_at.dt.date).reading_value)
    )
    estimates = fleet.estimate_reading_quantiles(readings).collect()
    assert len(estimates) == len(values_by_day) * len(fleet.PERCENTILES)
    for row in estimates:
        values = values_by_day[row.arrival_day]
        quantile = row.percent_point / 100
        assert row.readings == len(values) and row.reading_value in values.values
        assert (values < row.reading_value).mean() <= quantile + 0.005
        assert (values <= row.reading_value).mean() >= quantile - 0.005


def check_heavy_devices(readings):
    pdf = readings.where("device_id IS NOT NULL").toPandas()
    estimates = fleet.find_heavy_hitter_devices(readings).toPandas()
    for hour, device_ids in pdf.groupby(pdf.arrived_at.dt.floor("h")).device_id:
        counts = device_ids.value_counts()
        heavy_hitters = estimates[estimates.arrival_hour == hour]
        assert set(counts[counts >= 0.01 * len(device_ids)].index) <= set(
            heavy_hitters.device_id
        )
        for row in heavy_hitters.itertuples():
            assert row.hour_readings == len(device_ids)
            assert counts[row.device_id] >= 0.005 * len(device_ids)
            assert abs(row.estimated_readings - counts[row.device_id]) <= 0.005 * len(
                device_ids
            )


CHECKS = [check_active_devices, check_quantiles, check_heavy_devices]


@pytest.mark.parametrize("check", CHECKS)
def test_fleet_estimates_on_sample_data(spark, data_dir, check):
    check(spark.read.parquet(f"{data_dir}/sensor_readings.parquet"))


@pytest.mark.parametrize("check", CHECKS)
def test_fleet_estimates_on_high_cardinality_data(busy_fleet, check):
    check(busy_fleet)


def test_rolling_customer_estimates_are_within_tolerance(spark, data_dir):
    orders = load_dated_orders(data_dir)
    estimates = JOBS["approx_rolling_customers"](spark, data_dir).collect()
    assert len(estimates) == orders.day.nunique()
    for day, order_count, *customer_counts in estimates:
        assert order_count == (orders.day == day).sum()
        for estimate, window_days in zip(customer_counts, (7, 30, 10_000)):
            window_orders = orders[
                orders.day.between(day - timedelta(window_days - 1), day)
            ]
            assert estimate == near(window_orders.customer_id.nunique())


def test_forecast_matches_least_squares_fit_of_trend_and_weekday(spark, data_dir):
    today = date(2025, 7, 1)
    offsets = pd.Series(
        [(day - today).days for day in load_dated_orders(data_dir).day if day < today]
    )
    history = np.arange(offsets.min(), 0)
    daily_counts = offsets.value_counts().reindex(history, fill_value=0)

    def build_design_matrix(days):
        return np.column_stack([days, *(days % 7 == weekday for weekday in range(7))])

    expected = (
        build_design_matrix(np.arange(14))
        @ np.linalg.lstsq(build_design_matrix(history), daily_counts)[0]
    )
    assert_rows_equal(
        JOBS["order_demand_forecast"](spark, data_dir),
        [
            (today + timedelta(n), value, len(history))
            for n, value in enumerate(expected.tolist())
        ],
    )


@pytest.mark.parametrize(("history_days", "rows"), [(13, 0), (14, 14)])
def test_forecast_requires_two_weeks_of_history(spark, awkward_dir, history_days, rows):
    first_epoch_day = (load_dated_orders(awkward_dir).day.min() - date(1970, 1, 1)).days
    run_time = utc_from_epoch((first_epoch_day + history_days) * 86_400)
    assert (
        JOBS["order_demand_forecast"](spark, awkward_dir, run_time=run_time).count()
        == rows
    )
