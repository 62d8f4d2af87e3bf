"""Physical plan tests for scan counts, column pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from flowline import workspace
from flowline.registry import JOBS
from tests.support import get_physical_plan


@pytest.fixture
def all_plans(spark, sample_dir, monkeypatch):
    """Return a function that collects physical plans for a job's materialized steps and result."""
    plans, original_store = [], workspace._store

    def record_plan_and_store(df, path):
        plans.append(get_physical_plan(df))
        return original_store(df, path)

    monkeypatch.setattr(workspace, "_store", record_plan_and_store)
    return lambda job: get_physical_plan(JOBS[job](spark, sample_dir)) + "".join(plans)


@pytest.mark.parametrize(
    "job", ["daily_revenue", "order_demand_forecast", "top_customers_monthly"]
)
def test_orders_are_scanned_once(all_plans, job):
    assert all_plans(job).count("source_orders.parquet") == 1


@pytest.mark.parametrize(
    ("job", "unread_column"),
    [
        ("feature_lookup", "event_id"),
        ("arrival_delay_report", "event_id"),
        ("approx_heavy_devices", "event_id"),
        ("log_offset_gaps", "payload"),
        ("orders_row_audit", "order_date"),
        ("daily_revenue", "order_id"),
    ],
)
def test_unused_columns_are_pruned(all_plans, job, unread_column):
    schemas = re.findall(r"ReadSchema: (.*)", all_plans(job))
    assert schemas and not any(unread_column in schema for schema in schemas)


@pytest.mark.parametrize(
    "job", ["anomaly_episodes", "device_silences", "top_anomalous_devices"]
)
def test_validity_filter_is_pushed_down(spark, sample_dir, job):
    assert "LessThanOrEqual(reading_value,100.0)" in get_physical_plan(
        JOBS[job](spark, sample_dir)
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("sensor_message_decode", 0),
        ("sensor_quality_report", 1),
        ("csv_type_inference", 1),
        ("anomaly_episodes", 1),
        ("stuck_sensor_runs", 1),
        ("reading_spikes", 1),
        ("lag_alert_episodes", 1),
        ("feature_point_in_time_join", 1),
        ("customer_spend_report", 2),
        ("warehouse_reconciliation", 2),
    ],
)
def test_number_of_shuffles(spark, sample_dir, job, shuffles):
    assert (
        get_physical_plan(JOBS[job](spark, sample_dir)).count(" Exchange ") == shuffles
    )
