"""Tests for streaming job behaviour across micro-batches."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from flowline.errors import ValidationError
from flowline.plans.sensors.readings import READING_SCHEMA
from flowline.registry import JOBS
from flowline.sources.catalog import stream
from flowline.sources.tables import VersionedTable
from flowline.streaming.activity import DeviceSessions, EventDeduplication
from flowline.streaming.alerts import LateReadingRouter
from flowline.streaming.base import for_each_batch
from flowline.streaming.enrichment import DeviceCache, SnapshotCache
from flowline.streaming.features import FeatureUpkeep
from flowline.streaming.gate import ReadingQualityGate
from flowline.streaming.hourly_enrichment import HourlyEnrichment
from flowline.streaming.ingest import SensorIngest
from flowline.streaming.journal import ROW_ID
from flowline.streaming.monitoring import QualityMonitor
from flowline.streaming.orders import LiveCustomerTotals
from flowline.streaming.sql import STREAM_QUALITY_MONITOR
from tests.support import (
    RUN_EPOCH,
    assert_rows_equal,
    utc_from_epoch,
    create_df,
    get_physical_plan,
    measure_rows_read,
    run_sql,
    write_tables,
)


def message(second, device_id, value):
    fields = {
        "event_id": "e",
        "timestamp": second,
        "device_id": device_id,
        "reading_value": value,
    }
    return 0, second, utc_from_epoch(second), json.dumps(fields)


def process_batch(job, table, batch_key, rows):
    job.process(job.prepare(create_df(job.spark, table, rows)), batch_key)


def test_ingest_quarantines_invalid_rows_and_flags_anomalies_above_threshold(
    spark, tmp_path
):
    job = SensorIngest(spark, str(tmp_path), threshold=10.0)
    process_batch(
        job,
        "sensor_messages",
        "b",
        [message(1, 1, 10), message(2, 1, 11), message(3, 0, 101)],
    )
    assert_rows_equal(
        job.result().select("sink", "reading_value"),
        [
            ("clean", 10.0),
            ("clean", 11.0),
            ("anomaly_files", 11.0),
            ("anomaly_table", 11.0),
        ],
    )
    invalid_rows = [("e", 3, 0, 101.0, "device_id_range,reading_value_range")]
    assert_rows_equal(job.sinks.offenders.read(), invalid_rows)


def test_strict_ingest_fails_before_writing_invalid_batch(spark, tmp_path):
    messages = [message(1, 1, 80), message(2, 1, 101)]
    data_dir = write_tables(tmp_path / "in", sensor_messages=messages)
    job = SensorIngest(spark, str(tmp_path / "out"), strict=True)
    with pytest.raises(ValidationError, match="reading_value_range"):
        job.catch_up(stream(spark, data_dir, "sensor_messages"))
    assert job.result().count() == 0


def test_sink_error_fails_job(spark, awkward_dir, tmp_path):
    (tmp_path / "anomaly_table").write_text("a file where the table's folder should be")
    with pytest.raises(StreamingQueryException):
        SensorIngest(spark, str(tmp_path)).catch_up(
            stream(spark, awkward_dir, "sensor_messages")
        )


def test_new_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", sensor_readings=[("e", 1, 1, 1.0, utc_from_epoch(0))]
    )
    table = VersionedTable(spark, str(tmp_path / "table"), READING_SCHEMA)
    for checkpoint in ("one", "one", "two"):
        readings_df = stream(spark, data_dir, "sensor_readings")
        for_each_batch(
            readings_df, table.append, str(tmp_path / checkpoint)
        ).awaitTermination()
    assert table.read().count() == 2


def test_progress_metrics_account_for_every_message(spark, awkward_dir):
    counters = ["messages", "incomplete", "out_of_range", "accepted", "anomalies"]
    expected = run_sql(awkward_dir, STREAM_QUALITY_MONITOR).to_pandas()[counters].sum()
    progress = JOBS["stream_progress_metrics"](spark, awkward_dir).toPandas()
    assert sorted(progress.batch_no) == [0, 1, 2]
    assert progress[counters].sum().equals(expected)
    assert (progress[["processing_seconds", "messages_per_second"]] > 0).all(axis=None)


def test_quality_monitor_counts_late_messages(spark, tmp_path):
    job = QualityMonitor(spark, str(tmp_path / "out"))
    for seconds in ([1, 9000], [2, 9001]):
        messages_df = create_df(
            spark, "sensor_messages", [message(second, 1, 50) for second in seconds]
        )
        messages_df.write.mode("append").parquet(
            str(tmp_path / "sensor_messages.parquet")
        )
        counters_df = job.catch_up(stream(spark, str(tmp_path), "sensor_messages"))
    assert_rows_equal(
        counters_df.select("arrival_hour", "messages"),
        [(utc_from_epoch(0), 2), (utc_from_epoch(7200), 2)],
    )


def test_gate_releases_closed_windows_and_retracts_on_late_invalid_reading(
    spark, tmp_path
):
    gate = ReadingQualityGate(spark, str(tmp_path), grace=timedelta(minutes=10))

    def process_reading(event_id, second, value):
        process_batch(
            gate,
            "sensor_readings",
            event_id,
            [(event_id, 1, 1, value, utc_from_epoch(second))],
        )
        return gate.clean.read().select("event_id")

    assert_rows_equal(process_reading("first", 100, 50.0), [])
    assert_rows_equal(process_reading("next-hour", 4200, 50.0), [("first",)])
    assert_rows_equal(process_reading("straggler", 200, 101.0), [])
    assert_rows_equal(
        gate.withheld.read().select("event_id", "failed_rule"),
        [("first", "reading_value_range"), ("straggler", "reading_value_range")],
    )


def test_gate_job_releases_closed_windows_while_running(spark, tmp_path, monkeypatch):
    readings = [("e", 1, 1, 50.0, utc_from_epoch(second)) for second in (100, 4200)]
    data_dir = write_tables(tmp_path / "in", sensor_readings=readings)
    released_counts = []
    original_process = ReadingQualityGate.process

    def process_spy(gate, batch_df, batch_key):
        original_process(gate, batch_df, batch_key)
        released_counts.append(gate.clean.read().count())

    monkeypatch.setattr(ReadingQualityGate, "process", process_spy)
    summary_df = JOBS["sensor_batch_gate"](spark, data_dir, str(tmp_path / "out"))
    assert released_counts == [1]
    assert_rows_equal(
        summary_df.select("arrival_hour", "released_rows"),
        [(utc_from_epoch(0), 1), (utc_from_epoch(3600), 1)],
    )


def test_release_scans_pending_readings_once(spark, tmp_path):
    gate = ReadingQualityGate(spark, str(tmp_path))
    readings = [
        ("e", 1, 1 + n % 2, 50.0 if n else 101.0, utc_from_epoch(n))
        for n in range(1000)
    ]
    process_batch(gate, "sensor_readings", "a", readings)
    assert 1000 <= measure_rows_read(spark, gate.release) < 1100
    assert (gate.clean.read().count(), gate.withheld.read().count()) == (500, 500)


def test_released_row_count_prunes_unused_columns(spark, tmp_path):
    gate = ReadingQualityGate(spark, str(tmp_path), grace=timedelta(minutes=10))
    process_batch(
        gate,
        "sensor_readings",
        "a",
        [("e", 1, 1, 50.0, utc_from_epoch(second)) for second in (1, 2, 4200)],
    )
    gate.release()
    summary_df = gate.result()
    assert "event_id" not in get_physical_plan(summary_df)
    assert_rows_equal(
        summary_df.select("arrival_hour", "released_rows"),
        [(utc_from_epoch(0), 2), (utc_from_epoch(3600), 1)],
    )


def test_gate_keeps_duplicates_and_leaves_null_arrival_readings_pending(
    spark, tmp_path
):
    gate = ReadingQualityGate(spark, str(tmp_path))
    valid = ("e", 1, 1, float("nan"), utc_from_epoch(0))
    invalid = ("", 0, 2, 101.0, utc_from_epoch(0))
    incomplete = [
        (None, 0, 1, 1.0, utc_from_epoch(0)),
        ("e", 1, None, 1.0, utc_from_epoch(0)),
        ("e", 1, 1, 1.0, None),
    ]
    for batch_key, readings in {
        "a": [],
        "b": [valid, valid, invalid, *incomplete],
        "c": [invalid],
    }.items():
        process_batch(gate, "sensor_readings", batch_key, readings)
        gate.release()
    assert_rows_equal(gate.clean.read().drop(*ROW_ID), [(*valid, 0)] * 2)
    assert_rows_equal(
        gate.withheld.read().drop(*ROW_ID), [(*invalid, 0, "event_time_range")] * 2
    )
    assert_rows_equal(
        gate.result(),
        [
            (1, utc_from_epoch(0), 2, None, 2),
            (2, utc_from_epoch(0), 2, "event_time_range", 0),
            (1, None, 1, None, 0),
        ],
    )


@pytest.mark.usefixtures("cut_heavy_keys")
def test_late_reading_detection_needs_no_extra_scans_for_skewed_device(spark, tmp_path):
    job = LateReadingRouter(spark, str(tmp_path))
    on_time = [("e", 600 * n, 1, 50.0, utc_from_epoch(600 * n)) for n in range(1, 1200)]
    late = ("late", 1, 1, 50.0, utc_from_epoch(7200))
    assert (
        measure_rows_read(
            spark, lambda: process_batch(job, "sensor_readings", "a", [*on_time, late])
        )
        < 3600
    )
    assert_rows_equal(job.result(), [(*late, 6600, 6599)])


@pytest.mark.usefixtures("cut_heavy_keys")
@pytest.mark.parametrize("repeats", [2, 50])
def test_watermarks_persist_across_hours_and_batches_with_edge_case_readings(
    spark, tmp_path, repeats
):
    job = LateReadingRouter(spark, str(tmp_path))
    late = ("late", 2399, 1, 1.0, utc_from_epoch(7200))
    very_late = ("", 5, 1, 1.0, utc_from_epoch(20_000))
    initial_readings = [
        ("mark", 3000, 1, 1.0, utc_from_epoch(3599)),
        ("together", 1, 1, 1.0, utc_from_epoch(3599)),
        ("fast-clock", 2**63 - 1, 1, 1.0, utc_from_epoch(3600)),
        ("just-in-time", 2400, 1, 1.0, utc_from_epoch(7200)),
        ("no-arrival", 1, 1, 1.0, None),
        ("no-device", 1, None, 1.0, utc_from_epoch(7200)),
        (None, 1, 1, 1.0, utc_from_epoch(7200)),
        ("only-fast", 9, 2, 1.0, utc_from_epoch(0)),
    ]
    for batch_key, readings in {
        "a": [*initial_readings, *[late] * repeats],
        "b": [],
        "c": [very_late],
    }.items():
        process_batch(job, "sensor_readings", batch_key, readings)
    assert_rows_equal(
        job.result(), [*[(*late, 3000, 601)] * repeats, (*very_late, 3000, 2995)]
    )
    assert_rows_equal(
        job.marks.hours.read().drop("revision"),
        [*((1, hour, 3000) for hour in (0, 3600, 7200, 18_000)), (2, 0, None)],
    )


def test_late_reading_matches_single_batch_result_and_updates_only_its_device(
    spark, tmp_path
):
    job = FeatureUpkeep(spark, str(tmp_path))
    process_batch(
        job, "sensor_messages", "a", [message(0, 2, 10), message(2, 1, 2.0**1020)]
    )
    process_batch(
        job,
        "sensor_messages",
        "b",
        [message(second, 1, 0) for second in range(3, 2003)],
    )
    process_batch(job, "sensor_messages", "c", [message(1, 1, 2.0**1022)])
    assert sorted(job.result().collect()) == [
        (1, 3 * 2.0**-981, 2.0**1022, 2002, 2002),
        (2, 5.0, 10.0, 0, 1),
    ]
    changed_df = job.features.read_batch("c")
    assert changed_df.count() == 1 and "array" not in changed_df.schema.simpleString()


@pytest.mark.parametrize(
    "kind", [FeatureUpkeep, HourlyEnrichment, LateReadingRouter, DeviceSessions]
)
def test_in_order_batch_does_not_scan_history(spark, tmp_path, kind):
    job = kind(spark, str(tmp_path))

    def process_hours(batch_key, hours):
        times = [3600 * hour for hour in hours]
        if kind in (FeatureUpkeep, HourlyEnrichment):
            process_batch(
                job,
                "sensor_messages",
                batch_key,
                [message(time, 1, 50) for time in times],
            )
        else:
            process_batch(
                job,
                "sensor_readings",
                batch_key,
                [("e", time, 1, 50.0, utc_from_epoch(time)) for time in times],
            )

    process_hours("past", range(1, 2000))
    assert 0 < measure_rows_read(spark, lambda: process_hours("now", [2000])) < 100


def test_published_output_has_each_message_once_after_correction(spark, tmp_path):
    job = HourlyEnrichment(spark, str(tmp_path))
    process_batch(
        job,
        "sensor_messages",
        "a",
        [message(t, 1 + t % 2, 40) for t in (3600, 3601, 7200)],
    )
    for _ in range(2):
        process_batch(job, "sensor_messages", "b", [message(10, 1, 80)])
    published_df = spark.read.json(str(tmp_path / "processed_readings"))
    assert_rows_equal(
        published_df.select("log_offset", "avg_reading"),
        [(10, None), (3600, 40.0), (3601, None), (7200, 40.0)],
    )


def test_features_stay_cached_for_one_hour_despite_store_updates(spark, tmp_path):
    times = (0, 2000, 5000)
    writes = [(n, time + n, float(time), 1.0, time) for time in times for n in (1, 2)]
    arrivals = [
        (100, 1),
        (3000, 2),
        (3699, 1),
        (3700, 1),
        (6599, 2),
        (6600, 2),
        (6601, 3),
    ]
    messages = [message(second, device_id, 1) for second, device_id in arrivals]
    data_dir = write_tables(
        tmp_path / "in", sensor_messages=messages, feature_writes=writes
    )
    enriched_df = JOBS["live_cached_enrichment"](spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(
        enriched_df.select("log_offset", "avg_reading", "fetched_at"),
        [
            (100, 0.0, utc_from_epoch(100)),
            (3000, 2000.0, utc_from_epoch(3000)),
            (3699, 0.0, utc_from_epoch(100)),
            (3700, 2000.0, utc_from_epoch(3700)),
            (6599, 2000.0, utc_from_epoch(3000)),
            (6600, 5000.0, utc_from_epoch(6600)),
            (6601, None, utc_from_epoch(6601)),
        ],
    )
    stream_dir = tmp_path / "out" / "streams" / "live_enrichment"
    assert len(list(stream_dir.glob("store/current/v*"))) == 2
    assert spark.read.text(str(stream_dir / "processed_readings")).count() == len(
        arrivals
    )


def test_duplicate_event_is_rewritten_only_with_earlier_arrival_time(spark, tmp_path):
    job = EventDeduplication(spark, str(tmp_path))
    for batch_key, second in {"first": 5, "same": 5, "later": 6, "earlier": 4}.items():
        process_batch(
            job,
            "sensor_readings",
            batch_key,
            [("e", 1, 1, 50.0, utc_from_epoch(second))],
        )
        assert job.events.read_batch(batch_key).count() == (
            batch_key in ("first", "earlier")
        )
    assert_rows_equal(job.result().select("arrived_at"), [(utc_from_epoch(4),)])


def test_repairable_dead_letters_are_reingested_exactly_once(spark, tmp_path):
    valid = {"event_id": "e", "timestamp": 60, "device_id": 7, "reading_value": 80}
    repairable = [
        {key.upper(): value for key, value in valid.items()},
        {key: str(value) for key, value in valid.items()},
        *(
            {**valid, "timestamp": time}
            for time in (60.9, "60.9", "1970-01-01 00:01:00")
        ),
    ]
    unrepairable = [
        {**valid, "device_id": None, "DEVICE_ID": 7},
        *({**valid, "device_id": device_id} for device_id in (7.0, "7.0", " 7", "0")),
        *(
            {**valid, "timestamp": t}
            for t in ("2025-02-30 00:00:00", "1970-01-01T00:01:00", "6,0")
        ),
        *({**valid, "reading_value": value} for value in ("8e1", "80.", "101", "NaN")),
        {**valid, "event_id": 5},
    ]
    payloads = map(json.dumps, [*repairable, *unrepairable, valid])
    messages = [
        (0, offset, utc_from_epoch(0), payload)
        for offset, payload in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path / "in", sensor_messages=messages)
    out_dir = tmp_path / "out"
    for _ in range(2):
        outcomes_df = JOBS["dead_letter_replay"](spark, data_dir, str(out_dir))
    expected = [(True, "e", 60, 7, 80.0)] * 5 + [(False, None, None, None, None)] * len(
        unrepairable
    )
    assert_rows_equal(
        outcomes_df, [(0, offset, *outcome) for offset, outcome in enumerate(expected)]
    )
    assert (
        SensorIngest(spark, str(out_dir / "streams" / "ingest")).result().count()
        == 3 * 5
    )
    remaining_df = spark.read.parquet(
        str(out_dir / "streams" / "dead_letter_replay" / "remaining")
    )
    assert_rows_equal(
        remaining_df.select("payload"), zip(map(json.dumps, unrepairable))
    )


def test_every_measurement_is_exported_with_its_own_fields(spark, tmp_path):
    now = RUN_EPOCH - 1
    fields = ["", "A", "a", "a,`b`.c", "device_tag"]
    points = [
        (n, "odd/name*", None, name, float(n), utc_from_epoch(now))
        for n, name in enumerate(fields)
    ]
    points += [(8, "sensor_readings", "1", "reading_value", 1.0, utc_from_epoch(now))]
    points += [(9, "retired", "1", "reading_value", 1.0, utc_from_epoch(0))]
    tables = {"sensor_points": points, "sensor_messages": [message(now, 1, 2)]}
    out_dir = tmp_path / "out"
    result_df = JOBS["stream_to_series_export"](
        spark, write_tables(tmp_path, **tables), str(out_dir)
    )
    expected = [
        ("odd/name*", None, utc_from_epoch(now), name, float(n))
        for n, name in enumerate(fields)
    ]
    assert_rows_equal(
        result_df,
        [
            *expected,
            ("sensor_readings", "1", utc_from_epoch(now), "reading_value", 2.0),
        ],
    )
    assert len(list(out_dir.glob("iot_data/*/iot_data_20250701_000000"))) == 2


def test_in_order_messages_are_enriched_without_revisions(spark, tmp_path):
    job = HourlyEnrichment(spark, str(tmp_path))
    process_batch(
        job, "sensor_messages", "a", [message(10, 1, 40), message(3600, 1, 60)]
    )
    process_batch(
        job, "sensor_messages", "b", [message(3700, 1, 20), message(9000, 1, 30)]
    )
    assert job.topic.read().count() == 4
    assert_rows_equal(
        job.result().select("log_offset", "normalized_reading", "avg_reading"),
        [(10, None, None), (3600, 1.5, 20.0), (3700, 0.5, 20.0), (9000, 0.5, 30.0)],
    )


def test_late_reading_merges_two_sessions(spark, tmp_path):
    job = DeviceSessions(spark, str(tmp_path))
    process_batch(
        job,
        "sensor_readings",
        "a",
        [("e", time, 1, 80.0, utc_from_epoch(0)) for time in (100, 3700, 5501)],
    )
    process_batch(
        job, "sensor_readings", "b", [("e", 1900, 1, 20.0, utc_from_epoch(0))]
    )
    assert_rows_equal(
        job.result(), [(1, 100, 3700, 3, 2, 60.0), (1, 5501, 5501, 1, 1, 80.0)]
    )


def test_order_update_retracts_previous_amount_without_precision_loss(spark, tmp_path):
    job = LiveCustomerTotals(spark, str(tmp_path))
    initial_orders = [("a", 1, "1", "7", "1e300", ""), ("a", 2, "2", "7", "0.1", "")]
    process_batch(
        job, "raw_orders", "a", [*initial_orders, ("a", 3, "3", "8", "5", "")]
    )
    process_batch(
        job,
        "raw_orders",
        "b",
        [("b", 1, "1", "7", "0.2", ""), ("b", 2, "3", None, "5", "")],
    )
    assert set(job.result().collect()) == {(7, 0.3, 2), (None, 5.0, 1)}


class TimeVaryingFeatureStore:
    """Fake feature store that returns the time of each read as `avg_reading`."""

    def __init__(self, spark):
        self.spark = spark
        self.now = 0.0

    def read(self, devices=None):
        rows = [(device_id, self.now, 1.0) for device_id in (1, 2)]
        return create_df(
            self.spark, "device_id bigint, avg_reading double, max_reading double", rows
        )

    def served(self, cache, now, device_ids):
        self.now = now
        features_df = cache.features_for(
            create_df(self.spark, "device_id bigint", zip(device_ids))
        )
        return dict(features_df.select("device_id", "avg_reading").collect())


def test_snapshot_cache_reloads_after_one_hour(spark, tmp_path):
    store = TimeVaryingFeatureStore(spark)
    cache = SnapshotCache(spark, str(tmp_path), store.read, clock=lambda: store.now)
    assert (
        store.served(cache, 0.0, [1])
        == store.served(cache, 3599.0, [1, 2])
        == {1: 0, 2: 0}
    )
    assert store.served(cache, 3600.0, [1, 2]) == {1: 3600, 2: 3600}


def test_device_cache_expires_each_entry_one_hour_after_fetch(spark, tmp_path):
    store = TimeVaryingFeatureStore(spark)
    cache = DeviceCache(spark, str(tmp_path), store.read, clock=lambda: store.now)
    assert store.served(cache, 0.0, [1, 3]) == {1: 0, 3: None}
    assert store.served(cache, 3599.0, [1, 2]) == {1: 0, 2: 3599}
    assert store.served(cache, 3600.0, [1, 2]) == {1: 3600, 2: 3599}
