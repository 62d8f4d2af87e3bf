"""Tests that streaming results are independent of batch boundaries, batch order and crashes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from flowline.registry import JOBS
from flowline.sources.catalog import SCHEMAS
from tests.awkward_tables import generate_edge_case_tables
from tests.support import create_arrow_table, assert_matches_sql, get_reference_sql

STREAM_JOBS = [
    name
    for name in JOBS
    if ".streaming." in JOBS[name].__module__ and get_reference_sql(name)
]
DEFAULT_STREAM_SOURCES = {
    "sensor_messages",
    "sensor_readings",
    "sensor_points",
    "raw_orders",
}
STREAM_SOURCE_OVERRIDES = {
    "feature_store_upsert": {"feature_writes"},
    "stream_to_series_export": {"sensor_messages"},
}
NUM_INPUT_BATCHES = 3


class SimulatedCrash(Exception):
    pass


def crash_once_after_writing_each_table(monkeypatch, out_dir):
    written_dirs = set()

    def inject_crash(original_write):
        def write_then_crash(writer, path, *args):
            original_write(writer, path, *args)
            table_dir = Path(path).parent
            if table_dir.is_relative_to(out_dir) and table_dir not in written_dirs:
                written_dirs.add(table_dir)
                raise SimulatedCrash(path)

        return write_then_crash

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, inject_crash(getattr(DataFrameWriter, method))
        )


def deliver(data_dir, tables, stream_sources, batch_index):
    """Append one batch of each streaming source; write static tables in full with batch 0."""
    for name, rows in tables.items():
        if name in stream_sources or batch_index == 0:
            table_dir = data_dir / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            batch_rows = (
                rows[batch_index::NUM_INPUT_BATCHES] if name in stream_sources else rows
            )
            pq.write_table(
                create_arrow_table(SCHEMAS[name], batch_rows),
                table_dir / f"{batch_index}.parquet",
            )


def run_with_restarts(job, *args):
    while True:
        try:
            return job(*args)
        except (SimulatedCrash, StreamingQueryException) as error:
            if SimulatedCrash.__name__ not in f"{type(error)} {error}":
                raise


@pytest.mark.usefixtures("foreign_time_zone")
@pytest.mark.parametrize("job", STREAM_JOBS)
def test_out_of_order_batches_and_crashes_do_not_change_result(
    spark, tmp_path, request, job
):
    data_dir = tmp_path / "tables"
    out_dir = tmp_path / "out"
    job_args = (spark, str(data_dir), str(out_dir))
    tables = generate_edge_case_tables()
    stream_sources = STREAM_SOURCE_OVERRIDES.get(job, DEFAULT_STREAM_SOURCES)

    deliver(data_dir, tables, stream_sources, 0)
    JOBS[job](*job_args)

    deliver(data_dir, tables, stream_sources, 1)
    with pytest.MonkeyPatch.context() as monkeypatch:
        crash_once_after_writing_each_table(monkeypatch, out_dir)
        run_with_restarts(JOBS[job], *job_args)

    deliver(data_dir, tables, stream_sources, 2)
    request.getfixturevalue("cut_heavy_keys")
    assert_matches_sql(JOBS[job](*job_args), job, str(data_dir))
