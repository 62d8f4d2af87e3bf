import pytest

from flowline.sources.catalog import stream_in_batches, table_path
from flowline.streaming.base import for_each_batch
from tests.support import create_df, write_tables

LABELS = [(device_id, 1.0) for device_id in range(6)]


def collect_batch_sizes(spark, data_dir, work_dir, batches):
    labels_df = stream_in_batches(
        spark, data_dir, "device_labels", batches, f"{work_dir}/staging"
    )
    sizes = []
    query = for_each_batch(
        labels_df,
        lambda batch_df, _: sizes.append(batch_df.count()),
        f"{work_dir}/progress",
    )
    query.awaitTermination()
    return sizes


def test_file_backlog_respects_batch_byte_limit_without_staging(
    spark, tmp_path, monkeypatch
):
    writer = create_df(spark, "device_labels", LABELS).write.option(
        "maxRecordsPerFile", 1
    )
    writer.parquet(table_path(str(tmp_path), "device_labels"))
    monkeypatch.setattr("flowline.sources.files._BATCH_BYTES_PER_TASK", 1)
    assert collect_batch_sizes(spark, str(tmp_path), tmp_path, batches=2) == [1] * len(
        LABELS
    )
    assert not (tmp_path / "staging").exists()


@pytest.mark.parametrize("batches", [2, 3])
def test_single_file_is_split_into_batches_and_not_reprocessed_on_restart(
    spark, tmp_path, batches
):
    data_dir = write_tables(tmp_path / "in", device_labels=LABELS)
    assert (
        collect_batch_sizes(spark, data_dir, tmp_path, batches)
        == [len(LABELS) // batches] * batches
    )
    assert collect_batch_sizes(spark, data_dir, tmp_path, batches) == []
