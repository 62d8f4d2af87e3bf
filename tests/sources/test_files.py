import csv
import json
import math
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from flowline.sources.files import (
    BatchFolder,
    read_csv,
    read_documents,
    write_by_day,
    write_csv,
    write_json,
    write_parquet,
    write_single_csv,
)
from flowline.sources.snapshots import write_extract
from tests.support import RUN_EPOCH, assert_rows_equal, utc_from_epoch, create_df


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.none() | st.text() | st.text('"\\,\r\n #\0'), min_size=40, max_size=80)
)
@example(
    [
        None,
        "",
        " a ",
        "a\r\nb",
        "\r",
        '""',
        '\\"',
        "\\",
        "\ufeff",
        "text",
        "x" * 100_000,
    ]
)
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    rows = [(text, index, text) for index, text in enumerate(texts)]
    df = create_df(spark, "text string, number int, again string", rows).coalesce(1)
    assert_rows_equal(write_csv(df, str(tmp_path_factory.mktemp("csv"))), rows)


@pytest.mark.usefixtures("foreign_time_zone")
@pytest.mark.parametrize("write", [write_csv, write_json, write_parquet])
def test_extreme_values_round_trip(spark, tmp_path, write):
    rows = [
        (2**63 - 1, 5e-324, Decimal("-99999999.99"), utc_from_epoch(0.000001)),
        (-(2**63), math.nan, Decimal("0.00"), utc_from_epoch(-62_135_596_800)),
        (0, -math.inf, None, utc_from_epoch(253_402_300_799)),
        (None, None, None, None),
    ]
    df = create_df(spark, "n bigint, x double, d decimal(10,2), t timestamp", rows)
    assert_rows_equal(write(df, str(tmp_path / "out")), rows)


def test_read_csv_returns_strings_unless_schema_inference_is_enabled(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b"n,x\r\n1,2.5\r\n,3\r\n")
    assert_rows_equal(read_csv(spark, str(tmp_path)), [("1", "2.5"), (None, "3")])
    assert_rows_equal(
        read_csv(spark, str(tmp_path), infer=True), [(1, 2.5), (None, 3.0)]
    )


def test_write_single_csv_writes_one_header_and_overwrites_existing_file(
    spark, tmp_path
):
    target = tmp_path / "orders.csv"
    for row_count in (9, 3):
        stored_df = write_parquet(
            spark.range(row_count, numPartitions=3), str(tmp_path / "stored rows")
        )
        write_single_csv(stored_df, str(target))
    assert not list(tmp_path.glob("_staging*"))
    with target.open() as csv_file:
        assert sorted(row["id"] for row in csv.DictReader(csv_file)) == ["0", "1", "2"]


def test_write_by_day_overwrites_only_specified_partitions(spark, tmp_path):
    day1, day2, day3 = (date(2025, 6, day) for day in (1, 2, 3))
    schema = "day date, n int"
    output_dir = str(tmp_path / "days")
    write_by_day(
        create_df(spark, schema, [(day1, 1), (day2, 2), (day3, 3)]), output_dir, "day"
    )
    overwrite_days_df = create_df(spark, "day date", [(day2,), (day3,)])
    stored_df = write_by_day(
        create_df(spark, schema, [(day3, 4)]), output_dir, "day", overwrite_days_df
    )
    assert_rows_equal(stored_df, [(day1, 1), (day3, 4)])


def test_extracts_are_timestamped_and_skipped_when_empty(spark, tmp_path):
    write_extract(spark.range(5), str(tmp_path), utc_from_epoch(RUN_EPOCH))
    rerun_df = write_extract(spark.range(2), str(tmp_path), utc_from_epoch(RUN_EPOCH))
    write_extract(spark.range(1), str(tmp_path), utc_from_epoch(RUN_EPOCH + 61))
    write_extract(spark.range(0), str(tmp_path), utc_from_epoch(RUN_EPOCH + 99))
    assert rerun_df.count() == 2
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "iot_data_20250701_000000",
        "iot_data_20250701_000101",
    ]


def test_read_documents_drops_internal_id(spark, tmp_path):
    (tmp_path / "documents.json").write_text(json.dumps({"_id": "a1", "device_id": 7}))
    assert_rows_equal(read_documents(spark, "json", {"path": str(tmp_path)}), [(7,)])


def test_batch_folder_appends_idempotently_and_ignores_incomplete_batches(
    spark, tmp_path
):
    folder = BatchFolder(spark, str(tmp_path), "id bigint")
    assert folder.read().count() == 0
    for key in ("a", "a", "b"):
        folder.append(spark.range(2), key)
    assert folder.read().count() == spark.read.parquet(str(tmp_path)).count() == 4
    (tmp_path / "batch_key=b" / "_SUCCESS").unlink()
    assert folder.read().count() == 2
    folder.append(spark.range(2), "b")
    assert folder.read().count() == 4
    with pytest.raises(ValueError, match="only letters"):
        folder.append(spark.range(2), "b/../..")
