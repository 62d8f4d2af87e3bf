"""Ingest, validate and transform the order files delivered by the branches.

Each raw record holds string values and is identified by `file_name` and `line_no`. File names sort
in delivery order, so deduplication keeps the latest record for each order.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    lag,
    lead,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    raise_error,
    replace,
    split,
    struct,
    translate,
    url_decode,
    when,
    zeroifnull,
)

from flowline.operators.joins import anti_join, lookup
from flowline.operators.profiling import infer_types
from flowline.operators.quality import (
    broken_rule_names,
    first_failed_rule,
    passes_all_rules,
    raise_first_failure,
    require_non_empty,
    validate,
)
from flowline.operators.ranking import keep_last
from flowline.operators.sequences import Sequences
from flowline.operators.unions import union_all
from flowline.plans.orders.processing import (
    ORDER_COLUMNS,
    OrderZones,
    finalize_orders,
    compute_customer_totals,
    cast_order_columns,
)
from flowline.plans.orders.rules import BATCH_SUITE, RAW_FILE_SUITE
from flowline.session import run_concurrently
from flowline.sources.files import read_csv, write_csv, write_parquet, write_single_csv
from flowline.workspace import cached, materialize, short_lived_scratch

log = logging.getLogger(__name__)

DELIVERY_ORDER = ("file_name", "line_no")

# The inferred types expected for each column of a well-formed file.
EXPECTED_TYPES = {
    "order_id": ("bigint",),
    "customer_id": ("bigint",),
    "amount": ("bigint", "double"),
    "order_date": ("timestamp",),
}


def read_deliveries(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read the CSV files at `path` as string records, numbered from 1 in each file.

    Columns are mapped by each file's header, and the read fails if a required column is missing.
    Lines may end in LF or CRLF. Raw values are preserved, except that empty ones become null.
    Disable `multiline` when no value contains a line break, so that large files can be split.
    """
    cell_columns = [f"cell_{i}" for i in range(len(ORDER_COLUMNS))]
    schema = ", ".join(f"{name} string" for name in cell_columns)
    sort_keys = {
        "split_start": col("_metadata.file_block_start"),
        "read_order": monotonically_increasing_id(),
    }
    metadata = [
        "_metadata.file_name",
        *(expr.alias(name) for name, expr in sort_keys.items()),
    ]
    lines = spark.read.text(path, lineSep="\n").select(*metadata, "value")
    header = min_by("value", struct(*sort_keys))
    header_names = split(translate(header, '"\r\ufeff', ""), ",")
    headers = materialize(
        lines.groupBy("file_name").agg(
            header.endswith("\r").alias("crlf"),
            *(
                array_position(header_names, name).alias(f"{name}_place")
                for name in ORDER_COLUMNS
            ),
        )
    )

    # Set lineSep explicitly: auto-detection would also rewrite line breaks inside values.
    crlf_files = headers.where("crlf").select("file_name").collect()
    has_crlf = col("_metadata.file_name").isin([row.file_name for row in crlf_files])
    records = union_all(
        read_csv(
            spark, path, schema, multiline=multiline, header="false", lineSep=line_sep
        )
        .where(file_filter)
        .select(*metadata, array(*cell_columns).alias("cells"))
        for line_sep, file_filter in (("\n", ~has_crlf), ("\r\n", has_crlf))
    )
    numbered = Sequences.of(
        materialize(records), ["file_name"], list(sort_keys)
    ).numbered("line")

    def extract_column(name: str) -> Column:
        pos = col(f"{name}_place").cast("int")
        error = raise_error(concat("file_name", lit(f": the header lacks {name}")))
        return when(pos.between(1, len(cell_columns)), get("cells", pos - 1)).otherwise(
            error
        )

    return lookup(numbered.rows().where("line > 1"), headers, ["file_name"]).select(
        url_decode(replace("file_name", lit("+"), lit("%2B"))).alias("file_name"),
        (col("line") - 1).cast("bigint").alias("line_no"),
        *(extract_column(name).alias(name) for name in ORDER_COLUMNS),
    )


def land_deliveries(
    spark: SparkSession, path: str, table_path: str, multiline: bool = True
) -> DataFrame:
    """Overwrite the raw order table at `table_path` with the CSV records at `path`, and return it.

    Raises `EmptyInputError` and leaves the table unchanged if there are no records.
    """
    with short_lived_scratch(spark):
        records = read_deliveries(spark, path, multiline)
        require_non_empty(records, "order deliveries")
        return write_parquet(records, table_path)


def validate_files(typed_df: DataFrame, reports_dir: str, enforce: bool) -> DataFrame:
    """Validate each file against the raw-file rules, then write and return the report.

    If `enforce` is set, raises `ValidationError` for the first invalid file's first failed rule
    after writing the report.
    """
    results = validate(typed_df, RAW_FILE_SUITE, by=["file_name"]).drop("checked_rows")
    report = write_parquet(results, f"{reports_dir}/raw_file_validation")
    if enforce:
        raise_first_failure(report, col("file_name"))
    return report


def file_verdicts(typed_df: DataFrame) -> DataFrame:
    """Return each file's `initial_count` and, if the file is rejected, its first `failed_rule`."""
    return typed_df.groupBy("file_name").agg(
        count("*").alias("initial_count"),
        first_failed_rule(BATCH_SUITE).alias("failed_rule"),
    )


def get_accepted_orders(typed_df: DataFrame, file_results: DataFrame) -> DataFrame:
    """Return the latest record for each order, excluding rejected files.

    If `file_results` is materialized, Spark knows its size and shuffles the records only once.
    """
    rejected = file_results.where(col("failed_rule").isNotNull())
    return keep_last(
        anti_join(typed_df, rejected, ["file_name"]), ["order_id"], DELIVERY_ORDER
    )


def audit_files(file_results: DataFrame, accepted: DataFrame) -> DataFrame:
    """Count each file's rejected, duplicate and retained records, and its filled null amounts."""
    accepted_counts = accepted.groupBy("file_name").agg(
        count("*").alias("kept"), count_if(col("amount").isNull()).alias("filled")
    )
    initial_count = col("initial_count")
    final_count = zeroifnull("kept")
    rejected_count = when(col("failed_rule").isNotNull(), initial_count).otherwise(0)
    return lookup(file_results, accepted_counts, ["file_name"]).select(
        "file_name",
        initial_count,
        rejected_count.alias("rejected_rows"),
        (initial_count - rejected_count - final_count).alias("duplicate_rows"),
        final_count.alias("final_count"),
        zeroifnull("filled").alias("filled_amounts"),
    )


def transform_deliveries(
    records: DataFrame,
    zones: OrderZones,
    run_time: datetime,
    single_file: str | None = None,
) -> DataFrame:
    """Clean raw records, write them to the processed zone and return the output as read back.

    One invalid record rejects its whole file; other files are still processed. Also writes reports
    of rejected files, customer totals and row counts. Raises `EmptyInputError` on empty input.
    """
    require_non_empty(records, "order deliveries")
    typed_df = cast_order_columns(records)
    file_results = write_parquet(
        file_verdicts(typed_df), f"{zones.reports}/file_verdicts"
    )
    with cached(get_accepted_orders(typed_df, file_results)) as accepted:
        totals = compute_customer_totals(accepted)
        processed, rejected_count, _, _ = run_concurrently(
            partial(write_csv, finalize_orders(accepted, run_time), zones.processed),
            file_results.where(col("failed_rule").isNotNull()).count,
            partial(write_parquet, totals, f"{zones.reports}/customer_totals"),
            partial(
                write_parquet,
                audit_files(file_results, accepted),
                f"{zones.reports}/row_counts",
            ),
        )
    if rejected_count:
        log.warning(
            "%d file(s) were rejected; see %s/file_verdicts",
            rejected_count,
            zones.reports,
        )
    if single_file is not None:
        write_single_csv(processed, single_file)
    return processed


def validate_records(records: DataFrame) -> DataFrame:
    """Cast each record and list the raw-file rules it violates in `failed_rules`.

    The raw string values are preserved in the `original` struct.
    """
    typed_df = cast_order_columns(
        records.withColumn("original", struct(*ORDER_COLUMNS))
    )
    validated_df = typed_df.withColumn(
        "failed_rules", broken_rule_names(RAW_FILE_SUITE)
    )
    return validated_df.withColumn("quarantined", col("failed_rules").isNotNull())


def passing_records(validated_df: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return validated_df.where(~col("quarantined")).select(
        *DELIVERY_ORDER, *ORDER_COLUMNS
    )


def get_quarantined_records(validated_df: DataFrame) -> DataFrame:
    """Return the invalid records with their raw values and failed rules."""
    return validated_df.where("quarantined").select(
        *DELIVERY_ORDER, "original.*", "failed_rules"
    )


def quarantine_invalid_records(
    records: DataFrame, valid_dir: str, quarantine_dir: str
) -> DataFrame:
    """Write valid and invalid records separately, and return each written record's status."""
    validated_df = validate_records(records)
    valid_df = write_parquet(passing_records(validated_df), valid_dir)
    invalid_df = write_parquet(get_quarantined_records(validated_df), quarantine_dir)
    results = union_all(
        [validate_records(invalid_df), valid_df.withColumn("quarantined", lit(False))]
    )
    return results.drop("order_date", "original")


def find_duplicate_orders(typed_df: DataFrame) -> DataFrame:
    """Return orders with multiple records, flagging conflicts in customer or amount."""
    summary = (
        typed_df.where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            count("*").alias("records"),
            count_distinct("file_name").alias("files"),
            count_distinct(struct("customer_id", "amount")).alias("versions"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
    )
    conflicting = (col("versions") > 1).alias("conflicting")
    return summary.where(col("records") > 1).select(
        "order_id",
        "records",
        "files",
        "versions",
        conflicting,
        "first_file",
        "last_file",
    )


def build_order_versions(typed_df: DataFrame) -> DataFrame:
    """Build each order's change history, with one row per version.

    A version is a run of consecutive valid records with the same customer and amount. Versions are
    numbered from 1 in delivery order, and the latest is flagged `is_current`.
    """
    tracked_values = struct("customer_id", "amount")

    def build_boundary_flags(window: WindowSpec) -> dict[str, Column]:
        return {
            "restated": ~lag(tracked_values).over(window).eqNullSafe(tracked_values),
            "is_last": lead("line_no").over(window).isNull(),
        }

    valid_df = typed_df.where(passes_all_rules(BATCH_SUITE)).drop("order_date")
    versions = (
        Sequences.of(materialize(valid_df), ["order_id"], DELIVERY_ORDER)
        .sliding(build_boundary_flags, before=1, after=1)
        .segments(
            col("restated"),
            customer_id=F.max("customer_id"),
            amount=F.max("amount"),
            first_file=F.min("file_name"),
            records=count("*"),
            is_current=bool_or("is_last"),
        )
    )
    return versions.rows().withColumnRenamed("segment_no", "version_no")


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Infer each file's column types and flag unexpected ones as `drifted`."""
    expected = map_from_arrays(
        lit(list(EXPECTED_TYPES)),
        lit([list(types) for types in EXPECTED_TYPES.values()]),
    )
    is_expected_type = array_contains(
        expected[col("column_name")], col("inferred_type")
    )
    inferred = infer_types(records, ORDER_COLUMNS, by=["file_name"])
    return inferred.withColumn("drifted", (col("value_count") > 0) & ~is_expected_type)
