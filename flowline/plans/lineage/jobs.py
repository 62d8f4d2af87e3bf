"""Entry points for the lineage jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowline.plans.lineage.graph import LineageGraph
from flowline.plans.lineage.registration import validate_requests, summarize_jobs
from flowline.sources.catalog import load
from flowline.sources.files import write_parquet
from flowline.workspace import resolve_output_dir, releases_scratch


def _load_requests_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "lineage_edges"), load(
        spark, data_dir, "catalog_datasets"
    )


@releases_scratch
def _run_graph_query(
    requests: DataFrame,
    catalog: DataFrame,
    question: Callable[[LineageGraph], DataFrame],
) -> DataFrame:
    """Run a query on the lineage graph, then release the graph's scratch storage.

    The returned DataFrame must not read from the materialized graph.
    """
    return question(LineageGraph.of(requests, catalog))


def lineage_registration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register edges whose source and target are in the catalog; reject the rest with a reason.

    The output is partitioned by status: `lineage/status=registered` is the lineage table, and
    each rejection reason has its own partition. A rerun overwrites all partitions.
    """
    validated = validate_requests(*_load_requests_and_catalog(spark, data_dir))
    output_path = f"{resolve_output_dir(spark, out_dir)}/lineage"
    return write_parquet(validated, output_path, partition_by=["status"])


def lineage_job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source datasets, target datasets and rejected requests for each job."""
    return summarize_jobs(
        validate_requests(*_load_requests_and_catalog(spark, data_dir))
    )


def lineage_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downstream datasets affected by a change to each dataset, and flag root sources."""
    return LineageGraph.of(*_load_requests_and_catalog(spark, data_dir)).downstream()


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the catalog into connected components that can be moved or governed independently."""
    return _run_graph_query(
        *_load_requests_and_catalog(spark, data_dir), LineageGraph.groups
    )


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circular dependencies between datasets."""
    return _run_graph_query(
        *_load_requests_and_catalog(spark, data_dir), LineageGraph.loops
    )


def lineage_rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a full backfill in topological order, so each dataset is rebuilt after its inputs."""
    return LineageGraph.of(*_load_requests_and_catalog(spark, data_dir)).rebuild_waves()
