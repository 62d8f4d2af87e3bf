"""Validation of lineage edge registration requests against the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    struct,
    when,
)

from flowline.operators.joins import lookup

# The type name that metadata catalogs use for a transformation from one dataset to another.
EDGE_TYPE = "Process"
REGISTERED = "registered"


def validate_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Set each request's `status` to "registered", "unknown_source" or "unknown_target"."""
    datasets = catalog.select("dataset_name").distinct().withColumn("known", lit(True))
    joined = lookup(
        requests, datasets.toDF("source_name", "source_known"), ["source_name"]
    )
    joined = lookup(
        joined, datasets.toDF("target_name", "target_known"), ["target_name"]
    )
    status = (
        when(col("source_known").isNull(), "unknown_source")
        .when(col("target_known").isNull(), "unknown_target")
        .otherwise(REGISTERED)
    )
    return joined.select(
        "source_name",
        "target_name",
        "requested_at",
        lit(EDGE_TYPE).alias("type_name"),
        coalesce("attrs", array()).alias("attrs"),
        status.alias("status"),
    )


def get_attribute(name: str) -> Column:
    """Return the value of a request's first attribute called `name`, or null if absent."""
    return get(F.filter("attrs", lambda attr: attr.attr_name == name), 0).attr_value


def summarize_jobs(validated: DataFrame) -> DataFrame:
    """Count requests, rejections and distinct registered edges, sources and targets per job."""
    is_registered = col("status") == REGISTERED
    edge = when(is_registered, struct("source_name", "target_name"))
    edge_stats = validated.groupBy(
        get_attribute("job").alias("job_name"), edge.alias("edge")
    ).agg(
        count("*").alias("requests"),
        count_if(~is_registered).alias("refused"),
        F.max("requested_at").alias("last_requested"),
    )
    return edge_stats.groupBy("job_name").agg(
        F.sum("requests").alias("requests"),
        F.sum("refused").alias("refused"),
        count("edge").alias("edges"),
        count_distinct("edge.source_name").alias("sources"),
        count_distinct("edge.target_name").alias("targets"),
        F.max("last_requested").alias("last_requested"),
    )
