"""Queries over the full lineage graph."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, zeroifnull

from flowline.operators import graphs
from flowline.operators.joins import lookup
from flowline.plans.lineage.registration import REGISTERED, validate_requests
from flowline.workspace import materialize


@dataclass(frozen=True)
class LineageGraph:
    """Directed graph of catalog datasets and registered lineage edges, excluding self-loops."""

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, requests: DataFrame, catalog: DataFrame) -> LineageGraph:
        """Build the graph from lineage requests, ignoring rejected and duplicate requests."""
        edges = (
            validate_requests(requests, catalog)
            .where(col("status") == REGISTERED)
            .select(
                col("source_name").alias("source"), col("target_name").alias("target")
            )
            .where(col("source") != col("target"))
        )
        nodes = catalog.select(col("dataset_name").alias("node")).distinct()
        return cls(nodes, materialize(edges.distinct()))

    def downstream(self) -> DataFrame:
        """Return each dataset's downstream datasets, with the shortest path length in hops.

        `from_origin` is true for root datasets, which have no upstream dependencies.
        """
        paths = graphs.shortest_paths(self.edges).withColumnRenamed("source", "node")
        return lookup(paths, self._input_counts(), ["node"]).select(
            col("node").alias("dataset_name"),
            col("target").alias("downstream_name"),
            "hops",
            col("inputs").isNull().alias("from_origin"),
        )

    def groups(self) -> DataFrame:
        """Return each dataset's connected component, labelled by its minimum dataset name."""
        components = graphs.connected_components(self.nodes, self.edges)
        return components.toDF("dataset_name", "group_name", "group_size")

    def loops(self) -> DataFrame:
        """Return the datasets that are part of a dependency cycle.

        Each strongly connected component is labelled by its minimum dataset name.
        """
        return graphs.strong_components(self.edges).toDF(
            "dataset_name", "loop_name", "loop_size"
        )

    def rebuild_waves(self) -> DataFrame:
        """Return each dataset's rebuild wave (topological level).

        Datasets in or downstream of a cycle are marked as blocked.
        """
        levels = graphs.topological_levels(self.nodes, self.edges)
        return levels.join(self._input_counts(), "node", "left").select(
            col("node").alias("dataset_name"),
            zeroifnull("inputs").alias("inputs"),
            col("level").isNull().alias("blocked"),
            col("level").alias("wave"),
        )

    def _input_counts(self) -> DataFrame:
        return self.edges.groupBy(col("target").alias("node")).agg(
            count("*").alias("inputs")
        )
