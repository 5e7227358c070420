"""Connected components of a graph with bigint nodes.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), and converges in a number of iterations that is
polylogarithmic in the component size. It adds two optimizations: each task first contracts the
edges in its own partition, and converged components are set aside after every iteration.

Edges always point from ``node`` to a ``parent`` with a lower id.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from cratehouse.operators.joins import prepare_skew_join
from cratehouse.operators.sets import union_all
from cratehouse.session import materialize


def group_by_shared_tags(members: DataFrame, tags: DataFrame, key: str) -> DataFrame:
    """Group members that share a tag, directly or transitively.

    ``tags`` contains ``key`` plus the columns that together identify a tag. Returns every member's
    ``key``, the minimum key of its group as ``group_id``, and ``group_size``. Members sharing a tag
    are linked to its minimum key rather than pairwise, so there is at most one edge per tag row.
    """
    tag_cols = [column for column in tags.columns if column != key]
    key_range = tags.groupBy(*tag_cols).agg(
        F.min(key).alias("parent"), F.max(key).alias("highest")
    )
    shared_tags = prepare_skew_join(key_range.filter("parent < highest"))
    edges = tags.join(shared_tags, tag_cols).select(col(key).alias("node"), "parent")
    components = connected_components(edges.filter("node > parent"))

    group_sizes = components.groupBy("parent").agg((count("*") + 1).alias("group_size"))
    labelled_df = members.select(col(key).alias("node")).join(
        components, "node", "left"
    )
    labelled_df = labelled_df.withColumn("parent", coalesce("parent", "node"))
    return labelled_df.join(prepare_skew_join(group_sizes), "parent", "left").select(
        col("node").alias(key),
        col("parent").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to its component's root (the minimum node)."""
    converged = []
    while True:
        edges = materialize(_contract_within_partitions(edges.distinct()))
        active_nodes = materialize(_unsettled_nodes(edges))
        if active_nodes.isEmpty():
            return union_all([*converged, edges])
        parents = edges.join(active_nodes, "node", "left_semi").select("parent")
        active_parents = materialize(
            union_all([parents, active_nodes.toDF("parent")]).distinct()
        )
        converged.append(edges.join(active_parents, "parent", "left_anti"))
        edges = materialize(
            _large_star(edges.join(active_parents, "parent", "left_semi"))
        )
        edges = _small_star(edges)


def _unsettled_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or both a parent and a child. A star graph has none."""
    endpoints = union_all(
        [
            edges.selectExpr("node", "1 AS parents", "0 AS children"),
            edges.selectExpr("parent AS node", "0 AS parents", "1 AS children"),
        ]
    )
    counts = endpoints.groupBy("node").agg(
        (F.sum("parents") + F.max("children")).alias("roles")
    )
    return counts.filter("roles > 1").select("node")


def _min_parents(edges: DataFrame) -> DataFrame:
    return prepare_skew_join(edges.groupBy("node").agg(F.min("parent").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reparent each node's children to that node's minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = edges.join(grandparents, "parent", "left")
    return joined_df.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and link its other parents to that minimum."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined_df = edges.join(_min_parents(edges), "node")
    return joined_df.select(child.alias("node"), col("lowest").alias("parent"))


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with star graphs that preserve connectivity."""

    # Nested so that it is pickled by value and executors do not need the library installed.
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.column_stack(batch.columns) for batch in batches]
        if not edge_arrays:
            return
        nodes, endpoints = np.unique(np.concatenate(edge_arrays), return_inverse=True)
        endpoints = endpoints.reshape(-1, 2)
        root = np.arange(len(nodes))
        while len(endpoints):
            np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
        parents = nodes[root]
        is_child = nodes != parents
        yield pa.record_batch({"node": nodes[is_child], "parent": parents[is_child]})

    return edges.select("node", "parent").mapInArrow(
        contract_partition, "node bigint, parent bigint"
    )
