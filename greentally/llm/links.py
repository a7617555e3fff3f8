"""Joins and connected components for skewed edge tables, where one node may have most edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greentally.operators.joins import broadcast_if_small
from greentally.storage import Scratch

LANE_ROWS = 1_000
TASK_LINKS = 1_000_000


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, sizes: DataFrame | None = None
) -> DataFrame:
    """Join `rows` to `table`, which must be unique on `key`, salting any skewed keys.

    `sizes` provides `n_rows` per key. If omitted, it is computed, so materialize `rows` first.
    Other keys are joined unsalted, which avoids shuffling a `table` already partitioned by `key`.
    """
    if sizes is None:
        sizes = rows.groupBy(key).agg(F.count("*").alias("n_rows"))
    salt_counts = sizes.select(key, F.ceil(F.col("n_rows") / LANE_ROWS).alias("lanes"))
    skewed_keys = broadcast_if_small(salt_counts.filter(F.col("lanes") > 1))
    if skewed_keys.isEmpty():
        return rows.join(table, key)
    num_salts = F.col("lanes")
    row_salt = F.pmod(F.xxhash64(*rows.columns), num_salts)
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    salted = rows.join(skewed_keys, key).withColumn("lanes", row_salt)
    replicated = table.join(skewed_keys, key).withColumn("lanes", F.explode(all_salts))
    unsalted = rows.join(skewed_keys, key, "anti").join(table, key)
    return unsalted.unionByName(salted.join(replicated, [key, "lanes"]).drop("lanes"))


def find_connected_components(
    scratch: Scratch, edges: DataFrame, task_links: int = TASK_LINKS
) -> DataFrame:
    """Rewrite (`node`, `other`) edges so each node points to the minimum node of its component.

    The minimum node itself has no row. In each iteration, tasks first contract up to `task_links`
    edges each into stars. Both endpoints of every edge then jump to the minimum node they point to,
    which halves path lengths.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= task_links:
                yield _contract_to_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.Table.from_batches(buffer))

    while True:
        edges = scratch.table(edges.select("node", "other"))
        coalesced = edges.coalesce(1 + edges.count() // task_links)
        edges = scratch.table(
            coalesced.mapInArrow(contract_partition, "node long, other long")
        )
        roots = edges.select(F.col("other").alias("node"), "other")
        targets = edges.union(roots).groupBy("node").agg(F.min("other"), F.max("other"))
        targets = scratch.table(targets.toDF("node", "least", "greatest"))
        if targets.filter(F.col("least") < F.col("greatest")).isEmpty():
            non_roots = targets.filter(F.col("least") < F.col("node"))
            return non_roots.select("node", F.col("least").alias("other"))
        next_hops = targets.select(
            F.col("node").alias("other"), F.col("least").alias("onward")
        )
        edges = scratch.table(salted_join(edges, targets, "node"))
        updated_edges = salted_join(edges, next_hops, "other").select(
            F.explode(F.array("node", F.greatest("least", "onward"))).alias("node"),
            F.least("least", "onward").alias("other"),
        )
        edges = updated_edges.filter(F.col("node") != F.col("other")).distinct()


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Replace `edges` with one edge from each non-root node to its component's minimum node."""
    endpoints = np.stack([edges["node"].to_numpy(), edges["other"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "other": nodes[root]}).filter(
        nodes != nodes[root]
    )
