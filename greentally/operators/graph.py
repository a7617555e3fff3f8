"""Graph operators: hierarchy roots and connected components."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greentally.operators.joins import skew_aware_lookup
from greentally.storage import Scratch, materialize_table


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve each `node` to its root by following its single `parent`.

    Returns `node`, `root` and `depth`; the last two are null if the path leads into a cycle.
    Pointer jumping doubles the distance covered per iteration, so a path of length n takes about
    log2(n) iterations. If an iteration resolves no nodes, only paths into cycles remain.
    """
    initial_paths = edges.select(
        "node", F.col("parent").alias("root"), F.expr("1L").alias("depth")
    )
    with Scratch(edges.sparkSession) as scratch:
        pending = scratch.table(initial_paths).withColumn("finished", F.lit(False))
        finished = pending.where("finished")
        while True:
            next_hops = pending.unionByName(finished).select(
                F.col("node").alias("root"),
                F.struct("root", "depth", "finished").alias("next"),
            )
            updated = scratch.table(
                skew_aware_lookup(pending, next_hops, ["root"]).select(
                    "node",
                    F.coalesce("next.root", "root").alias("root"),
                    (F.col("depth") + F.coalesce("next.depth", F.lit(0))).alias(
                        "depth"
                    ),
                    F.coalesce("next.finished", F.lit(True)).alias("finished"),
                )
            )
            pending = updated.where(~F.col("finished"))
            if updated.where("finished").isEmpty():
                roots, unresolved = finished.drop("finished"), pending.select("node")
                return materialize_table(
                    roots.unionByName(unresolved, allowMissingColumns=True)
                )
            finished = finished.unionByName(updated.where("finished"))


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Label the connected components of a graph partitioned into nested (e.g. spatial) regions.

    Each edge has string ids `source` and `target`, the smallest `region` containing both, and that
    region's `level` (0 for the smallest). Regions are processed one per task, level by level; a
    larger region only handles edges between its subregions. The number of iterations equals the
    number of levels, regardless of path length.

    Returns `node` and `label`, the id of its component's representative, which itself has no row.
    """

    def label_region(region: pd.DataFrame) -> pd.DataFrame:
        codes, nodes = pd.factorize(
            pd.concat([region["source"], region["target"]]), sort=True
        )
        source, target = np.split(codes, 2)
        label = np.arange(len(nodes))
        while (label[source] != label[target]).any():
            endpoint_labels = np.stack([label[source], label[target]])
            np.minimum.at(
                label, endpoint_labels.max(axis=0), endpoint_labels.min(axis=0)
            )
            while (label != label[label]).any():
                label = label[label]
        return pd.DataFrame({"node": nodes, "label": nodes[label]})[
            nodes != nodes[label]
        ]

    def label_regions(df: DataFrame) -> DataFrame:
        return df.groupBy("region").applyInPandas(
            label_region, "node string, label string"
        )

    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.table(edges)
        labels = scratch.table(label_regions(edges.where(F.col("level") == 0)))
        for level in sorted(set(edges.agg(F.collect_set("level")).first()[0]) - {0}):
            boundary_edges = relabel(
                edges.where(F.col("level") == level), "source", labels
            )
            merged = scratch.table(
                label_regions(relabel(boundary_edges, "target", labels))
            )
            labels = relabel(labels, "label", merged).unionByName(merged)
        return materialize_table(labels)


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their labels from `label_connected_components`."""
    lookup = labels.select(F.col("node").alias(column), F.col("label").alias("_label"))
    joined = skew_aware_lookup(df, lookup, [column])
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
