"""Connected components of grouped graphs with no edges between groups."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import named_struct
from lendscope.operators.profiling import get_group_size_stats
from lendscope.operators.sizing import materialize_and_broadcast_if_small
from lendscope.workspace import TASK_ROWS, materialize


def connected_components(
    edges: DataFrame, by: Sequence[str], *, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Map each ``node`` in a ``source``/``target`` edge list to a representative of its ``component``.

    While any group has more than ``task_rows`` edges, the graph is reduced by randomized
    contraction (Bögeholz, Brand and Todor, 2020). Each step removes a constant fraction of the nodes,
    so long chains take O(log n) steps and star graphs take one. The remaining graph of each group
    is then labeled within a single task.
    """
    contractions = []
    edges = _deduplicate_edges(edges, by)
    while get_group_size_stats(edges, by).largest > task_rows:
        contractions.append(
            materialize_and_broadcast_if_small(
                _contract_graph(edges, by, seed=len(contractions))
            )
        )
        for endpoint in ("source", "target"):
            joined = edges.withColumnRenamed(endpoint, "node").join(
                contractions[-1], [*by, "node"]
            )
            edges = joined.drop("node").withColumnRenamed("component", endpoint)
        edges = _deduplicate_edges(edges, by)

    labels = _label_components_locally(edges, by)
    for mapping in reversed(contractions):
        coarse_labels = labels.select(
            *by, F.col("node").alias("component"), F.col("component").alias("label")
        )
        labels = mapping.join(
            materialize_and_broadcast_if_small(coarse_labels),
            [*by, "component"],
            "left",
        ).select(*by, "node", F.coalesce("label", "component").alias("component"))
    return labels


def _deduplicate_edges(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    endpoints = ("source", "target")
    canonical_edges = edges.where(F.col("source") != F.col("target")).select(
        *by, F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
    )
    return materialize(canonical_edges.distinct())


def _contract_graph(edges: DataFrame, by: Sequence[str], seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbors."""
    endpoints = ("source", "target")
    min_endpoint = F.least(
        *(
            named_struct(place=F.xxhash64(F.lit(seed), col), node=col)
            for col in endpoints
        )
    )
    return (
        edges.withColumn("node", F.explode(F.array(*endpoints)))
        .groupBy(*by, "node")
        .agg(F.min(min_endpoint)["node"].alias("component"))
    )


def _label_components_locally(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    def label_group(group_key: tuple, group_edges: pd.DataFrame) -> pd.DataFrame:
        codes, nodes = pd.factorize(
            pd.concat([group_edges["source"], group_edges["target"]])
        )
        endpoints = codes.reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        keys = dict(zip(by, group_key, strict=True))
        return pd.DataFrame({**keys, "node": nodes, "component": nodes[root]})

    schema = edges.withColumnsRenamed({"source": "node", "target": "component"}).schema
    return edges.groupBy(*by).applyInPandas(label_group, schema)
