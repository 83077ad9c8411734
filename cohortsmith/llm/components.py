"""Distributed connected components."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from cohortsmith.llm.corpus import store
from cohortsmith.operators.joins import attach
from cohortsmith.storage import release


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must be materialized and have two non-null integer columns. Each task first contracts
    its partition into stars. Large-star and small-star steps then alternate until every component
    is a star (Kiveris et al., 2014), which converges quickly even for long chains. A node's
    neighbours are only aggregated or joined, never collected into an adjacency list.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer = [first_batch]
            while sum(map(len, buffer)) < edges_per_task and (
                next_batch := next(batches, None)
            ):
                buffer.append(next_batch)
            yield _contract_to_stars(np.stack(pa.concat_batches(buffer).columns))

    coalesced = edges.coalesce(max(math.ceil(edges.count() / edges_per_task), 1))
    links = store(coalesced.mapInArrow(contract_partition, "node bigint, root bigint"))
    while not _is_star_forest(links):
        bidirectional = links.union(links.select("root", "node"))
        large_star = (
            _with_min_neighbour(bidirectional)
            .where("root > node")
            .select("root", "least")
        )
        large_star = store(_normalize_edges(large_star))
        small_star = _with_min_neighbour(large_star)
        small_star = store(
            _normalize_edges(
                small_star.select("root", "least").union(
                    small_star.select("node", "least")
                )
            )
        )
        release(links, large_star)
        links = small_star
    return links


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract edges into stars rooted at their smallest node, using vectorized union-find."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(edges.shape)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(nodes != nodes[roots])
    return pa.record_batch({"node": nodes[leaves], "root": nodes[roots[leaves]]})


def _normalize_edges(edges: DataFrame) -> DataFrame:
    edges = edges.toDF("one", "other").where("one != other")
    endpoints = (
        greatest("one", "other").alias("node"),
        least("one", "other").alias("root"),
    )
    return edges.select(*endpoints).distinct()


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    min_neighbours = links.groupBy("node").agg(
        least(F.min("root"), col("node")).alias("least")
    )
    return attach(links, min_neighbours, ["node"])


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether each node has at most one root and no root has an outgoing edge."""
    endpoints = links.select("node", lit(1).alias("points")).union(
        links.select("root", lit(0))
    )
    is_violation = (F.max("points") > 0) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_violation.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )
