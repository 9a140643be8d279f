"""Connected components by randomised contraction.

Each iteration ranks nodes by a newly seeded hash, assigns every node to its first-ranked neighbour,
and contracts the graph to the edges between these groups (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). The expected number of iterations is logarithmic
even for long chains. Each iteration is smaller than the last and uses only as many tasks as its
edge count requires. The number of edges a task holds in memory is bounded regardless of node
degree.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from freshtable.operators.joins import lookup_join
from freshtable.sources.scratch import materialize
from freshtable.workers import ship_library

_LINKS_IN_MEMORY = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``(a, b)`` edges with its ``component``, ignoring self-loops."""
    leader_mappings: list[DataFrame] = []
    for seed in count():
        unique_edges = materialize(_distinct_edges(edges), "edges")
        num_tasks = unique_edges.count() // _LINKS_IN_MEMORY + 1
        stars = materialize(
            _flatten_within_tasks(unique_edges.coalesce(num_tasks), seed), "stars"
        )
        if num_tasks == 1:
            break
        leaders = materialize(_choose_leaders(stars, seed), "leaders")
        edges = _relabel(_relabel(stars, "a", leaders), "b", leaders)
        leader_mappings.append(leaders)

    # The remaining graph fitted in one task's memory, so each star is a complete component.
    labels = stars.select(col("b").alias("node"), col("a").alias("component"))
    for leaders in reversed(leader_mappings):
        labels = _relabel(leaders, "component", labels)
    return labels


def _distinct_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _rank(end: str, seed: int) -> Column:
    return xxhash64(lit(seed), end)


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the minimum rank among itself and its neighbours."""
    nodes = [
        struct(_rank(end, seed).alias("rank"), col(end).alias("node")) for end in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*nodes).alias("best")
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = lookup_join(rows, labels.toDF(column, "_label"), column, "left")
    return labelled.withColumn(column, coalesce("_label", column)).select(*rows.columns)


def _flatten_within_tasks(edges: DataFrame, seed: int) -> DataFrame:
    """Replace each bounded chunk of a partition's edges with star graphs of equal connectivity.

    Each star is centred on its minimum-rank node, so the next contraction collapses it entirely.
    The centre, ``a``, has an edge to every node in its star, including itself.
    """
    ship_library(edges.sparkSession)
    max_edges = _LINKS_IN_MEMORY

    def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.concat_batches, _runs(batches, max_edges)):
            endpoints = pa.concat_arrays([chunk["a"], chunk["b"]])
            ranks = pa.concat_arrays([chunk["a_rank"], chunk["b_rank"]])
            nodes = pc.unique(endpoints.take(pc.sort_indices(ranks)))
            a, b = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch({"a": nodes.take(root), "b": nodes})

    ranked = edges.withColumns({f"{end}_rank": _rank(end, seed) for end in "ab"})
    return ranked.mapInArrow(to_stars, edges.schema)


def _runs(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield groups of consecutive batches with at least ``rows`` rows; the last may have fewer."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= rows:
            yield buffer
            buffer, row_count = [], 0
    if buffer:
        yield buffer
