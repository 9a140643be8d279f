"""Exact Jaccard similarity join of documents on word n-grams, using prefix trees.

1. Identical texts are deduplicated into one set, and all sets use one global ordering
   (``shingles``). Sets are grouped by prefix so that any two similar sets share a group.
2. A task indexes a group's sets in a prefix tree and joins them by traversing it
   (``prefix_tree``).
3. A group too large for one tree is split into small, randomly overlapping cells. For a cluster
   of near-duplicates, this already connects almost all members at a cost linear in group size.
4. Outliers, the members of a split group not yet connected to its largest component, probe trees
   of the whole group block by block. This ensures no link between components is missed.

Text is split into words on ASCII whitespace, with A to Z lowercased. A text shorter than one
shingle yields a single shingle of all its words. Null or blank text has no shingles and never
matches.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from freshtable.llm.batches import sanitize_utf8, materialize_in_small_batches
from freshtable.llm.prefix_tree import Match, OrderedSet, find_similar_sets
from freshtable.llm.rows import filter_kept_rows, row_key
from freshtable.llm.shingles import build_ordered_sets
from freshtable.operators.components import connected_components
from freshtable.operators.joins import broadcast_if_small, lookup_join
from freshtable.sources.scratch import materialize
from freshtable.workers import ship_library

_LINK_SCHEMA = pa.schema(
    {"a": pa.binary(), "b": pa.binary(), "similarity": pa.float64()}
)

# Count each set as at least this many shingles, which also bounds the number of sets per tree.
_MIN_LOAD = 500
# Work per set grows with cell size, and a few dozen neighbors suffice to connect it to its cluster.
_CELLS_PER_TREE = 16

# The indices of two sets in a cell, and their overlap.
type _Link = tuple[int, int, int]


class JoinSettings(NamedTuple):
    words_per_shingle: int = 5
    threshold: Fraction = Fraction(3, 4)
    # Approximate shingle limit per prefix tree. Bounds memory without affecting results.
    tree_shingles: int = 250_000


def find_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return one row per input row, labelled with its connected component of similar documents.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the component),
    ``is_first`` (whether this is the row with that ID) and ``row_key``. Null IDs sort last, so
    ``component_id`` is null only if every ID in the component is. Duplicate rows get identical
    results. Other columns are ignored.
    """
    members, sets = _build_membership_and_sets(docs, settings)
    grouped = _build_candidate_groups(sets, settings)
    links = materialize(
        _join_cells(_assign_overlapping_cells(grouped), settings, _spanning_links),
        "links",
    )
    components = _compute_components(links)
    split_groups = grouped.where("trees > 1")
    if not split_groups.isEmpty():
        cells = _assign_block_cells(
            _flag_outliers(split_groups, components, settings), settings
        )
        outlier_links = materialize(
            _join_cells(cells, settings, _spanning_links), "links"
        )
        if not outlier_links.isEmpty():
            components = _compute_components(
                components.toDF("a", "b").union(outlier_links.select("a", "b"))
            )

    texts = members.groupBy("key").agg(F.min("row_key").alias("first_row"))
    labelled = texts.join(sets.select("key", "size"), "key").join(
        components, "key", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "key"))
    representatives = labelled.groupBy("component").agg(
        F.min("first_row").alias("first_row")
    )
    resolved = lookup_join(labelled.drop("first_row"), representatives, "component")

    first_row = when(col("size") > 0, col("first_row")).otherwise(col("row_key"))
    return lookup_join(members, resolved, "key").select(
        "row_key.doc_id",
        col("size").alias("n_shingles"),
        first_row["doc_id"].alias("component_id"),
        (first_row == col("row_key")).alias("is_first"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest ID, with all its columns."""
    labelled = find_near_duplicates(docs, settings)
    return filter_kept_rows(docs, labelled.withColumnRenamed("is_first", "kept"))


def find_similar_texts(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct similar texts, and the document-to-text mapping.

    Links have columns ``a``, ``b`` and ``similarity``. The mapping has ``doc_id`` and ``key``, the
    text identifier used in links. Exact duplicates add no links, but a cluster of n distinct
    near-duplicates has up to n^2/2, which ``find_near_duplicates`` never enumerates.
    """
    members, sets = _build_membership_and_sets(docs, settings)
    probe_columns = {"component": col("key"), "is_stray": lit(True)}
    cells = _assign_block_cells(
        _build_candidate_groups(sets, settings).withColumns(probe_columns), settings
    )
    links = _join_cells(cells, settings, _all_links).where("a < b").distinct()
    return links, members.select("row_key.doc_id", "key")


def _build_membership_and_sets(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    if not 0 < settings.threshold <= 1 or settings.words_per_shingle < 1:
        raise ValueError("The threshold must lie in (0, 1], and a shingle needs a word")
    ship_library(docs.sparkSession)
    key = unhex(substring(sha2("text", 256), 1, 32))
    texts = docs.select(row_key().alias("row_key"), sanitize_utf8().alias("text"))
    texts = texts.withColumns({"key": key, "bytes": octet_length("text")})
    members = materialize(texts.drop("text"), "members")
    (total_bytes,) = members.agg(
        zeroifnull(F.sum(col("bytes") + length("key")))
    ).first()
    sets = build_ordered_sets(
        texts.select("key", "text"),
        total_bytes,
        settings.words_per_shingle,
        settings.threshold,
    )
    return members.drop("bytes"), materialize_in_small_batches(sets, "sets")


def group_by_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``key``, ``size`` and ``group`` rows such that any two similar sets share a group.

    Uses prefix filtering: the first shingle shared by two similar sets lies in a prefix of both,
    and in a shorter prefix of the smaller set (Xiao et al., "Efficient similarity joins for near
    duplicate detection", 2008). Both sets are also assigned to the larger set's size band; bands
    grow by a factor of four. Within a band, a shingle's group ID is the minimum key hash of the
    sets containing it. Shingles of near-duplicates mostly get the same group ID, so each set
    belongs to few groups regardless of its size.
    """
    p, q = threshold.as_integer_ratio()

    def prefix_length(numerator: int, denominator: int) -> Column:
        min_overlap = expr(
            f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
        )
        return (size("shared") - min_overlap + 1).cast("int")

    bands = expr(
        f"sequence(length(bin(size)) DIV 2, length(bin(size * {q} DIV {p})) DIV 2)"
    )
    shingles = posexplode(F.slice("shared", 1, prefix_length(p, q))).alias(
        "place", "shingle"
    )
    postings = (
        sets.dropna(subset="shared")
        .withColumn("band", explode(bands))
        .select(
            "key", "size", "band", prefix_length(2 * p, p + q).alias("short"), shingles
        )
        .withColumn("signature", xxhash64("shingle", "band"))
    )
    signature_groups = postings.groupBy("signature").agg(
        F.min(xxhash64("key")).alias("group"),
        ((count("*") > 1) & bool_or(col("place") < col("short"))).alias("may_link"),
    )
    joined = lookup_join(postings, signature_groups.where("may_link"), "signature")
    return joined.select("key", "size", "group").distinct()


def _build_candidate_groups(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per set and ``group``, with the group's ``trees`` and ``cells`` counts."""
    load = greatest("size", lit(_MIN_LOAD))
    group_members = materialize(group_by_prefixes(sets, settings.threshold), "groups")
    num_trees, num_cells = (
        _required_tree_count(load * scale, settings) for scale in (1, _CELLS_PER_TREE)
    )
    group_stats = group_members.groupBy("group").agg(
        num_trees.alias("trees"),
        when(num_trees > 1, num_cells).otherwise(1).alias("cells"),
        F.min("size").alias("smallest"),
    )
    by_set = lookup_join(group_members, group_stats, "group").groupBy("key")
    route = struct("group", "trees", "cells", "smallest")
    routes = materialize(by_set.agg(collect_list(route).alias("routes")), "routes")
    routed = sets.dropna(subset="shared").join(broadcast_if_small(routes), "key")
    return routed.select("key", "size", "shared", load.alias("load"), inline("routes"))


def _required_tree_count(load: Column, settings: JoinSettings) -> Column:
    """Build an aggregate for the tree count, allowing at least four sets of any size per tree."""
    return ceil(least(F.sum(load) / settings.tree_shingles, count(load) / 4))


def _salted_bucket(salt: int, num_buckets_col: str) -> Column:
    return pmod(xxhash64(lit(salt), "group", "key"), num_buckets_col)


def _assign_overlapping_cells(grouped: DataFrame) -> DataFrame:
    """Assign each set to up to two cells of its group, on both the build and probe sides."""
    cell_ids = array_distinct(
        array(_salted_bucket(0, "cells"), _salted_bucket(1, "cells"))
    )
    return grouped.withColumn("column", explode(cell_ids)).withColumns(
        {
            "row": lit(0),
            "component": col("key"),
            "stored": lit(True),
            "probing": lit(True),
        }
    )


def _flag_outliers(
    split_groups: DataFrame, components: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Add each set's current ``component``, and set ``is_stray`` if it isn't the group's largest.

    Sets with too few shared shingles to match even the smallest set in the group are not flagged.
    """
    labelled = split_groups.join(components, "key", "left")
    labelled = labelled.withColumn("component", coalesce("component", "key"))
    component_sizes = labelled.groupBy("group", "component").count()
    largest = F.max(struct("count", "component"))["component"].alias("main")
    largest_components = materialize(
        component_sizes.groupBy("group").agg(largest), "mains"
    )
    p, q = settings.threshold.as_integer_ratio()
    can_match = (
        size("shared").cast("bigint") * (p + q) >= (col("size") + col("smallest")) * p
    )
    is_outlier = (col("component") != col("main")) & can_match
    return lookup_join(labelled, largest_components, "group").withColumn(
        "is_stray", is_outlier
    )


def _assign_block_cells(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Partition each group into a grid where outlier blocks (rows) probe member blocks (columns)."""
    outliers = members.where("is_stray").groupBy("group")
    grid_heights = materialize(
        outliers.agg(_required_tree_count(col("load"), settings).alias("rows")),
        "strays",
    )

    def make_cells(stored: bool) -> Column:
        def make_cell(index: Column) -> Column:
            row, column = (
                (index, _salted_bucket(2, "trees"))
                if stored
                else (_salted_bucket(3, "rows"), index)
            )
            side_flags = lit(stored).alias("stored"), lit(not stored).alias("probing")
            return struct(row.alias("row"), column.alias("column"), *side_flags)

        return transform(
            sequence(lit(0), col("rows" if stored else "trees") - 1), make_cell
        )

    probe_cells = when(col("is_stray"), make_cells(stored=False)).otherwise(array())
    all_cells = concat(make_cells(stored=True), probe_cells)
    return lookup_join(members, grid_heights, "group").select("*", inline(all_cells))


def _join_cells(
    cells: DataFrame,
    settings: JoinSettings,
    select_links: Callable[[Iterable[Match], np.ndarray], Iterator[_Link]],
) -> DataFrame:
    """Join each cell's build and probe sides, keeping the links chosen by ``select_links``."""

    def join_cell(cell: pa.Table) -> pa.Table:
        sizes = cell["size"].to_numpy()
        sets = list(map(OrderedSet, sizes.tolist(), cell["shared"].to_numpy()))
        build_rows, probe_rows = (
            np.flatnonzero(cell[side].to_numpy()) for side in ("stored", "probing")
        )
        raw_matches = find_similar_sets(
            [sets[i] for i in build_rows], [sets[i] for i in probe_rows], threshold
        )
        matches = (
            Match(build_rows[build_idx], probe_rows[probes], overlaps)
            for build_idx, probes, overlaps in raw_matches
        )
        components = (
            cell["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        a, b, overlaps = (
            np.array(list(select_links(matches, components)), int).reshape(-1, 3).T
        )
        similarity = overlaps / (sizes[a] + sizes[b] - overlaps)
        return pa.table(
            [cell["key"].take(a), cell["key"].take(b), similarity], schema=_LINK_SCHEMA
        )

    threshold = settings.threshold
    cell_keys = ("group", "row", "column")
    projected = cells.select(
        *cell_keys, "key", "size", "shared", "component", "stored", "probing"
    )
    return projected.groupBy(*cell_keys).applyInArrow(
        join_cell, from_arrow_schema(_LINK_SCHEMA)
    )


def _spanning_links(
    matches: Iterable[Match], components: np.ndarray
) -> Iterator[_Link]:
    """Yield only links that merge two components, so there are fewer links than sets."""
    components = components.copy()
    for build_idx, probes, overlaps in matches:
        probe_components, first_indices = np.unique(
            components[probes], return_index=True
        )
        for index in first_indices[probe_components != components[build_idx]]:
            yield build_idx, probes[index], overlaps[index]
            components[components == components[probes[index]]] = components[build_idx]


def _all_links(matches: Iterable[Match], components: np.ndarray) -> Iterator[_Link]:
    for build_idx, probes, overlaps in matches:
        yield from (
            (build_idx, probe_idx, overlap)
            for probe_idx, overlap in zip(probes, overlaps)
        )


def _compute_components(links: DataFrame) -> DataFrame:
    labels = connected_components(links.select("a", "b"))
    return materialize(labels.toDF("key", "component"), "components")
