"""Near-duplicate clustering with an exact Jaccard similarity join on word shingles.

1. ``shingle_prefixes`` computes each document's prefix for prefix filtering, and prunes those that cannot match.
2. Documents that are equivalent for the join share a signature (the ``twins`` column) and are collapsed into one
   *member*. This covers exact duplicates, and documents that differ only in shingles which occur nowhere else.
3. Members are partitioned into blocks of bounded size by a blocking key (``label``) that similar documents tend to
   share. Two blocks form a *tile*, the unit of comparison, if their labels have a prefix shingle in common, so
   blocking saves work without losing any matching pair.
4. ``group_join`` runs the similarity join in each tile. It returns a spanning forest of the links, never the pairs.
5. The forests are merged into connected components.

A very large cluster of near-duplicates would need a quadratic number of tiles. It is first linked along a spanning
tree of tiles, and block pairs that are then known to be in the same component are skipped.

Shingles are compared by 64-bit hashes. For two documents of n shingles, the probability that a collision changes
their overlap is about n² / 2⁶⁴.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.llm.corpus import DOC_KEY_COLUMNS, Corpus, doc_id_from_key
from promolift.llm.group_join import (
    MemberBlock,
    find_component_roots,
    compute_match_matrix,
)
from promolift.llm.shingle_prefixes import build_prefix_filter_sets
from promolift.operators.components import connected_components
from promolift.operators.joins import HotKeys, lookup
from promolift.sources.storage import (
    frees_scratch,
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

# Approximate limits on the number of members and the bytes of shingles per block.
MEMBERS_PER_BLOCK = 1_024
BYTES_PER_BLOCK = 4 << 20
# Up to this many blocks per label, processing all tiles at once is cheaper than running a spanning-tree pass first.
SMALL_BLOCK_COUNT = 8
# Which side of a tile's join a block is on. BOTH marks a self-join.
LEFT, RIGHT, BOTH = range(3)


def find_jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``, and cluster them.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct
    n-grams of ``shingle_words`` words, or all its words as one shingle if it has fewer. A null or blank text has an
    empty set and is never linked. Duplicate rows are linked with each other like any other duplicates.

    Args:
        count_links: Also count each document's links. This requires a pairwise comparison of all distinct texts in
            a near-duplicate cluster, which the components alone do not need.

    Returns:
        The input rows with ``n_shingles``; ``component_id``, the smallest id in the connected component, or null if
        none of its rows has an id; and, if requested, ``n_links``.
    """
    corpus = Corpus(docs, id_col, text_col)

    def build_output_columns(stats: Column) -> dict[str, Column]:
        new_columns = {
            "n_shingles": stats["size"],
            "component_id": doc_id_from_key(stats["root"]),
        }
        return new_columns | {"n_links": stats["links"]} if count_links else new_columns

    return corpus.with_findings(
        _compute_component_stats(corpus, threshold, shingle_words, count_links),
        build_output_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the earliest row of each component from ``find_jaccard_components``, unchanged.

    Rows with the same id and text are deduplicated to a single row.
    """
    corpus = Corpus(docs, id_col, text_col)
    stats = _compute_component_stats(
        corpus, threshold, shingle_words, count_links=False
    )
    is_root = F.struct(*DOC_KEY_COLUMNS) == F.col("root")
    unique_docs = corpus.without(
        materialize(
            stats.filter(~is_root | (F.col("rows") > 1)).select(*DOC_KEY_COLUMNS)
        )
    )
    duplicated_roots = stats.filter(is_root & (F.col("rows") > 1))
    return (
        unique_docs
        if duplicated_roots.isEmpty()
        else unique_docs.union(
            corpus.among(duplicated_roots).dropDuplicates([id_col, text_col])
        )
    )


@frees_scratch
def _compute_component_stats(
    corpus: Corpus, threshold: float, shingle_words: int, count_links: bool
) -> DataFrame:
    """Compute each document key's count of ``rows``, shingle set ``size``, component ``root`` and ``links``."""
    if not (0 < threshold <= 1 and shingle_words > 0):
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle must hold at least one word"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    signature = F.when(
        F.size("prefix") > 0, F.unhex(F.md5(F.concat_ws(" ", "size", F.md5("shared"))))
    )
    shingle_sets = materialize(
        build_prefix_filter_sets(corpus, shingle_words, threshold_ratio).withColumn(
            "twins", signature
        )
    )
    members = materialize(_collapse_identical_sets(shingle_sets, threshold_ratio))
    member_components = materialize(
        _resolve_member_components(
            members, _find_links(members, threshold_ratio, count_links)
        )
    )

    doc_counts = shingle_sets.groupBy(*DOC_KEY_COLUMNS, "size", "twins").agg(
        F.count("*").alias("rows")
    )
    hot_keys = HotKeys(shingle_sets.filter("twins IS NOT NULL"), "twins")
    candidate_stats = lookup(
        doc_counts.filter("twins IS NOT NULL"), member_components, "twins", hot=hot_keys
    )
    stats = candidate_stats.unionByName(
        doc_counts.filter("twins IS NULL"), allowMissingColumns=True
    ).drop("twins")
    singleton_defaults = {
        "root": F.coalesce("root", F.struct(*DOC_KEY_COLUMNS)),
        "links": F.coalesce("links", F.lit(0)),
    }
    return materialize(stats.withColumns(singleton_defaults))


def _collapse_identical_sets(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Collapse the documents with the same signature into one member row.

    ``node`` is the earliest document's key, and ``mutual`` indicates whether the documents link with each other.
    """
    shared_count = (F.octet_length("shared") / 8).cast("long")
    return (
        shingle_sets.filter("twins IS NOT NULL")
        .groupBy("twins")
        .agg(
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("node"),
            F.count("*").alias("copies"),
            *(
                F.first(name).alias(name)
                for name in ("size", "shared", "prefix", "label")
            ),
        )
        .withColumn(
            "mutual",
            threshold.denominator * shared_count
            >= threshold.numerator * (2 * F.col("size") - shared_count),
        )
        .withColumn(
            "load",
            F.greatest(
                F.lit(1 / MEMBERS_PER_BLOCK),
                F.least(shared_count * 8 / BYTES_PER_BLOCK, F.lit(1)),
            ),
        )
    )


def _find_links(
    members: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Return edges from each linked ``node`` to a ``peer`` in its component, counting all links if ``count_links``."""
    relabelled = materialize(
        _consolidate_labels(
            members.select("twins", "node", "load", "size", "prefix", "label")
        )
    )
    label_pairs = materialize(_find_candidate_label_pairs(relabelled, threshold))
    unresolved = relabelled.withColumn(
        "settled", F.lit(None).cast(members.schema["node"].dataType)
    )
    cells, metrics = materialize_with_metrics(
        _aggregate_cells(unresolved), most_blocks=F.max("blocks")
    )
    if count_links or (metrics["most_blocks"] or 0) <= SMALL_BLOCK_COUNT:
        return _solve(
            members,
            _assign_blocks(unresolved, cells),
            _build_all_tiles(cells, label_pairs),
            threshold,
        )

    spanning_links = _solve(
        members,
        _assign_blocks(unresolved, cells),
        _build_spanning_tiles(cells.filter("blocks > 1"), label_pairs),
        threshold,
    )
    member_roots = relabelled.select("node", "label", "load").join(
        _find_connected_components(spanning_links), "node"
    )
    large_components = (
        member_roots.groupBy("label", "root")
        .agg(F.sum("load").alias("total"))
        .filter("total > 1")
    )
    large_component_members = lookup(
        member_roots, materialize(large_components), "label", "root", how="left_semi"
    )
    with_roots = relabelled.join(
        materialize(large_component_members.selectExpr("node", "root AS settled")),
        "node",
        "left",
    )
    cells = materialize(_aggregate_cells(with_roots))
    return spanning_links.unionByName(
        _solve(
            members,
            _assign_blocks(with_roots, cells),
            _build_all_tiles(cells, label_pairs),
            threshold,
        )
    )


def _consolidate_labels(members: DataFrame) -> DataFrame:
    """Merge each label, transitively, into the most frequent label that shares a prefix shingle with it.

    A large near-duplicate cluster has many rare labels. Without merging, it would be replicated for each of them.
    """
    with_counts = lookup(
        members.select("label", "prefix"), members.groupBy("label").count(), "label"
    )
    postings = materialize(
        with_counts.select(
            "label", "count", F.explode("prefix").alias("shingle")
        ).distinct()
    )
    top_labels = postings.groupBy("shingle").agg(
        F.max(F.struct("count", "label")).alias("host"), F.count("*").alias("n")
    )
    shared_postings = lookup(
        postings, top_labels.filter("n > 1"), "shingle", how="inner"
    )
    label_mapping = materialize(
        shared_postings.groupBy("label")
        .agg(F.max("host")["label"].alias("host"))
        .filter("host <> label")
    )
    release_scratch_tables(postings)
    while True:
        with_next_hop = lookup(
            label_mapping,
            label_mapping.selectExpr("label AS host", "host AS onward"),
            "host",
        )
        label_mapping, metrics = materialize_with_metrics(
            with_next_hop, moves=F.count("onward")
        )
        label_mapping = label_mapping.selectExpr(
            "label", "coalesce(onward, host) AS host"
        )
        if not metrics["moves"]:
            return (
                lookup(members, label_mapping, "label")
                .withColumn("label", F.coalesce("host", "label"))
                .drop("host")
            )


def _find_candidate_label_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each ``label`` with itself, and with every greater ``other`` label whose members may link with its own.

    Applies a positional filter: a pair's overlap is at most the number of shingles remaining from its first common
    prefix position. That gives an upper bound, ``reach``, on the size of a matching set.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    postings = (
        members.select(
            "label", "size", F.posexplode("prefix").alias("position", "shingle")
        )
        .groupBy("shingle", "label")
        .agg(
            F.min("size").alias("size"),
            F.max(
                F.expr(
                    f"({numerator + denominator} * (size - position) - {numerator} * size) div {numerator}"
                )
            ).alias("reach"),
        )
    )
    join_condition = F.expr(
        "a.shingle = b.shingle AND a.label < b.label AND a.size <= b.reach AND b.size <= a.reach"
    )
    pairs = (
        postings.alias("a")
        .join(postings.alias("b"), join_condition)
        .selectExpr("a.label", "b.label AS other")
    )
    return pairs.union(members.select("label", "label")).distinct()


def _cell_key() -> Column:
    """Return a member's cell key: a hash of its label and the root of its large component (``settled``), if known."""
    return F.xxhash64("label", "settled").alias("cell")


def _aggregate_cells(members: DataFrame) -> DataFrame:
    block_count = F.ceil(F.sum("load")).alias("blocks")
    return members.groupBy(_cell_key(), "label", "settled").agg(
        F.count("*").alias("members"), block_count
    )


def _find_candidate_cell_pairs(cells: DataFrame, label_pairs: DataFrame) -> DataFrame:
    """Return the pairs of cells ``a`` and ``b`` between which a link could merge two components."""
    left_cells, right_cells = (
        cells.select(F.col("label").alias(join_key), F.struct("*").alias(struct_name))
        for join_key, struct_name in (("label", "a"), ("other", "b"))
    )
    return (
        lookup(
            lookup(label_pairs, left_cells, "label", how="inner"),
            right_cells,
            "other",
            how="inner",
        )
        .filter("label < other OR a.cell < b.cell OR a.cell = b.cell AND a.members > 1")
        .filter("a.settled IS NULL OR NOT a.settled <=> b.settled")
    )


def _build_all_tiles(cells: DataFrame, label_pairs: DataFrame) -> DataFrame:
    """Pair every block ``i`` of cell ``a`` with every block ``j`` of cell ``b``, for all candidate cell pairs."""
    left_blocks = _find_candidate_cell_pairs(cells, label_pairs).withColumn(
        "i", F.expr("explode(sequence(0L, a.blocks - 1))")
    )
    return left_blocks.withColumn(
        "j", F.expr("explode(sequence(0L, if(a.cell = b.cell, i, b.blocks - 1)))")
    )


def _build_spanning_tiles(cells: DataFrame, label_pairs: DataFrame) -> DataFrame:
    """Build a linear number of tiles: a binary tree over each cell's blocks, and a matching between two cells."""
    block_index = F.expr("explode(sequence(0L, least(a.blocks, b.blocks) - 1))")
    left_blocks = _find_candidate_cell_pairs(cells, label_pairs).withColumn(
        "i", block_index
    )
    return left_blocks.withColumn("j", F.expr("if(a.cell = b.cell, i div 2, i)"))


def _assign_blocks(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Assign each member to a ``block`` by hash partitioning within its cell."""
    block_id = F.xxhash64("cell", F.pmod(F.xxhash64("twins"), "blocks"))
    return lookup(members.select("twins", _cell_key()), cells, "cell").select(
        "twins", block_id.alias("block")
    )


def _solve(
    members: DataFrame, homes: DataFrame, tiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Replicate each member to the tiles of its block, run the prefix join per tile and materialize the links.

    ``homes`` maps each member to its block, as returned by ``_assign_blocks``.
    """
    block_pair = F.array_distinct(
        F.array(F.xxhash64("a.cell", "i"), F.xxhash64("b.cell", "j"))
    )
    tile_blocks = tiles.select(
        block_pair.alias("pair"), F.posexplode(block_pair).alias("side", "block")
    )
    side = F.when(F.size("pair") == 1, BOTH).otherwise(F.col("side"))
    tile_blocks = materialize(
        tile_blocks.select(
            F.xxhash64("pair").alias("tile"), side.alias("side"), "block"
        )
    )
    tile_assignments = lookup(tile_blocks, homes, "block", how="inner").drop("block")
    tile_members = (
        members.select("twins", "node", "copies", "size", "shared", "prefix")
        .join(tile_assignments, "twins")
        .drop("twins")
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, threshold)

    schema = "node struct<doc: long, variant: int>, peer struct<doc: long, variant: int>, links long"
    return materialize(tile_members.groupBy("tile").applyInArrow(join_tile, schema))


def _find_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked member of a tile with the smallest member of its local component and its link count."""
    tile = tile.take(
        np.lexsort([field.to_numpy() for field in tile["node"].flatten()[::-1]])
    )
    sides = tile["side"].to_numpy()
    copies = tile["copies"].to_numpy()
    left_indices = np.flatnonzero(sides != RIGHT)
    right_indices = np.flatnonzero(sides != LEFT)
    src = dst = left_indices[:0]
    if len(left_indices) and len(right_indices):
        left = MemberBlock(tile.take(left_indices))
        right = left if sides[0] == BOTH else MemberBlock(tile.take(right_indices))
        rows, columns = np.nonzero(compute_match_matrix(left, right, threshold))
        src = left_indices[rows]
        dst = right_indices[columns]
    link_counts = np.zeros_like(copies)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    local_roots = tile["node"].take(find_component_roots(len(tile), src, dst))
    return pa.table(
        {"node": tile["node"], "peer": local_roots, "links": link_counts}
    ).filter(link_counts > 0)


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with the ``root`` of its component and the sum of its ``links``."""
    components = connected_components(
        links.filter("node > peer").selectExpr("node AS high", "peer AS low")
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    return link_counts.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _resolve_member_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return the component ``root`` and per-document ``links`` for each signature that has at least one link."""
    return (
        members.join(_find_connected_components(links), "node", "left")
        .selectExpr(
            "twins",
            "coalesce(root, node) AS root",
            "coalesce(links, 0) + if(mutual, copies - 1, 0) AS links",
        )
        .filter("links > 0")
    )
