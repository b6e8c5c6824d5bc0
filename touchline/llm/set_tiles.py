"""Verify the similarity of sets that share a signature, without materialising candidate pairs.

Each set is assigned to a *family*, keyed by the lowest node id it shares a signature with, so a group of
near-duplicates mostly falls into one family. Sets within a family, or across two families that share a signature,
are compared in *tiles* of bounded size. Each tile computes its intersection sizes by matrix multiplication and
returns a spanning forest of its links (similar pairs). Each pair of sets appears in at most one tile, so links can
be counted exactly.

An oversized family would need too many tiles, so a linear-cost pre-pass first resolves as much of it as possible.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_columns
from touchline.llm import batches
from touchline.operators.components import label_components
from touchline.operators.joins import null_safe_join
from touchline.operators.lineage import materialize, materialize_with_metrics

_TILE_KEY = ["low", "high", "low_part", "high_part"]
_SETS_PER_SIDE, _MATRIX_CELLS = 1024, 1 << 22


def find_similarity_edges(
    sets: DataFrame, threshold: Fraction, tile_tokens: int, count_links: bool
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the full similarity graph.

    Summing ``links`` by ``a`` gives that node's link count. ``sets`` has the columns ``node``, ``size``, ``copies``,
    ``signatures`` and ``tokens`` (only those that also occur in other sets). Each side of a tile holds about
    ``tile_tokens`` tokens. With ``count_links``, the pre-pass resolves only sets guaranteed to form a clique.
    Without it, the pre-pass can resolve any connected sets, and the link counts are incomplete.
    """
    weight_expr = f"least({tile_tokens}, greatest(size, {tile_tokens // _SETS_PER_SIDE})) AS weight"
    postings = sets.selectExpr("node", weight_expr, "explode(signatures) AS signature")
    buckets = (
        postings.groupBy("signature")
        .agg(*aliased_columns(first="min(node)", last="max(node)"))
        .filter("first < last")
    )
    shared_postings = materialize(
        null_safe_join(postings, buckets.drop("last"), ["signature"])
    )
    families = materialize(
        shared_postings.groupBy("node", "weight").agg(F.min("first").alias("family"))
    )

    def verify_tiles(placed: DataFrame) -> DataFrame:
        return materialize(
            _verify(placed.join(sets.drop("signatures"), "node"), threshold)
        )

    def compare_families(members: DataFrame) -> DataFrame:
        return verify_tiles(
            _assign_tiles(
                shared_postings.select("node", "signature").join(members, "node"),
                tile_tokens,
            )
        )

    family_sizes = families.groupBy("family").agg(
        *aliased_columns(members="count(*)", parts=f"ceil(sum(weight) / {tile_tokens})")
    )
    oversized, metrics = materialize_with_metrics(
        null_safe_join(families, family_sizes.filter("parts > 4"), ["family"])
    )
    if not metrics["rows"]:
        return compare_families(families)
    if count_links:
        prepass_edges = materialize(
            _find_cliques(oversized.join(sets, "node"), threshold, tile_tokens)
        )
    else:
        prepass_edges = verify_tiles(_assign_random_tiles(oversized))
    return prepass_edges.union(
        compare_families(
            _promote_large_components(families, prepass_edges, tile_tokens)
        )
    )


def _find_cliques(
    oversized: DataFrame, threshold: Fraction, tile_tokens: int
) -> DataFrame:
    """Return edges and link counts for the sets near their family's centroid (the tokens most members contain).

    Jaccard distance obeys the triangle inequality, so sets within half the maximum distance of the centroid
    form a clique.
    """
    member_tokens = oversized.selectExpr(
        "node", "family", "members", "explode(tokens) AS token"
    )
    centroids = materialize(
        member_tokens.groupBy("family", "members", "token")
        .count()
        .filter("2 * count > members")
    )
    overlaps = (
        null_safe_join(member_tokens, centroids, ["family", "token"], "semi")
        .groupBy("node")
        .agg(*aliased_columns(overlap="count(*)"))
    )
    centroid_sizes = centroids.groupBy("family").agg(
        *aliased_columns(centre="count(*)")
    )
    candidates = null_safe_join(
        oversized.join(overlaps, "node"), centroid_sizes, ["family"]
    )
    numerator, denominator = ((1 + threshold) / 2).as_integer_ratio()
    clique_members = candidates.filter(
        f"overlap * {denominator} >= (size + centre - overlap) * {numerator}"
    )
    clique_members = materialize(
        clique_members.select("node", "family", "weight", "copies")
    )
    cliques = clique_members.groupBy("family").agg(
        *aliased_columns(
            first="min(node)", documents="sum(copies)", total="sum(weight)"
        )
    )
    return null_safe_join(
        clique_members, cliques.filter(f"total > {tile_tokens}"), ["family"]
    ).select(*aliased_columns(a="node", b="first", links="documents - copies"))


def _assign_random_tiles(oversized: DataFrame) -> DataFrame:
    """Hash-partition each oversized family into tiles with two salts, connecting most of it at linear cost."""
    salted = oversized.selectExpr("*", "explode(array(0L, 1L)) AS deal")
    part_expr = "pmod(xxhash64(node, deal), parts)"
    return salted.select(
        "node",
        *aliased_columns(
            low="family", high="family", low_part="deal", high_part=part_expr, side="0"
        ),
    )


def _promote_large_components(
    families: DataFrame, links: DataFrame, tile_tokens: int
) -> DataFrame:
    """Make each large connected component its own family, with a negative id so that self-comparison is skipped."""
    labelled = materialize(label_components(families, links))
    large_components = (
        labelled.groupBy("component")
        .agg(*aliased_columns(settled=f"sum(weight) > {tile_tokens}"))
        .filter("settled")
    )
    return null_safe_join(labelled, large_components, ["component"], "left").selectExpr(
        "node", "weight", "IF(settled, -1 - component, family) AS family"
    )


def _assign_tiles(members: DataFrame, tile_tokens: int) -> DataFrame:
    """Replicate each set to the tiles that pair its family with every family it shares a signature with.

    ``side`` is 1 or 2, or 0 in a diagonal tile, where a partition is compared with itself.
    """
    signature_families = members.selectExpr("signature", "family AS other").distinct()
    assignments = null_safe_join(members, signature_families, ["signature"]).filter(
        "family <> other OR family >= 0"
    )
    family_pair = aliased_columns(
        low="least(family, other)", high="greatest(family, other)"
    )
    assignments = materialize(
        assignments.select("node", "weight", "family", *family_pair).distinct()
    )

    part_counts = {
        f"{key}_parts": f"ceil(sum(weight) FILTER (WHERE family = {key}) / {tile_tokens})"
        for key in _TILE_KEY[:2]
    }
    replicated = null_safe_join(
        assignments,
        assignments.groupBy("low", "high").agg(*aliased_columns(**part_counts)),
        ["low", "high"],
    ).selectExpr(
        "*",
        "pmod(xxhash64(node), IF(family = low, low_parts, high_parts)) AS own",
        "explode(sequence(0L, IF(family = low, high_parts, low_parts) - 1)) AS facing",
    )
    side_expr = "CASE WHEN low < high THEN IF(family = low, 1, 2) WHEN own = facing THEN 0 ELSE IF(own < facing, 1, 2) END"
    part_pair = aliased_columns(
        low_part="IF(side = 1, own, facing)", high_part="IF(side = 1, facing, own)"
    )
    return replicated.withColumn("side", F.expr(side_expr)).select(
        "node", "low", "high", *part_pair, "side"
    )


def _verify(placed: DataFrame, threshold: Fraction) -> DataFrame:
    def verify_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, tile_offsets in batches.rebatch_by_group(record_batches, *_TILE_KEY):
            forests = [
                _verify_tile(batch[start:end], threshold)
                for start, end in pairwise(tile_offsets)
                if end - start > 1
            ]
            if forests:
                yield pa.record_batch(
                    [np.concatenate(column) for column in zip(*forests)],
                    ["a", "b", "links"],
                )

    return (
        placed.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(verify_partition, "a long, b long, links long")
    )


def _verify_tile(
    tile: pa.RecordBatch, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each linked node in a tile, its component root within the tile, and its number of linked documents."""
    nodes, sizes, copies, sides = (
        tile[name].to_numpy() for name in ("node", "size", "copies", "side")
    )
    left = np.flatnonzero(sides != 2)
    right = np.flatnonzero(sides != 1)
    overlaps = _intersection_sizes(tile["tokens"], left, right)
    unions = sizes[left, None] + sizes[right] - overlaps
    adjacency = (overlaps * threshold.denominator >= unions * threshold.numerator) & (
        left[:, None] != right
    )
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left], link_counts[right] = (
        adjacency @ copies[right],
        copies[left] @ adjacency,
    )

    roots = np.arange(len(tile), dtype=np.int32)
    prev_roots = None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots.copy()
        for src, dst, edges in ((left, right, adjacency), (right, left, adjacency.T)):
            np.minimum.at(
                roots,
                prev_roots[src],
                np.where(edges, prev_roots[dst], len(tile)).min(
                    axis=1, initial=len(tile)
                ),
            )
        roots = roots[roots]
    return (
        nodes[link_counts > 0],
        nodes[roots[link_counts > 0]],
        link_counts[link_counts > 0],
    )


def _intersection_sizes(
    tokens: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the left sets and the right sets."""
    columns, vocabulary = batches.factorize(tokens.flatten())
    rows = batches.owners(tokens.value_lengths().to_numpy())
    block_width = _MATRIX_CELLS // len(tokens)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(vocabulary), block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        incidence = np.zeros(
            (len(tokens), min(block_width, len(vocabulary) - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
