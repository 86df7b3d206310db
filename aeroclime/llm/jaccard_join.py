"""Similarity self-join of documents whose word shingles have a Jaccard similarity at or above a threshold.

1. Identical texts are deduplicated, keeping a count of the copies.
2. An LSH forest assigns likely matches to the same nodes (see `lsh_forest`).
3. Nodes with the same leader form a candidate group (the `circle` column). A text is shuffled once per group rather
   than once per tree or match. Large groups are split into blocks of bounded size, and each pair of blocks is a tile
   processed by one task.
4. Within a tile, pairs that share a node are verified by exact Jaccard similarity. Each pair is assigned to the first
   tree that matches it, so it is verified exactly once. Pairs are never materialized as rows: a tile emits one count
   and one spanning edge per text.
5. The connected components of those edges are the similarity classes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aeroclime.llm.arrays import Batches, split_batches
from aeroclime.llm.lsh_forest import ForestConfig, find_shared_nodes
from aeroclime.llm.relations import (
    TEXT,
    broadcast_if_small,
    select_id_and_text,
    stored,
    with_group_totals,
)
from aeroclime.llm.shingles import ShingleSets
from aeroclime.operators.components import connected_components
from aeroclime.operators.frames import with_column_exprs, summarize

SIGNATURE_BATCH_BYTES = 512 << 10
BLOCK_BYTES = 4 << 20
# Minimum size in bytes counted for a text, which caps a block at about a thousand texts.
MIN_WEIGHT = BLOCK_BYTES // 1024
CONTENT_DIGEST = f"unhex(sha2({TEXT}, 256))"


def _compute_signatures(
    docs: DataFrame, shingle_size: int, forest: ForestConfig
) -> DataFrame:
    """Materialize doc_id, `content` (text digest), `weight` and `labels` (MinHash signature) for each input row."""

    def add_signatures(batches: Batches) -> Batches:
        for batch in split_batches(batches, n_bytes=SIGNATURE_BATCH_BYTES):
            yield batch.drop_columns("text").append_column(
                "labels", forest.labels(batch["text"], shingle_size)
            )

    hashed_docs = docs.selectExpr(
        "*",
        f"{CONTENT_DIGEST} AS content",
        f"greatest(octet_length(text), {MIN_WEIGHT}) AS weight",
    )
    return stored(
        hashed_docs.mapInArrow(
            add_signatures, "doc_id bigint, content binary, weight int, labels binary"
        ),
        "signatures",
    )


def _assign_tiles(
    docs: DataFrame, texts: DataFrame, nodes: DataFrame, block_bytes: int
) -> DataFrame:
    """Replicate each text that shares a node, producing one row per tile in which it is compared."""
    nodes_by_text = summarize(
        nodes, ["text_id"], "collect_list(struct(tree, leader)) AS nodes"
    )
    matched = stored(nodes_by_text.join(texts, "text_id"), "matched")
    memberships = matched.selectExpr(
        "text_id", "weight", "explode(array_distinct(nodes.leader)) AS circle"
    )
    with_group_weights = with_group_totals(
        memberships, "circle", "text_id", {"circle_weight": ("sum", "weight")}
    )
    group_expr = f"struct(circle, int(ceil(circle_weight / {block_bytes})) AS n_blocks)"
    groups_by_text = summarize(
        with_group_weights, ["text_id"], f"collect_list({group_expr}) AS circles"
    )

    candidate_docs = docs.withColumnRenamed("doc_id", "text_id").join(
        broadcast_if_small(matched.select("text_id")), "text_id"
    )
    enriched_docs = (
        candidate_docs.join(matched, "text_id")
        .filter(f"content = {CONTENT_DIGEST}")
        .join(groups_by_text, "text_id")
    )
    group_rows = enriched_docs.selectExpr(
        "text_id", "text", "n_copies", "nodes", "inline(circles)"
    )
    tile_rows = group_rows.selectExpr(
        "*",
        "int(pmod(xxhash64(text_id), n_blocks)) AS block",
        "explode(sequence(0, n_blocks - 1)) AS other",
    )
    return with_column_exprs(
        tile_rows, low="least(block, other)", high="greatest(block, other)"
    ).drop("n_blocks", "other")


def _candidate_pairs(
    tile: pa.RecordBatch, group_id: int, low: int, high: int, n_trees: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs, one row from each block, whose first shared node belongs to this candidate group."""
    entries = tile["nodes"].flatten()
    row = tile["nodes"].value_parent_indices().to_numpy()
    tree = entries.field("tree").to_numpy()
    leaders, node_ids = np.unique(
        entries.field("leader").to_numpy(), return_inverse=True
    )
    # Fill missing nodes with a negative sentinel that is unique per text, so they never match.
    nodes = np.tile(-1 - np.arange(len(tile), dtype=np.int32), (n_trees, 1))
    nodes[tree, row] = node_ids
    is_in_group = nodes == np.searchsorted(leaders, group_id)

    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    is_unmatched = (
        left[:, None] < right if low == high else np.ones((len(left), len(right)), bool)
    )
    is_candidate = np.zeros_like(is_unmatched)
    for tree in range(n_trees):
        is_first_match = is_unmatched & (nodes[tree, left, None] == nodes[tree, right])
        is_candidate |= is_first_match & is_in_group[tree, left, None]
        is_unmatched ^= is_first_match
        if not is_unmatched.any():
            break
    left_indices, right_indices = np.nonzero(is_candidate)
    return left[left_indices], right[right_indices]


def _connected_components(n: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of `n` rows with the smallest row index in its connected component."""
    roots = np.arange(n)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _verify_candidates(
    tiles: DataFrame, shingle_size: int, threshold: float, n_trees: int
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity.

    Returns one row per tile and matched text: text_id, n_links (the number of similar documents in the tile) and
    reached (the smallest text_id in its connected component within the tile).
    """

    def verify_tile(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, row_indices = np.unique(table["text_id"].to_numpy(), return_index=True)
        (tile,) = table.take(row_indices).combine_chunks().to_batches()
        left, right = _candidate_pairs(tile, *(part.as_py() for part in key), n_trees)
        if len(left):
            candidate_rows = np.flatnonzero(
                np.bincount(left, minlength=len(ids))
                + np.bincount(right, minlength=len(ids))
            )
            set_indices = np.searchsorted(candidate_rows, np.arange(len(ids)))
            shingle_sets = ShingleSets(tile["text"].take(candidate_rows), shingle_size)
            is_similar = (
                shingle_sets.jaccard(set_indices[left], set_indices[right]) >= threshold
            )
            left, right = left[is_similar], right[is_similar]
        n_copies = tile["n_copies"].to_numpy()
        n_links = np.bincount(left, n_copies[right], len(ids)) + np.bincount(
            right, n_copies[left], len(ids)
        )
        component_ids = ids[_connected_components(len(ids), left, right)]
        return pa.table(
            {
                "text_id": ids,
                "n_links": n_links.astype(np.int64),
                "reached": component_ids,
            }
        ).filter(n_links > 0)

    return tiles.groupBy("circle", "low", "high").applyInArrow(
        verify_tile, "text_id bigint, n_links bigint, reached bigint"
    )


def _cluster_documents(
    docs: DataFrame,
    shingle_size: int,
    threshold: float,
    forest: ForestConfig,
    block_bytes: int,
) -> DataFrame:
    docs = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    signatures = _compute_signatures(docs, shingle_size, forest)
    unique_docs = summarize(
        signatures,
        ["doc_id"],
        "min(content) AS content",
        "max(weight) AS weight",
        "count(*) AS n_rows",
    )
    duplicate_aggs = {"text_id": ("min", "doc_id"), "n_copies": ("sum", "1")}
    members = stored(
        with_group_totals(unique_docs, "content", "doc_id", duplicate_aggs), "members"
    )
    texts = members.filter("doc_id = text_id").select(
        "text_id", "content", "weight", "n_copies"
    )

    join_keys = ["text_id", "content"]
    text_signatures = (
        signatures.withColumnRenamed("doc_id", "text_id")
        .join(texts, join_keys, "left_semi")
        .dropDuplicates(join_keys)
    )
    tiles = _assign_tiles(
        docs, texts, find_shared_nodes(text_signatures, threshold, forest), block_bytes
    )
    edges = stored(
        _verify_candidates(tiles, shingle_size, threshold, forest.trees), "links"
    )
    components = connected_components(edges.selectExpr("text_id AS a", "reached AS b"))

    # Union per-text results into each duplicate group instead of joining, so that skewed groups stay salted.
    rows = members.selectExpr(
        "doc_id", "content", "n_rows", "text_id", "text_id AS least", "1L AS n"
    )
    for text_results in (
        edges.selectExpr("text_id", "n_links AS n"),
        components.toDF("text_id", "least"),
    ):
        rows = rows.unionByName(text_results, allowMissingColumns=True)
    aggregated = with_group_totals(
        rows,
        "text_id",
        "doc_id",
        {"class_id": ("min", "least"), "n_alike": ("sum", "n")},
    )
    return aggregated.filter("doc_id IS NOT NULL")


def similarity_classes(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    forest: ForestConfig = ForestConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns doc_id, class_id (the smallest doc_id in the connected component) and n_links (the number of similar
    documents). The threshold is inclusive.

    Texts are split into words on ASCII whitespace, and words are compared exactly. A text with fewer than
    `shingle_size` words is a single shingle, so null and empty texts are duplicates of each other. Long texts are not
    truncated.

    Rows with the same doc_id count as one document, using the text with the smallest digest. Rows with a null doc_id
    are dropped because no edge can reference them. Other columns are ignored, and empty input produces empty output.
    """
    clustered = _cluster_documents(docs, shingle_size, threshold, forest, block_bytes)
    return clustered.selectExpr("doc_id", "class_id", "n_alike - 1 AS n_links")


def keep_one_per_class(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Deduplicate documents, keeping one row for the smallest doc_id in each similarity class.

    All columns are preserved, and rows with a null doc_id are always kept.
    """
    clustered = _cluster_documents(docs, shingle_size, threshold, forest, BLOCK_BYTES)
    is_duplicate = "doc_id <> class_id OR n_rows > 1"
    duplicates = stored(
        clustered.filter(is_duplicate).select("doc_id", "class_id", "content"), "copies"
    )
    keyed_docs = docs.selectExpr(
        "struct(*) AS document",
        "bigint(doc_id) AS doc_id",
        f"{CONTENT_DIGEST} AS content",
    )
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).select("document")
    repeated_keys = duplicates.filter("doc_id = class_id").select("doc_id", "content")
    if not repeated_keys.isEmpty():
        representatives = keyed_docs.join(
            broadcast_if_small(repeated_keys), ["doc_id", "content"], "left_semi"
        ).dropDuplicates(["doc_id"])
        deduplicated = deduplicated.union(representatives.select("document"))
    return deduplicated.select("document.*")
