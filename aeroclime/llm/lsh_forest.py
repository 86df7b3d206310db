"""Generate similarity join candidates with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each text has one label per tree: a sequence of MinHash digits. A tree's sorted labels form an implicit trie, because
the texts under a node are contiguous. Two texts with similarity s share a prefix of d digits with probability s^d, so
shorter prefixes increase both recall and false positives.

Each text uses the shortest allowed label prefix wherever that adds few candidates. In dense subtrees, caused by
boilerplate and large clusters of near-duplicates, the full label is shortened one digit at a time, stopping once the
probability of colliding in at least one tree with a text at the similarity threshold reaches the target recall.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aeroclime.functions.text import comma_join
from aeroclime.llm.arrays import Batches, to_binary_array, flatten
from aeroclime.llm.relations import stored, with_group_totals
from aeroclime.llm.shingles import minhash_digits

DIGIT_BYTES = 2


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest settings. Depths are prefix lengths in digits; a subtree with at least `crowd` texts is dense."""

    trees: int = 32
    max_depth: int = 8
    min_depth: int = 4
    crowd: int = 16
    target_recall: float = 0.99999
    seed: int = 0

    def prefix_bytes(self, depth: int) -> int:
        """Return the byte length of a prefix of `depth` digits, plus the leading digit that holds the tree index."""
        return DIGIT_BYTES * (1 + depth)

    def recall(self, similarity: float, n_dense: int, depth: int) -> float:
        """Return the probability of at least one collision, using `depth` in `n_dense` trees and `min_depth` elsewhere."""
        sparse_miss_prob = (1 - similarity**self.min_depth) ** (self.trees - n_dense)
        return 1 - sparse_miss_prob * (1 - similarity**depth) ** n_dense

    def sufficient_depth(self, similarity: float, n_dense: int) -> int:
        """Return the largest depth a text can use in its `n_dense` dense subtrees and still meet the target recall."""
        for depth in range(self.max_depth, self.min_depth - 1, -1):
            if self.recall(similarity, n_dense, depth) >= self.target_recall:
                return depth
        raise ValueError(
            f"This forest cannot reach its target recall at {similarity}: add trees or lower min_depth."
        )

    def labels(self, texts: pa.Array, shingle_size: int) -> pa.Array:
        """Compute each text's labels for all trees, concatenated into one binary value."""
        multipliers = (
            np.random.RandomState(self.seed).randint(
                0, 2**32, self.trees * self.max_depth, np.uint32
            )
            | 1
        )
        digits = minhash_digits(texts, shingle_size, multipliers).reshape(
            len(texts), self.trees, self.max_depth
        )
        labels = np.insert(digits, 0, np.arange(self.trees), axis=2)
        return to_binary_array(
            labels.ravel(), np.arange(len(texts) + 1) * labels[0].size
        )


def _drop_isolated_leaves(texts: DataFrame, forest: ForestConfig) -> DataFrame:
    """Sort all labels into tries and drop leaves that do not share the minimum-depth prefix with a neighbour."""
    label_bytes = forest.prefix_bytes(forest.max_depth)
    min_prefix_bytes = forest.prefix_bytes(forest.min_depth)

    def prune_leaves(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            prefixes = flatten(batch["label"])[0].reshape(-1, label_bytes)[
                :, :min_prefix_bytes
            ]
            # Always keep the first and last leaves, since their neighbours may be in another batch.
            shares_prefix = np.concatenate(
                [[True], (prefixes[1:] == prefixes[:-1]).all(axis=1), [True]]
            )
            yield batch.filter(shares_prefix[:-1] | shares_prefix[1:])

    per_tree = texts.selectExpr(
        "text_id", "labels", f"explode(sequence(0, {forest.trees - 1})) AS tree"
    )
    leaves = per_tree.selectExpr(
        "text_id",
        "tree",
        f"substring(labels, tree * {label_bytes} + 1, {label_bytes}) AS label",
    )
    tries = leaves.repartitionByRange("label", "text_id").sortWithinPartitions("label")
    pruned = stored(
        tries.mapInArrow(prune_leaves, "text_id bigint, tree int, label binary"),
        "tries",
    )
    return pruned.selectExpr("*", f"substring(label, 1, {min_prefix_bytes}) AS subtree")


def find_shared_nodes(
    texts: DataFrame, threshold: float, forest: ForestConfig
) -> DataFrame:
    """Find the nodes that each text shares with other texts, given rows of text_id and labels.

    Returns text_id, tree and `leader`, the smallest text_id under the node, which identifies it. A dense subtree is
    split at the shortest prefix required by any of its texts, so a text belongs to at most one node per tree.
    """
    prefix_lengths = [
        forest.prefix_bytes(forest.sufficient_depth(threshold, n))
        for n in range(forest.trees + 1)
    ]
    node_aggs = {"leader": ("min", "text_id"), "n_texts": ("sum", "1")}
    subtrees = with_group_totals(
        _drop_isolated_leaves(texts, forest), "subtree", "text_id", node_aggs
    )
    subtrees = stored(subtrees.filter("n_texts > 1"), "subtrees")

    prefix_length_expr = f"array({comma_join(prefix_lengths)})[int(count(*) OVER (PARTITION BY text_id))] AS need"
    dense_subtrees = subtrees.filter(f"n_texts >= {forest.crowd}").selectExpr(
        "text_id", "tree", "label", "subtree", prefix_length_expr
    )
    with_prefix_length = with_group_totals(
        dense_subtrees, "subtree", "text_id", {"cut": ("min", "need")}
    )
    nodes = stored(
        with_prefix_length.selectExpr(
            "text_id", "tree", "substring(label, 1, cut) AS node"
        ),
        "nodes",
    )
    refined_nodes = with_group_totals(nodes, "node", "text_id", node_aggs).filter(
        "n_texts > 1"
    )
    columns = ("text_id", "tree", "leader")
    return (
        subtrees.filter(f"n_texts < {forest.crowd}")
        .select(*columns)
        .union(refined_nodes.select(*columns))
    )
