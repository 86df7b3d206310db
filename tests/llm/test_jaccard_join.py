import itertools
import random

import pytest

from aeroclime.llm import queries
from aeroclime.llm.jaccard_join import keep_one_per_class, similarity_classes
from aeroclime.llm.lsh_forest import ForestConfig
from aeroclime.llm.relations import BROADCAST_IDS_SETTING
from aeroclime.session import setting
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    generate_text,
    read_sample_table,
)


def brute_force_jaccard_clusters(texts: dict) -> set[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = WORD_PATTERN.findall(text or "")
        shingles[doc_id] = {
            tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    degrees = dict.fromkeys(shingles, 0)
    for (a, shingles_a), (b, shingles_b) in itertools.combinations(shingles.items(), 2):
        if 5 * min(len(shingles_a), len(shingles_b)) >= 4 * max(
            len(shingles_a), len(shingles_b)
        ):
            if 9 * len(shingles_a & shingles_b) >= 4 * (
                len(shingles_a) + len(shingles_b)
            ):
                degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
                if b not in clusters[a]:
                    clusters.update(
                        dict.fromkeys(merged := clusters[a] | clusters[b], merged)
                    )
    return {(doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingles}


def edited(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_clustering_handles_edge_cases_transitive_chains_and_threshold_boundary(spark):
    words = [f"w{index}" for index in range(400)]
    chain = [" ".join(words[start : start + 104]) for start in range(0, 200, 10)]
    letters = "a b c d e f g h i j k l m n"
    texts = [
        *EDGE_CASE_TEXTS,
        *chain,
        letters,
        letters[:-4],
        letters[:-6],
        letters.replace(" ", "\n "),
        generate_text(1, 50_000),
    ]
    texts.append(edited(texts[-1], 1, 900))
    clusters_df = similarity_classes(
        documents(spark, texts, [7 - 3 * index for index in range(len(texts))])
    )
    assert set(clusters_df.collect()) == brute_force_jaccard_clusters(
        {7 - 3 * index: text for index, text in enumerate(texts)}
    )


def test_clusters_many_duplicates_near_duplicates_and_boilerplate_with_small_blocks(
    spark,
):
    original = generate_text(1, 200)
    boilerplate = generate_text(2, 80)
    texts = [original] * 300 + [
        edited(original, seed, 1 + seed % 4) for seed in range(250)
    ]
    texts += [
        f"{boilerplate} {generate_text(seed, 2 + seed % 40)}" for seed in range(10, 260)
    ]
    with setting(spark, BROADCAST_IDS_SETTING, "0"):
        actual = set(
            similarity_classes(documents(spark, texts), block_bytes=300_000).collect()
        )
    assert actual == brute_force_jaccard_clusters(dict(enumerate(texts)))


def test_prefix_depth_decreases_only_as_needed_for_target_recall():
    config = ForestConfig()
    depths = [
        config.sufficient_depth(0.8, n_oversized)
        for n_oversized in range(config.trees + 1)
    ]
    assert (
        depths == sorted(depths, reverse=True)
        and depths[0] == config.max_depth > depths[-1]
    )
    assert all(
        config.recall(0.8, n_oversized, depth) >= config.target_recall
        for n_oversized, depth in enumerate(depths)
    )
    with pytest.raises(ValueError, match="add trees"):
        config.sufficient_depth(0.3, 0)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a = generate_text(1, 300)
    text_b = generate_text(2, 300)
    texts = [text_a, edited(text_a, 1, 2), text_a, text_b, text_b, "a", "b", text_a]
    docs_df = documents(spark, texts, [5, 3, 9, 4, 4, 6, 6, None])
    deduplicated_df = keep_one_per_class(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    rows = deduplicated_df.collect()
    assert sorted(str(row.doc_id) for row in rows) == ["3", "4", "6", "None"] and set(
        rows
    ) <= set(docs_df.collect())


def test_clustering_handles_empty_input(spark):
    assert similarity_classes(documents(spark, [])).count() == 0


def test_clusters_match_brute_force_on_sample_data(spark, data_dir):
    expected = brute_force_jaccard_clusters(
        {row["doc_id"]: row["text"] for row in read_sample_table(data_dir, "documents")}
    )
    assert set(queries.near_duplicate_classes(spark, data_dir).collect()) == expected
