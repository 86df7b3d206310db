from collections import defaultdict
from itertools import pairwise

import pytest

from aeroclime.llm.syncmers import (
    SyncmerScheme,
    extract_anchors,
    compute_fingerprints,
    fingerprint_similarity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_by_id,
    documents,
    generate_text,
)


def compute_similarities(spark, pairs):
    rows_by_id = collect_by_id(
        compute_fingerprints(
            documents(spark, [text for pair in pairs for text in pair])
        )
    )
    fingerprint_pairs = [
        (rows_by_id[i].fingerprint, rows_by_id[i + 1].fingerprint)
        for i in range(0, len(rows_by_id), 2)
    ]
    similarities_df = spark.createDataFrame(
        fingerprint_pairs, "a string, b string"
    ).selectExpr(fingerprint_similarity("a", "b"))
    return [value for (value,) in similarities_df.collect()]


@pytest.mark.parametrize(
    "scheme", [SyncmerScheme(), SyncmerScheme(k=6, s=2), SyncmerScheme(k=4, s=3)]
)
def test_anchors_are_closed_syncmers(spark, scheme):
    k = scheme.k
    s = scheme.s
    texts = [text for text in EDGE_CASE_TEXTS if len(text or "") < 999] + [
        generate_text(1, 300)
    ]
    padded = [bytes(k - 1) + (text or "").encode() + bytes(k - 1) for text in texts]
    smers = {(data[i : i + s],) for data in padded for i in range(len(data) - s + 1)}
    hash_by_smer = dict(
        spark.createDataFrame(list(smers), "s binary")
        .selectExpr("s", "hash(s)")
        .collect()
    )
    positions = defaultdict(list)
    for row in extract_anchors(documents(spark, texts), scheme=scheme).collect():
        positions[row.doc_id].append(row.position + k - 1)
    for doc_id, data in enumerate(padded):
        hashes = [hash_by_smer[data[i : i + s]] for i in range(len(data) - s + 1)]
        windows = [hashes[i : i + k - s + 1] for i in range(len(data) - k + 1)]
        assert positions[doc_id] == [
            i
            for i, window in enumerate(windows)
            if min(window) in (window[0], window[-1])
        ]
        assert all(
            current - previous <= k - s
            for previous, current in pairwise(positions[doc_id])
        )


def test_anchors_are_context_independent(spark):
    passage = generate_text(1, 100)
    prefix = generate_text(2, 33)
    rows = extract_anchors(
        documents(spark, [passage, prefix + passage + generate_text(3, 50)])
    ).collect()
    passage_anchors = [
        row
        for row in rows
        if row.doc_id == 0 and 0 <= row.position <= len(passage) - SyncmerScheme().k
    ]
    expected = {(row.position + len(prefix), row.anchor) for row in passage_anchors}
    assert len(expected) > 50 and expected <= {
        (row.position, row.anchor) for row in rows if row.doc_id == 1
    }


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 600)
    other_text = generate_text(2, 600)
    long_text = generate_text(3, 60_000)
    split_index = len(text) * 3 // 4
    pairs = [
        (text, other_text[:900] + text),
        (text, text[:split_index] + other_text[split_index:]),
        (text, other_text),
    ]
    pairs.append((long_text, long_text[:40_000] + generate_text(4, 54_000)))
    shifted, spliced, unrelated, shared_prefix = compute_similarities(spark, pairs)
    assert (
        0.65 < shifted < 1
        and 0.4 < spliced < 0.85
        and unrelated < 0.05
        and shared_prefix < 0.2
    )
    assert compute_similarities(
        spark, [*zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), (None, ""), ("", "one")]
    ) == [1] * (len(EDGE_CASE_TEXTS) + 1) + [0]


def test_fingerprint_contains_every_anchor_and_position(spark):
    docs_df = documents(
        spark, [generate_text(1, 3000), generate_text(2, 40) * 5, "x" * 200]
    )
    expected = defaultdict(list)
    for row in extract_anchors(docs_df).collect():
        expected[row.doc_id].append(
            f"{row.anchor % 2**64 >> 33:08x}{row.position + SyncmerScheme().k:08x}"
        )
    for doc_id, row in collect_by_id(compute_fingerprints(docs_df)).items():
        assert row.fingerprint.split(",") == sorted(expected[doc_id])


def test_detects_short_shared_passage_anywhere_in_long_texts(spark):
    passage = generate_text(0, 60)
    pairs = [
        (
            f"{passage} {generate_text(seed, 5000)}",
            f"{generate_text(seed + 50, 5000).upper()} {passage}",
        )
        for seed in range(1, 9)
    ]
    overlap_ratios = [
        len(passage) / (len(left) + len(right) - len(passage)) for left, right in pairs
    ]
    assert compute_similarities(spark, pairs) == pytest.approx(overlap_ratios, rel=0.3)


def test_isolated_misaligned_anchor_does_not_match(spark):
    left = "0000000a00000010,0000000b00000020,0000000c00000030,"
    right = "0000000a00001010,0000000b00001020,0000000c00009000,"
    assert spark.sql(
        f"SELECT {fingerprint_similarity(repr(left), repr(right))}"
    ).first()[0] == pytest.approx(2 / 3)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    fingerprints_df = compute_fingerprints(
        documents(spark, ["same text"] * 4, [1, 1, 2, None])
    )
    assert_no_python_udfs(fingerprints_df)
    actual = collect_by_id(fingerprints_df)
    assert (
        set(actual) == {1, 2, None}
        and len({row.fingerprint for row in actual.values()}) == 1
    )
    assert compute_fingerprints(documents(spark, [])).count() == 0
