from collections import Counter

import pytest

from aeroclime.llm import quality, queries
from aeroclime.llm.relations import BROADCAST_IDS_SETTING
from aeroclime.session import setting
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    assert_no_python_udfs,
    collect_by_id,
    documents,
    generate_text,
    read_sample_table,
)


def compute_reference_statistics(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        pos + offset
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_statistics_match_reference_on_edge_case_and_repetitive_texts(spark):
    passage = " ".join(f"p{index}" for index in range(15))
    unique_text = " ".join(f"u{index}" for index in range(70))
    texts = [*EDGE_CASE_TEXTS, "a " * 8, "a " * 9, "a b " * 5]
    texts += [
        f"{passage} {unique_text} {passage}",
        f"{passage} {unique_text[3:]} {passage}",
    ]
    texts += [
        generate_text(1, 60_000),
        generate_text(2, 3000, vocabulary=3),
        f"{passage}\n" * 4000,
    ]
    assessed_df = quality.assess_quality(documents(spark, texts), [0] * 16)
    assert_no_python_udfs(assessed_df)
    for doc_id, row in collect_by_id(assessed_df).items():
        assert row[1:7] == compute_reference_statistics(texts[doc_id])
        assert row.kept == (not row.base_failed) and row.log_ratio == 0


@pytest.mark.parametrize("broadcast_ids", ["1000", "0"])
def test_filters_unlabelled_documents_by_quality(spark, broadcast_ids):
    clean = [generate_text(seed, 30 + seed * 5) for seed in range(120)]
    low_quality = [
        generate_text(seed, 150).upper().replace(" ", "!! ") for seed in range(200, 210)
    ]
    low_quality += [
        generate_text(seed, 150).replace(" ", " | ") for seed in range(210, 220)
    ]
    docs_df = documents(
        spark,
        [*clean, *low_quality, None, clean[-1], clean[-1]],
        [*range(141), 119, None],
    )
    with setting(spark, BROADCAST_IDS_SETTING, broadcast_ids):
        log_ratios = quality.fit(
            docs_df,
            spark.createDataFrame(
                [(n // 2,) for n in range(160)] + [(None,)], "doc_id long"
            ),
        )
    filtered_df = quality.filter_by_quality(docs_df, log_ratios)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [*range(120), 119, None]
    )


def test_keeps_clean_text_with_many_untrusted_duplicates(spark):
    docs_df = documents(
        spark,
        [generate_text(seed, 100) for seed in range(100)]
        + [generate_text(100, 100)] * 100,
    )
    assert (
        quality.filter_by_quality(
            docs_df, quality.fit(docs_df, docs_df.filter("doc_id < 80"))
        ).count()
        == 200
    )


def test_keeps_clean_text_when_untrusted_near_duplicates_are_a_third_of_corpus(spark):
    words = generate_text(100, 100).split()
    near_duplicates = [
        " ".join([*words[:pos], generate_text(500 + pos, 1), *words[pos + 1 :]])
        for pos in range(100)
    ]
    docs_df = documents(
        spark, [generate_text(seed, 100) for seed in range(300, 500)] + near_duplicates
    )
    assert (
        quality.filter_by_quality(
            docs_df, quality.fit(docs_df, docs_df.filter("doc_id < 150"))
        ).count()
        == 300
    )


def test_low_quality_texts_with_shared_footer_are_not_treated_as_duplicates(spark):
    footer = generate_text(999, 25)
    clean = [f"{generate_text(seed, 200)}\n{footer}" for seed in range(100)]
    low_quality = [
        f"{generate_text(seed, 200).upper().replace(' ', '!! ')}\n{footer}"
        for seed in range(200, 230)
    ]
    docs_df = documents(spark, clean + low_quality)
    filtered_df = quality.filter_by_quality(
        docs_df, quality.fit(docs_df, docs_df.filter("doc_id < 70"))
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(100))


def test_duplicate_pair_is_weighted_as_one_document_in_large_corpus(spark):
    texts = [generate_text(1, 200), generate_text(2, 200)]
    blanks_df = spark.range(10, 250_000).selectExpr("id AS doc_id", "'' AS text")
    unique_df, duplicated_df = (
        documents(spark, rows, clashing=False) for rows in (texts, [*texts, texts[1]])
    )
    trusted_df = unique_df.filter("doc_id = 0")
    assert quality.fit(duplicated_df.union(blanks_df), trusted_df) == quality.fit(
        unique_df, trusted_df
    )


def test_short_boilerplate_lines_do_not_downweight_distinct_documents(spark):
    boilerplate = "\n".join(f"shared menu line {index}" for index in range(30))
    bodies = [
        " ".join(f"w{doc_id}x{index}" for index in range(300)) for doc_id in range(5)
    ]
    docs_df = documents(
        spark,
        [f"{body}\n{boilerplate}" for body in bodies]
        + [f"a short text\n{boilerplate}"]
        + [bodies[0]] * 2,
    )
    sizes_df = docs_df.selectExpr("doc_id", "xxhash64(text) AS digest").join(
        quality.duplicate_family_sizes(docs_df), "digest"
    )
    assert {row.doc_id: row.family_size for row in sizes_df.collect()} == {
        0: 3,
        5: 6,
        6: 3,
        7: 3,
    }


def test_handles_empty_trusted_set_and_empty_corpus(spark):
    docs_df = documents(spark, [generate_text(1, 100)])
    assert not any(quality.fit(docs_df, docs_df.limit(0)))
    assert (
        quality.assess_quality(
            docs_df.limit(0), quality.fit(docs_df.limit(0), docs_df)
        ).count()
        == 0
    )


def test_matches_reference_statistics_and_held_out_labels_on_sample_data(
    spark, data_dir
):
    actual = collect_by_id(queries.quality_verdicts(spark, data_dir))
    for document in read_sample_table(data_dir, "documents"):
        assert actual[document["doc_id"]][1:7] == compute_reference_statistics(
            document["text"]
        )
    docs_df, labels_df = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    assessed_df = quality.assess_quality(
        docs_df,
        quality.fit(docs_df, labels_df.filter("quality = 1 AND doc_id % 2 = 0")),
    )
    held_out = assessed_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").collect()
    label_matches = [
        row.kept == bool(row.quality) for row in held_out if not row.base_failed
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)
