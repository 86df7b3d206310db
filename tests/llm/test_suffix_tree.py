import functools
import itertools
import math
import random
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from aeroclime.llm import queries, suffix_tree
from aeroclime.llm.suffix_tree import END, START
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_id,
    documents,
    generate_text,
    read_sample_table,
)
from tests.usage import measure_shuffle


def generate_context_dependent_text(seed: int, n_phrases: int = 100) -> str:
    """Generate random text in which the word after "x" depends on the word before it."""
    rng = random.Random(seed)
    phrases = ["a x p", "b x q", "m", "n", "m", "n"]
    return " ".join(
        rng.choice([*phrases, f"rare{rng.random()}"]) for _ in range(n_phrases)
    )


@pytest.fixture(scope="module")
def model(spark):
    return suffix_tree.train(
        documents(spark, [generate_context_dependent_text(seed) for seed in range(200)])
    )


@pytest.fixture(scope="module")
def tree(model):
    return collect_by_id(model.tree, "key")


def encode_words(text: str) -> list[int]:
    return suffix_tree.hash_words(pa.array(text.split(), pa.string())).tolist()


def get_node_factor(tree, symbols, column: str) -> float | None:
    row = tree.get(suffix_tree.string_keys(np.array(symbols)[:, None])[0])
    return row and row[column]


def compute_fallback_probability(model, tree, symbols: list[int]) -> float:
    terms = [get_node_factor(tree, symbols[-1:], "base_score")]
    for start in range(len(symbols) - 1):
        terms += [
            get_node_factor(tree, symbols[start:-1], "backoff"),
            get_node_factor(tree, symbols[start:], "lift"),
        ]
    return (
        10 ** sum(filter(None, terms))
        * 0.5
        / (model.n_tokens + 0.5 * (model.n_distinct + 1))
    )


def test_uses_only_contexts_that_diverge_from_their_suffix(model, tree):
    def probability(text):
        return compute_fallback_probability(model, tree, [START, *encode_words(text)])

    assert (
        probability("a x p") > 0.99
        and probability("m n b x q") > 0.99
        and 0 < probability("a x q") < 0.01
    )
    assert probability("m x p") == pytest.approx(0.5, abs=0.05)
    assert probability("m a x p") == probability("n a x p")
    sequences = [
        [START, *encode_words(generate_context_dependent_text(seed)), END]
        for seed in range(200)
    ]
    trigram_counts = Counter(
        context for seq in sequences for context in zip(seq, seq[1:], seq[2:])
    )
    assert (
        np.mean(
            [
                get_node_factor(tree, context, "backoff") is not None
                for context, n in trigram_counts.items()
                if n >= 3
            ]
        )
        < 0.1
    )


def test_probabilities_sum_to_one_for_every_context(model, tree):
    common, (unknown,) = encode_words("a b m n p q x"), encode_words("unknown")
    rare = [key for key, row in tree.items() if row.n_known and row.n == 1]
    symbol_weights = dict.fromkeys([END, unknown, *common], 1) | {rare[0]: len(rare)}
    for context in itertools.product([rare[0], *common], repeat=2):
        for history in ([START, *context], [START, common[0], *context]):
            probabilities = [
                n * compute_fallback_probability(model, tree, [*history, symbol])
                for symbol, n in symbol_weights.items()
            ]
            assert sum(probabilities) == pytest.approx(1)


def compute_reference_scores(train_texts: list[str], texts: list[str]) -> list[float]:
    def get_context_token_pairs(text):
        tokens = [START, *text.split(), END]
        return [
            (tuple(tokens[max(i - 3, 0) : i]), tokens[i]) for i in range(1, len(tokens))
        ]

    counts_by_context = defaultdict(Counter)
    for context, token in itertools.chain(*map(get_context_token_pairs, train_texts)):
        for start in range(len(context) + 1):
            counts_by_context[context[start:]][token] += 1

    @functools.cache
    def probability(context, token):
        counts = counts_by_context[context]
        total = counts_by_context[context].total()
        if not context:
            return (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
        backoff_prob = probability(context[1:], token)
        frequent = [
            (n, probability(context[1:], word)) for word, n in counts.items() if n >= 3
        ]
        n_other = total - sum(n for n, _ in frequent)
        other_prob = 1 - sum(p for _, p in frequent)
        divergence = sum(
            n * math.log(n / (total * p))
            for n, p in [*frequent, (n_other, other_prob)]
            if n
        )
        if not frequent or divergence <= 3 * len(frequent):
            return backoff_prob
        adjusted_count = (
            counts[token] - 0.75
            if counts[token] >= 3
            else n_other * backoff_prob / other_prob
        )
        return (adjusted_count + (0.75 * len(frequent) + 10) * backoff_prob) / (
            total + 10
        )

    return [
        sum(math.log10(probability(*pair)) for pair in get_context_token_pairs(text))
        for text in texts
    ]


def test_scores_match_reference_for_any_broadcast_fraction(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "BUCKET_TOKENS", 1000)
    train_texts = [
        f"{generate_text(seed % 25, 60)} {generate_context_dependent_text(seed, 30)}"
        for seed in range(70)
    ]
    texts = [
        *train_texts[15:25],
        generate_context_dependent_text(99),
        generate_text(99, 200),
        "",
    ]
    trained_model = suffix_tree.train(documents(spark, train_texts).repartition(3))
    expected = compute_reference_scores(train_texts, texts)
    for fraction in (0, 0.002, 1):
        actual = collect_by_id(
            suffix_tree.score(documents(spark, texts), trained_model, fraction)
        )
        assert [actual[i].score for i in range(len(texts))] == pytest.approx(
            expected, rel=1e-9
        )


def test_learns_rare_phrase_in_large_corpus(spark):
    phrase = f"quiet {'long' * 10} harbour lights"
    swapped = f"quiet harbour {'long' * 10} lights"
    trained_model = suffix_tree.train(
        documents(spark, ["m n " * 2500] * 1000 + [phrase] * 4)
    )
    actual = collect_by_id(
        suffix_tree.score(documents(spark, [phrase, swapped]), trained_model)
    )
    assert actual[0].score > actual[1].score + 10


def test_unseen_text_scores_above_unigram_baseline_and_shuffled_text_below(
    spark, model
):
    words = generate_context_dependent_text(999).split()
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    actual = collect_by_id(suffix_tree.score(documents(spark, texts), model))
    assert (
        actual[0].score > actual[0].base_score + 50
        and actual[1].score < actual[1].base_score
    )


@pytest.mark.parametrize("max_context", [0, 3])
def test_unigram_scores_for_edge_case_texts(spark, max_context):
    train_texts = [*EDGE_CASE_TEXTS * 3, generate_text(1, 5000)]
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 80_000), "ONE É é"]

    def tokenize(text):
        return [
            *(word.encode().lower() for word in WORD_PATTERN.findall(text or "")),
            None,
        ]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    trained_model = suffix_tree.train(
        documents(spark, train_texts), suffix_tree.TreeConfig(max_context=max_context)
    )
    actual = collect_by_id(
        suffix_tree.score(
            documents(spark, texts * 2, [None, *range(1, len(texts))] * 2),
            trained_model,
        )
    )
    for doc_id, text in enumerate(texts):
        row = actual[doc_id or None]
        total = counts.total() + 0.5 * (len(counts) + 1)
        expected_base_score = sum(
            math.log10((counts[token] + 0.5) / total) for token in tokenize(text)
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
        )
        assert (
            row.base_score == pytest.approx(expected_base_score)
            and -math.inf < row.score < 0
        )
        assert max_context or row.score == row.base_score


def test_handles_empty_training_and_scoring_input(spark):
    empty_model = suffix_tree.train(documents(spark, []))
    assert suffix_tree.score(documents(spark, ["a b"]), empty_model).collect() == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert suffix_tree.score(documents(spark, []), empty_model).count() == 0


def test_sample_scores_match_reference_sql_and_beat_baseline_on_held_out_text(
    spark, data_dir
):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    ids = [row["doc_id"] for row in read_sample_table(data_dir, "documents")]
    conn.register(
        "held_out_ids",
        {
            "doc_id": np.array(
                [doc_id for doc_id in ids if zlib.crc32(str(doc_id).encode()) % 5 == 1]
            )
        },
    )
    actual = queries.language_model_scores(spark, data_dir).toArrow()
    assert_same_rows(
        actual.drop_columns("score"),
        conn.sql(queries.UNIGRAM_SCORES_SQL).to_arrow_table(),
    )
    beats_baseline = [
        row["score"] > row["base_score"]
        for row in actual.to_pylist()
        if row["held_out"]
    ]
    assert np.mean(beats_baseline) > 0.85


def test_scoring_does_not_shuffle_one_row_per_ngram(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "BUCKET_TEXT_BYTES", 50_000, raising=False)
    texts = [generate_text(1, 300), generate_text(2, 300)]
    ids = [None, -(2**63), 2**63 - 1, *range(297)]
    trained_model = suffix_tree.train(documents(spark, texts * 3))
    expected = compute_reference_scores(texts * 3, texts)
    actual = {}
    docs_df = documents(spark, texts * 150, ids)
    assert (
        measure_shuffle(
            spark,
            lambda: actual.update(
                collect_by_id(suffix_tree.score(docs_df, trained_model, 1))
            ),
        ).shuffled_rows
        < 10_000
    )
    assert [actual[doc_id].score for doc_id in ids] == pytest.approx(
        expected * 150, rel=1e-9
    )


def test_scoring_does_not_shuffle_partial_sums_per_document_and_bucket(
    spark, monkeypatch
):
    texts = [generate_text(seed, 200) for seed in range(400)]
    trained_model = suffix_tree.train(documents(spark, texts[:50]))
    expected = compute_reference_scores(texts[:50], texts)
    docs_df = documents(spark, texts).coalesce(1)

    def measure_shuffled_bytes(n_buckets):
        monkeypatch.setattr(
            suffix_tree, "BUCKET_TEXT_BYTES", sum(map(len, texts)) // n_buckets
        )
        actual = {}
        metrics = measure_shuffle(
            spark,
            lambda: actual.update(
                collect_by_id(suffix_tree.score(docs_df, trained_model, 1))
            ),
        )
        assert [actual[i].score for i in range(len(texts))] == pytest.approx(
            expected, rel=1e-9
        )
        return metrics.shuffled_bytes

    assert measure_shuffled_bytes(50) < 1.2 * measure_shuffled_bytes(5)


def test_batches_with_duplicate_ids_or_texts_are_scored_independently(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "BUCKET_TEXT_BYTES", 1000)
    texts = [generate_text(1, 100), generate_text(2, 100)]
    trained_model, (first_score, second_score) = suffix_tree.train(
        documents(spark, texts * 3)
    ), compute_reference_scores(texts * 3, texts)
    original_df, swapped_df = (
        documents(spark, ordered_texts, [None, 7]).coalesce(1)
        for ordered_texts in (texts, texts[::-1])
    )
    actual = collect_by_id(
        suffix_tree.score(
            original_df.union(original_df).union(swapped_df), trained_model, 1
        )
    )
    expected = {
        None: (2 * first_score + second_score) / 3,
        7: (first_score + 2 * second_score) / 3,
    }
    assert {doc_id: row.score for doc_id, row in actual.items()} == pytest.approx(
        expected, rel=1e-9
    )


def test_word_hash_depends_on_every_byte_and_ignores_adjacent_words():
    words = ["a" * n for n in range(1, 50)]
    words += [
        f"{word[:i]}{replacement}{word[i + 1 :]}"
        for word in words
        for i in range(len(word))
        for replacement in "b\0"
    ]
    symbols = encode_words(" ".join(words))
    assert (
        len(set(symbols)) == len(words)
        and encode_words(" ".join(words[::-1])) == symbols[::-1]
    )
