"""Quality filtering of documents by n-gram similarity to a trusted corpus.

Each text is represented as a bag of hashed n-grams: word unigrams, word bigrams and two-character word suffixes. One
multinomial over the hash buckets is estimated from the trusted documents and one from the whole corpus, as in Xie et
al., "Data Selection for Language Models via Importance Resampling" (2023). A document's score is its mean
log-likelihood ratio per n-gram. Selection uses a fixed threshold instead of random sampling.

All transformations are Spark SQL expressions. Counting shuffles clause hashes and one row per bucket per task. Scoring
needs no shuffle.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroclime.functions.text import comma_join
from aeroclime.llm.relations import TEXT, broadcast_if_small, select_id_and_text
from aeroclime.operators.frames import (
    with_column_exprs,
    filter_without_pushdown,
    summarize,
)
from aeroclime.session import materialize

# Java regexes treat only the space and the characters from tab to carriage return as whitespace.
WORD = r"\S+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
PRIOR_COUNT = 10
MIN_CLAUSE_BYTES = 16
# Log-ratios are stored as integer thousandths so that sums do not depend on evaluation order.
RATIO_SCALE = 1000
# Hash expressions for the n-grams ending at each word: unigram, bigram and suffix.
NGRAMS = ("hash(word)", "pair", "hash(substring(word, -2))")
# The sort key of a window packs its start position into the low bits of its hash.
POSITION_MASK = 2**28 - 1
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Thresholds:
    """Quality thresholds. A document must meet all three to be kept. `min_log_ratio` is in nats per n-gram."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.25


def _with_words(df: DataFrame) -> DataFrame:
    """Tokenize the text into `words` and add `pairs`, the hash of the bigram ending at each word."""
    words_df = with_column_exprs(df, words=f"regexp_extract_all(text, r'{WORD}', 0)")
    return with_column_exprs(
        words_df,
        pairs="transform(words, (word, i) -> xxhash64(get(words, i - 1), word))",
    )


def _posexplode_once(
    df: DataFrame, array_col: str, element_col: str, *passthrough_cols: str
) -> DataFrame:
    """Explode `array_col` into position `i` and `element_col`, keeping `passthrough_cols`.

    With a plain explode, Spark would re-evaluate the array and all of its inputs to filter out empty arrays.
    """
    return df.selectExpr(
        *passthrough_cols, f"posexplode_outer({array_col}) AS (i, {element_col})"
    ).filter("i IS NOT NULL")


def _extract_clauses(docs: DataFrame) -> DataFrame:
    """Split each text into clauses and return one row per clause with its hash and size in bytes.

    `is_first` flags the first occurrence of a clause within its text. The full text also counts as a clause.
    """
    # Splitting on one delimiter bypasses the regex engine and is several times faster than matching any of three.
    split_expr = r"split(replace(replace(text, ',', '.'), '\n', '.'), r'\.')"
    clauses_expr = f"array_append(filter({split_expr}, piece -> octet_length(piece) >= {MIN_CLAUSE_BYTES}), text)"
    hashed_expr = f"transform({clauses_expr}, piece -> struct(xxhash64(piece) AS clause, octet_length(piece) AS n_bytes))"
    text_exprs = ("xxhash64(text) AS digest", "octet_length(text) AS text_bytes")
    clauses_df = docs.selectExpr(*text_exprs, f"sort_array({hashed_expr}) AS items")
    return _posexplode_once(
        clauses_df, "items", "item", *clauses_df.columns
    ).selectExpr(
        "digest",
        "text_bytes",
        "item.*",
        "NOT (item.clause <=> get(items, i - 1).clause) AS is_first",
    )


def duplicate_family_sizes(docs: DataFrame) -> DataFrame:
    """Return the `digest` and `family_size` of each text that has exact or near duplicates.

    The family size is the largest n such that clauses found in at least n texts cover over half of the text's bytes,
    which makes it robust to small edits and a few shared lines. Every clause is counted, so even a family of two is
    detected in a corpus of any size.
    """
    clauses_df = _extract_clauses(docs)
    shared_clauses_df = summarize(
        clauses_df.filter("is_first"), ["clause"], "count(*) AS n_texts"
    ).filter("n_texts > 1")
    agg_exprs = (
        "sum(n_bytes) AS n_bytes",
        "sum(if(clause = digest, n_bytes, 0)) AS copied_bytes",
    )
    occurrences_df = clauses_df.join(shared_clauses_df.hint("shuffle_hash"), "clause")
    bytes_by_frequency_df = summarize(
        occurrences_df, ["digest", "text_bytes", "n_texts"], *agg_exprs
    )
    # Exact duplicates share a digest, so their bytes are summed on both sides of the comparison.
    coverage_df = with_column_exprs(
        bytes_by_frequency_df,
        covered="sum(n_bytes) OVER (PARTITION BY digest ORDER BY n_texts DESC)",
        whole="greatest(text_bytes, sum(copied_bytes) OVER (PARTITION BY digest))",
    )
    return summarize(
        coverage_df.filter("2 * covered > whole"),
        ["digest"],
        "max(n_texts) AS family_size",
    )


def _with_weights(docs: DataFrame) -> DataFrame:
    """Add a `weight` column that is 1 for unique texts and sums to about 1 per family of exact or near duplicates.

    Without it, the n-grams of a heavily duplicated high-quality text would be overrepresented in the raw corpus.
    """
    family_sizes_df = broadcast_if_small(materialize(duplicate_family_sizes(docs)))
    joined_df = docs.join(family_sizes_df, F.expr("xxhash64(text) = digest"), "left")
    return with_column_exprs(joined_df, weight="coalesce(1 / family_size, 1)")


def fit(docs: DataFrame, trusted_ids: DataFrame, bucket_bits: int = 14) -> list[int]:
    """Estimate each hash bucket's log-ratio of relative frequency in the trusted documents to that in all documents.

    Corpus counts are scaled to the size of the trusted subset and both counts are smoothed with a prior, so buckets
    with little data have a log-ratio near 0. If there are no trusted documents, all log-ratios are 0.
    """
    trusted_df = trusted_ids.selectExpr(
        "bigint(doc_id) AS doc_id", "true AS is_trusted"
    ).distinct()
    labeled_df = _with_weights(select_id_and_text(docs)).join(
        broadcast_if_small(trusted_df), "doc_id", "left"
    )
    words_df = with_column_exprs(
        _posexplode_once(
            _with_words(labeled_df), "words", "word", "weight", "is_trusted", "pairs"
        ),
        pair="pairs[i]",
    )
    ngram_args = comma_join(f"bigint({ngram})" for ngram in NGRAMS)
    ngrams_df = words_df.selectExpr(
        "weight", "is_trusted", f"stack({len(NGRAMS)}, {ngram_args}) AS ngram"
    )
    bucket_expr = f"int(ngram & {2**bucket_bits - 1}) AS bucket"
    agg_exprs = ("sum(weight) AS n_raw", "sum(if(is_trusted, weight, 0)) AS n_trusted")
    bucket_counts = summarize(ngrams_df, [bucket_expr], *agg_exprs).collect()
    trusted_fraction = sum(row.n_trusted for row in bucket_counts) / max(
        sum(row.n_raw for row in bucket_counts), 1
    )
    log_ratios = [0] * 2**bucket_bits
    for row in bucket_counts:
        ratio = (row.n_trusted + PRIOR_COUNT) / (
            row.n_raw * trusted_fraction + PRIOR_COUNT
        )
        log_ratios[row.bucket] = round(RATIO_SCALE * math.log(ratio))
    return log_ratios


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, the number of words covered by a sliding window that occurs more than once in the text.

    If a text has duplicate windows, the start positions are sorted by window hash so that duplicates are adjacent.
    """
    window_hash_expr = f"xxhash64({comma_join(f'pairs[i + {offset}]' for offset in range(1, WINDOW_WORDS, 2))})"
    starts_expr = f"if(size(words) < {WINDOW_WORDS}, array(), sequence(0, size(words) - {WINDOW_WORDS}))"
    sorted_keys_expr = (
        f"sort_array(transform(windows, (hash, i) -> hash & ~{POSITION_MASK}L | i))"
    )
    sorted_starts_expr = (
        f"transform({sorted_keys_expr}, key -> int(key & {POSITION_MASK}))"
    )
    order_expr = f"if(size(array_distinct(windows)) = size(windows), array(), {sorted_starts_expr})"
    is_duplicate_expr = (
        "windows[start] IN (windows[get(order, i - 1)], windows[get(order, i + 1)])"
    )
    added_coverage_expr = f"transform(twins, (start, i) -> least({WINDOW_WORDS}, start - get(twins, i - 1)))"
    df = with_column_exprs(
        with_column_exprs(
            df, windows=f"transform({starts_expr}, i -> {window_hash_expr})"
        ),
        order=order_expr,
    )
    df = with_column_exprs(
        df, twins=f"sort_array(filter(order, (start, i) -> {is_duplicate_expr}))"
    )
    return with_column_exprs(
        df,
        n_repeat_words=f"aggregate({added_coverage_expr}, 0L, (total, n) -> total + n)",
    )


def _with_verdicts(
    df: DataFrame, log_ratios: Sequence[int], thresholds: Thresholds
) -> DataFrame:
    df = with_column_exprs(
        _with_repeats(_with_words(df)),
        lines=rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD}')",
    )
    df = with_column_exprs(
        df, ratios=f"from_json('{json.dumps(list(log_ratios))}', 'array<bigint>')"
    )
    word_score_expr = " + ".join(
        f"ratios[int({ngram} & {len(log_ratios) - 1})]" for ngram in NGRAMS
    )
    total_score_expr = f"aggregate(zip_with(words, pairs, (word, pair) -> {word_score_expr}), 0L, (total, n) -> total + n)"
    stats_df = with_column_exprs(
        df,
        n_words="bigint(size(words))",
        word_chars="bigint(length(concat_ws('', words)))",
        n_symbols=f"bigint(regexp_count(text, r'[{SYMBOLS}]'))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        log_ratio=f"{total_score_expr} / ({len(NGRAMS) * RATIO_SCALE}D * greatest(size(words), 1))",
    )
    base_failed_expr = f"n_words < {thresholds.min_words} OR 100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words"
    keep_expr = f"NOT base_failed AND log_ratio >= {thresholds.min_log_ratio}"
    return with_column_exprs(
        with_column_exprs(stats_df, base_failed=base_failed_expr), kept=keep_expr
    )


def assess_quality(
    docs: DataFrame, log_ratios: Sequence[int], thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute quality statistics and a pass/fail flag for each document, using the `log_ratios` from `fit`.

    Returns doc_id, n_words, word_chars (code points in words), n_symbols, n_dup_lines (non-blank lines that duplicate
    an earlier line), n_repeat_words (words in an eight-word window that occurs more than once), base_failed (too short
    or too repetitive), kept and log_ratio. A null or empty text has all-zero statistics and is rejected. Thresholds
    are inclusive. Long texts are not truncated, rows are not deduplicated and rows with a null doc_id are preserved.
    Other columns are ignored, and empty input produces empty output.
    """
    scored_df = _with_verdicts(select_id_and_text(docs), log_ratios, thresholds)
    return scored_df.select("doc_id", *STATISTICS, "base_failed", "kept", "log_ratio")


def filter_by_quality(
    docs: DataFrame, log_ratios: Sequence[int], thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows of `docs` that pass `assess_quality`, preserving all columns."""
    nested_df = docs.selectExpr("struct(*) AS document", f"{TEXT} AS text")
    return filter_without_pushdown(
        _with_verdicts(nested_df, log_ratios, thresholds).select("document", "kept"),
        "kept",
    ).select("document.*")
