"""Allow or block URLs by rule, falling back to boosted trees on lexical features when no rule matches.

Parsing, features, rules and trees are all SQL expressions, so classification is a single projection with no shuffle.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from aeroclime.functions.text import comma_join, literal
from aeroclime.llm.boosting import BoostingConfig, Split, fit_trees, tree_sql
from aeroclime.llm.relations import bounded_sample
from aeroclime.operators.frames import with_column_exprs

ALLOW, BLOCK = "allow", "block"
HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Hostname keywords that indicate gambling, adult, pill-selling, advertising and spam sites.
UNWANTED_TERMS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "tracker",
    "xxx",
)


class Rule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def _char_count(column: str, char_class: str) -> str:
    return f"regexp_count({column}, r'[{char_class}]')"


def _char_ratio(column: str, char_class: str) -> str:
    return f"{_char_count(column, char_class)} / greatest(length({column}), 1)"


def _entropy(column: str) -> str:
    """Build a SQL expression for the Shannon entropy of `column`, in bits per character."""
    frequencies = f"""transform(array_remove(array_distinct(split({column}, '')), ''),
                           c -> 1 - length(replace({column}, c, '')) / length({column}))"""
    return f"aggregate({frequencies}, 0D, (bits, share) -> bits - coalesce(share * log2(share), 0))"


FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "query_length": "length(query)",
    "host_depth": _char_count("host", "."),
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": _char_count("host", "-"),
    "first_label_length": "length(substring_index(host, '.', 1))",
    "digit_ratio": _char_ratio("url", "0-9"),
    "host_digit_ratio": _char_ratio("host", "0-9"),
    "url_entropy": _entropy("url"),
    "host_entropy": _entropy("host"),
    "n_parameters": "regexp_count(query, '[^&;]+')",
    "n_escapes": _char_count("url", "%"),
    "host_suffix_length": "length(host_suffix)",
    "file_suffix_length": "length(file_suffix)",
}

# Target-encoded URL components: each value is replaced by the block rate of the labelled URLs that share it.
AFFIXES = {
    "host_suffix": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "file_suffix": r"lower(regexp_extract(path, r'\.(\w{1,8})\z'))",
    "first_folder": "regexp_extract(path, '^/([^/]*)/')",
}
FEATURE_NAMES = (*FEATURES, *(f"{affix}_rate" for affix in AFFIXES))
# Minimum fraction of the sample an affix value needs to get its own rate, which caps each affix at 1,000 values.
MIN_AFFIX_SHARE = 0.001
AFFIX_PRIOR_ROWS = 5


class UrlModel(NamedTuple):
    """The overall block rate, the per-affix block rates and the boosted trees."""

    base_rate: float
    affix_rates: dict[str, dict[str, float]]
    trees: list[Split | float]


def _extract_features(urls: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols` along with each URL's components, affixes and lexical features."""
    extract_group = f"regexp_extract(url, r'{HOST_PATH_QUERY}', {{}})".format
    host = f"translate({extract_group(1)}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    df = urls.selectExpr(*passthrough_cols, "coalesce(string(url), '') AS url")
    parsed = with_column_exprs(
        with_column_exprs(df, host=host, path=extract_group(2), query=extract_group(3)),
        **AFFIXES,
    )
    return with_column_exprs(
        parsed, **{name: f"double({expr})" for name, expr in FEATURES.items()}
    )


def _affix_rates(
    affixes: Sequence[str], labels: np.ndarray, base_rate: float
) -> dict[str, float]:
    values, value_idx, counts = np.unique(
        np.array(affixes, object), return_inverse=True, return_counts=True
    )
    rates = (
        np.bincount(value_idx, labels, len(values)) + AFFIX_PRIOR_ROWS * base_rate
    ) / (counts + AFFIX_PRIOR_ROWS)
    is_frequent = counts >= max(AFFIX_PRIOR_ROWS, MIN_AFFIX_SHARE * len(labels))
    return dict(zip(values[is_frequent], rates[is_frequent].tolist()))


def train(
    labelled: DataFrame,
    max_examples: int = 30_000,
    config: BoostingConfig = BoostingConfig(),
) -> UrlModel:
    """Train a URL classifier on at most `max_examples` rows of `url` and a boolean `blocked` label.

    Unlabelled rows are ignored and duplicates are removed. With no training rows, the model blocks nothing.
    """
    examples = (
        labelled.selectExpr("url", "boolean(blocked) AS blocked")
        .filter("blocked IS NOT NULL")
        .distinct()
    )
    sample = _extract_features(bounded_sample(examples, "url", max_examples), "blocked")
    rows = sorted(map(tuple, sample.select("blocked", *FEATURES, *AFFIXES).collect()))
    columns = {
        name: [row[i] for row in rows]
        for i, name in enumerate(["blocked", *FEATURES, *AFFIXES])
    }
    labels = np.array(columns["blocked"], float)
    base_rate = float(labels.sum() + 1) / (len(labels) + 2)
    rates = {
        affix: _affix_rates(columns[affix], labels, base_rate) for affix in AFFIXES
    }
    features = [columns[name] for name in FEATURES]
    features += [
        [rates[affix].get(value, base_rate) for value in columns[affix]]
        for affix in AFFIXES
    ]
    return UrlModel(
        base_rate, rates, fit_trees(np.array(features).T, labels, FEATURE_NAMES, config)
    )


def _rate(affix: str, model: UrlModel) -> str:
    entries = ", ".join(
        f"{literal(value)}, {rate!r}D"
        for value, rate in model.affix_rates[affix].items()
    )
    rate_lookup = f"try_element_at(map({entries}), {affix})" if entries else "NULL"
    return f"coalesce({rate_lookup}, {model.base_rate!r}D)"


def _with_rule(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the longest matching `rule` and its `rule_verdict`. Block rules take precedence on ties."""
    if unknown_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"Unknown verdicts: {sorted(unknown_verdicts)}")
    rule_cases = "WHEN false THEN string(NULL)"
    verdict_cases = "WHEN false THEN string(NULL)"
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        host = literal(f".{rule.host.lower()}")
        condition = f"endswith(concat('.', host), {host}) AND startswith(path, {literal(rule.path)})"
        rule_cases += f" WHEN {condition} THEN {literal(rule.host + rule.path)}"
        verdict_cases += f" WHEN {condition} THEN '{rule.verdict}'"
    return with_column_exprs(
        df, rule=f"CASE {rule_cases} END", rule_verdict=f"CASE {verdict_cases} END"
    )


def label_by_terms(
    pages: DataFrame, terms: Sequence[str] = UNWANTED_TERMS
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: each `url` is `blocked` if a word in its host is in `terms`.

    No feature encodes these terms directly, so the trees must learn lexical patterns that generalize to similar URLs.
    """
    terms_array = f"array({comma_join(map(literal, terms))})"
    return _extract_features(pages).selectExpr(
        "url", f"arrays_overlap(split(host, '[^a-z]+'), {terms_array}) AS blocked"
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each (page_id, url) row, returning page_id, host, path, rule, verdict and the model's block_probability.

    The host follows the first `://` and has its ASCII letters lowercased; the path runs from there to `?` or `#`. Both
    are empty if the URL is null or has no `://`. If no rule matches, `rule` is null and the URL is blocked when its
    probability exceeds `threshold`. Long URLs are not truncated, and duplicate rows and null page_ids are preserved.
    Other columns are ignored, and empty input produces empty output.
    """
    features = with_column_exprs(
        _extract_features(pages, "page_id"),
        **{f"{affix}_rate": _rate(affix, model) for affix in AFFIXES},
    )
    # Sum the trees as an array so codegen does not inline them into a single method too large to compile.
    log_odds = f"aggregate(array({comma_join(map(tree_sql, model.trees))}), 0D, (total, value) -> total + value)"
    scored = _with_rule(
        with_column_exprs(features, block_probability=f"1 / (1 + exp(-{log_odds}))"),
        rules,
    )
    verdict = f"coalesce(rule_verdict, if(block_probability > {threshold}, '{BLOCK}', '{ALLOW}')) AS verdict"
    return scored.selectExpr(
        "page_id", "host", "path", "rule", verdict, "block_probability"
    )
