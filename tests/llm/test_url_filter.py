import random

import duckdb
import numpy as np
import pytest

from aeroclime.llm import queries, url_filter
from aeroclime.llm.boosting import BoostingConfig, fit_trees, tree_sql
from tests.llm.corpora import assert_no_python_udfs, collect_by_id

EDGE_CASE_URLS = [
    (None, "", "", None),
    ("", "", "", None),
    ("example.com/en/", "", "", None),
    ("http://example.com", "example.com", "", None),
    ("http://example.com?x=/en/", "example.com", "", None),
    (
        "HTTP://WWW.Example.COM/en/Ä?q#f",
        "www.example.com",
        "/en/Ä",
        "www.example.com/en/",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("http://awww.example.com/en/#x?y", "awww.example.com", "/en/", "example.com/en/"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/"),
    ("x://net/fr/a://b", "net", "/fr/a://b", "net/fr/"),
    ("://İ.planet/es/\n'\\", "İ.planet", "/es/\n'\\", None),
    ("http://a.org/" + "x/" * 20_000, "a.org", "/" + "x/" * 20_000, None),
]


def generate_url(rng: random.Random, blocked: bool) -> str:
    """Generate a blocked URL (random host, deep tracking link or download) or an allowed URL that may look similar."""
    word = rng.choice(["garden", "news", "recipes", "library", "weather", "travel"])
    if not blocked:
        tld = rng.choice(["test", "example"])
        suffix = rng.choice(["", ".html", "?p=2"])
        return f"https://www.{word}.{tld}/{word}/{rng.randrange(999)}{suffix}"
    return rng.choice(
        [
            f"https://{rng.getrandbits(48):x}.test/{word}/",
            f"https://www.{word}.example/a/b/c/d?"
            + "&".join(f"k{n}=1" for n in range(rng.randint(3, 6))),
            f"https://www.{word}.test/{word}/{rng.randrange(999)}.exec",
        ]
    )


def test_trees_compiled_to_sql_capture_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(float)
    trees = fit_trees(features[:2000], labels[:2000], "abc", BoostingConfig())
    held_out = dict(zip("abc", features[2000:].T.copy()))
    log_odds_sql = " + ".join(map(tree_sql, trees)).replace("D", "")
    conn = duckdb.connect()
    conn.register("held_out", held_out)
    assert (
        np.mean(
            np.ravel(conn.sql(f"SELECT {log_odds_sql} > 0 FROM held_out").fetchall())
            == labels[2000:]
        )
        > 0.96
    )


def test_held_out_accuracy_with_capped_training_sample(spark):
    rng = random.Random(0)
    rows = [
        (page_id, generate_url(rng, page_id % 3 == 0), page_id % 3 == 0)
        for page_id in range(3000)
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, blocked boolean")
    model = url_filter.train(pages_df.filter("page_id < 2000"), max_examples=800)
    classified_df = url_filter.classify_urls(pages_df.filter("page_id >= 2000"), model)
    assert_no_python_udfs(classified_df)
    assert (
        np.mean(
            [
                (row.verdict == "block") == (row.page_id % 3 == 0)
                for row in classified_df.collect()
            ]
        )
        > 0.98
    )


def test_model_blocks_unseen_unwanted_hosts(spark, data_root):
    pages_df = queries.read_corpus_table(spark, str(data_root / "sf0.1"), "pages")
    is_held_out = "url RLIKE 'casino|pills' OR page_id % 4 = 0"
    model = url_filter.train(
        url_filter.label_by_terms(pages_df.filter(f"NOT ({is_held_out})"))
    )
    predictions = url_filter.classify_urls(
        pages_df.filter(is_held_out), model
    ).collect()
    expected_blocked = [
        any(term in row.host for term in url_filter.UNWANTED_TERMS)
        for row in predictions
    ]
    assert (
        sum(expected_blocked) > 20
        and [row.verdict == "block" for row in predictions] == expected_blocked
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    rows = [
        (page_id, url, "x", "x") for page_id, (url, *_) in enumerate(EDGE_CASE_URLS)
    ]
    pages_df = spark.createDataFrame(
        rows * 2, "page_id long, url string, host string, verdict string"
    )
    model = url_filter.train(url_filter.label_by_terms(pages_df, ["www", "planet"]))
    actual = sorted(
        url_filter.classify_urls(pages_df, model, queries.URL_RULES).collect()
    )
    assert actual[::2] == actual[1::2]
    assert [row[1:4] for row in actual[::2]] == [case[1:] for case in EDGE_CASE_URLS]
    assert [row.verdict for row in actual[::2] if row.rule] == [
        "allow",
        "allow",
        "block",
        "allow",
        "allow",
        "block",
    ]
    assert all(0 < row.block_probability < 1 for row in actual)


def test_blocks_nothing_without_training_labels(spark):
    pages_df = spark.createDataFrame(
        [(None, "http://a.test/", None)], "page_id long, url string, blocked boolean"
    )
    model = url_filter.train(pages_df)
    assert url_filter.classify_urls(pages_df, model).first().verdict == "allow"
    assert (
        url_filter.classify_urls(
            pages_df.limit(0), url_filter.train(pages_df.limit(0))
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        url_filter.classify_urls(
            pages_df, model, [url_filter.Rule("maybe", "test", "/")]
        )


def test_rules_match_reference_sql_on_sample_data(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
    actual = collect_by_id(queries.url_verdicts(spark, data_dir), "page_id")
    for page_id, host, path, rule, rule_verdict in conn.sql(
        queries.URL_RULE_MATCHES_SQL
    ).fetchall():
        model_verdict = "block" if actual[page_id].block_probability > 0.5 else "allow"
        assert actual[page_id][1:5] == (host, path, rule, rule_verdict or model_verdict)
