"""Queries that run the corpus operators with production settings, given a Spark session and a data directory.

The directory contains the Parquet tables `documents` (doc_id, text), `labels` (doc_id, quality, toxic) and `pages`
(page_id, url, html). Vocabulary files are loaded from TOKENIZER_DIR.
"""

from pyspark.sql import DataFrame, SparkSession

from aeroclime.llm import (
    bpe,
    jaccard_join,
    packing,
    quality,
    suffix_tree,
    token_files,
    toxicity,
    url_filter,
    warc,
)
from aeroclime.llm.relations import stored
from aeroclime.llm.tokens import ID_DTYPE, tokenize, tokenizer_file
from aeroclime.llm.url_filter import ALLOW, BLOCK, Rule
from aeroclime.session import new_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID, SEQUENCE_END_ID = 0, 2
SEQUENCE_TOKENS = 1024

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Predicates for each model's holdout set, which is excluded from training and used for evaluation.
TOXICITY_HELD_OUT = "crc32(binary(string(doc_id))) % 4 <=> 2"
LANGUAGE_MODEL_HELD_OUT = "crc32(binary(string(doc_id))) % 5 <=> 1"

# DuckDB reference queries for the parts of two results that can be expressed in SQL. Not designed to scale.
URL_RULE_MATCHES_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
rests AS (SELECT page_id, if(contains(url, '://'), substr(url, strpos(url, '://') + 3), '') AS rest FROM pages),
parts AS (
    SELECT page_id, regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(rest, '^[^/?#]*'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM rests)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parts LEFT JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

UNIGRAM_SCORES_SQL = r"""
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
tokens AS (
    SELECT doc_id, doc_id IN (SELECT doc_id FROM held_out_ids) AS held_out,
           unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || [' end']) AS token
    FROM lowered),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (SELECT sum(c) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on `docs` using the `labels` table, excluding the holdout set."""
    return toxicity.train(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(
            f"NOT ({TOXICITY_HELD_OUT})"
        ),
    )


def fit_quality_ratios(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> list[int]:
    """Fit n-gram log-ratios on `docs`, using the documents labeled `quality = 1` as the trusted set."""
    return quality.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter("quality = 1")
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize `docs`, append an end token to each, and return the chunks' positions in the packed sequences."""
    return packing.pack(
        tokenize(docs, tokenizer_file(BYTE_TOKENIZER), SEQUENCE_END_ID), SEQUENCE_TOKENS
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    decoded_df = bpe.decode(
        bpe.encode(read_corpus_table(spark, data_dir, "documents"), tokenizer_path),
        tokenizer_path,
    )
    return decoded_df.selectExpr(
        "doc_id",
        f"length(ids) DIV {ID_DTYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back with the fault-tolerant reader and return the record metadata."""
    scratch_dir = new_scratch_folder(spark, "warc")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), scratch_dir)
    records_df = warc.read_archives(spark, scratch_dir, with_payloads=False).records
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similarity links."""
    return jaccard_join.similarity_classes(
        read_corpus_table(spark, data_dir, "documents")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a tree model trained on keyword-labeled hosts."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    return url_filter.classify_urls(
        pages_df, url_filter.train(url_filter.label_by_terms(pages_df)), URL_RULES
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip token IDs through Huffman-coded files and return each document's offset, token count and checksum."""
    tokens_df = tokenize(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file(BYTE_TOKENIZER),
        FILE_END_ID,
    )
    scratch_dir = new_scratch_folder(spark, "token-files")
    token_files.write_token_files(stored(tokens_df, "tokens"), scratch_dir)
    reloaded_df = token_files.read_token_files(spark, scratch_dir)
    return reloaded_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = toxicity.score(docs, train_toxicity_model(spark, docs, data_dir))
    return scored_df.selectExpr(
        "doc_id", f"{TOXICITY_HELD_OUT} AS held_out", "score", "predicted"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, minimizing the sequence count on a best-effort basis."""
    return build_training_sequences(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree language model and with its unigram baseline (the root node)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = suffix_tree.train(docs.filter(f"NOT ({LANGUAGE_MODEL_HELD_OUT})"))
    return suffix_tree.score(docs, model).selectExpr(
        "doc_id",
        f"{LANGUAGE_MODEL_HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality statistics and a pass/fail flag for every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.assess_quality(docs, fit_quality_ratios(spark, docs, data_dir))
