"""Build training sequences from raw documents: drop toxic, low-quality and duplicate documents, then pack the rest.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the data folder with the `documents` and `labels`
tables. The three filter stages preserve all input columns. Null text is treated as empty, long texts are not
truncated, and every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from aeroclime.llm import jaccard_join, quality, queries, toxicity
from aeroclime.llm.relations import stored
from aeroclime.session import build_session
from aeroclime.sources.outputs import publish_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents classified as toxic. Empty texts are kept, and duplicate rows are kept or dropped together."""
    return toxicity.drop_toxic_documents(
        docs, queries.train_toxicity_model(spark, docs, sf_dir)
    )


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that are empty, short, repetitive or dissimilar to the trusted documents.

    Duplicate rows are kept or dropped together.
    """
    return quality.filter_by_quality(
        docs, queries.fit_quality_ratios(spark, docs, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest doc_id, per cluster of exact and near duplicates. Null doc_id rows are kept."""
    return jaccard_join.keep_one_per_class(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every chunk of every row into a training sequence. An empty text yields only its end token."""
    return queries.build_training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared folder."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table of packed pieces"
    )
    given = parser.parse_args()
    publish_table(run(build_session(), given.data), given.output)
