"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroclime.operators.frames import summarize
from aeroclime.operators.lookup import DEFAULT_SALTS, SALTS_SETTING
from aeroclime.session import new_scratch_folder

BROADCAST_IDS_SETTING = "spark.aeroclime.broadcast.ids"
DEFAULT_BROADCAST_IDS = 2_000_000

TEXT = "coalesce(CAST(text AS STRING), '')"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a string, replacing null text with an empty string."""
    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", f"{TEXT} AS text")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet in the shared scratch directory. Unlike a checkpoint, this allows column pruning."""
    scratch_dir = new_scratch_folder(df.sparkSession, label)
    df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        scratch_dir, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a join hint to a narrow lookup table (IDs, or a few numbers per ID) that will be joined to a text table.

    Triggers a count. Up to the configured row limit, the table is broadcast to avoid shuffling the texts. Above it,
    a shuffle hash join is used, which shuffles both sides but avoids sorting the texts.
    """
    max_broadcast_rows = int(
        lookup_df.sparkSession.conf.get(
            BROADCAST_IDS_SETTING, str(DEFAULT_BROADCAST_IDS)
        )
    )
    return (
        F.broadcast(lookup_df)
        if lookup_df.count() <= max_broadcast_rows
        else lookup_df.hint("shuffle_hash")
    )


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, aggregations: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add group aggregates by the non-null `key` to each row, using salting to avoid skew.

    `aggregations` maps each new column to a function (sum, min or max) and its argument. Rows are salted by `salt_by`,
    so the task that combines a key receives only one partial aggregate per salt. `df` is read twice, so it should be
    materialized first.
    """
    n_salts = int(df.sparkSession.conf.get(SALTS_SETTING, str(DEFAULT_SALTS)))
    salted_df = df.selectExpr("*", f"pmod(xxhash64({salt_by}), {n_salts}) AS _salt")
    partial_agg_df = summarize(
        salted_df,
        [key, "_salt"],
        *(f"{func}({arg}) AS {name}" for name, (func, arg) in aggregations.items()),
    )
    total_exprs = (
        f"{func}({name}) OVER (PARTITION BY {key}) AS {name}"
        for name, (func, _) in aggregations.items()
    )
    return salted_df.join(
        partial_agg_df.selectExpr(key, "_salt", *total_exprs), [key, "_salt"]
    ).drop("_salt")


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Deterministically sample up to `max_rows` rows by the hash of `key`, or return all rows if within the limit."""
    n_rows = df.count()
    if n_rows <= max_rows:
        return df
    normalized_hash = F.expr(f"shiftrightunsigned(xxhash64({key}), 11) / {2**53}")
    return (
        df.filter(normalized_hash < 1.2 * max_rows / n_rows)
        .orderBy(normalized_hash)
        .limit(max_rows)
    )
