"""Helpers for starting streaming queries and backfilling them from historical data."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aeroclime.sources.fileio import qualify_path
from aeroclime.sources.tables import SCHEMAS

FILE_SOURCE_OPTIONS = {
    # By default Spark skips files a week older than the newest it has seen, but copies keep their modification times.
    "maxFileAge": "36500d",
    # Process a backlog in bounded micro-batches, each committed separately.
    "maxBytesPerTrigger": 64 << 30,
}


def read_inbox_stream(
    spark: SparkSession, inbox_dir: str, table_name: str
) -> DataFrame:
    """Stream the Parquet files that arrive in `inbox_dir`, using the schema of the given input table."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(qualify_path(inbox_dir))
    )


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    folder: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    The query triggers every `interval` or, without one, processes the available data and stops. The last batch may be
    replayed after a restart, so `process_batch` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    ).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{qualify_path(folder)}/checkpoints/{name}"
    ).start()


def await_termination(query: StreamingQuery) -> None:
    """Wait for the query to terminate and propagate any failure. The query is stopped on interrupt."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def split_by_arrival(
    history_df: DataFrame, arrival_col: str, n_chunks: int
) -> Iterator[DataFrame]:
    """Split `history_df` into `n_chunks` chunks of similar size, yielded in `arrival_col` order."""
    fractions = ", ".join(str(i / n_chunks) for i in range(n_chunks))
    quantiles_df = history_df.selectExpr(
        f"CAST(percentile_approx({arrival_col}, array({fractions}), 100) AS ARRAY<STRING>)"
    )
    predicates = [
        f"{arrival_col} < TIMESTAMP_NTZ '{cutoff}'"
        for cutoff in (quantiles_df.first()[0] or [])[1:]
    ]
    for before_start, before_end in zip(["false", *predicates], [*predicates, "true"]):
        yield history_df.filter(f"{before_end} AND NOT {before_start}")


def backfill(
    history_df: DataFrame,
    table_name: str,
    inbox_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    n_runs: int = 3,
) -> None:
    """Backfill a new stream by replaying historical rows in arrival order, one chunk per run."""
    for chunk_df in split_by_arrival(history_df, "received_at", n_runs):
        chunk_df.write.mode("append").parquet(qualify_path(inbox_dir))
        await_termination(
            start_query(
                read_inbox_stream(history_df.sparkSession, inbox_dir, table_name)
            )
        )
