"""Validate and load data for all stations in the network, not just those at the requested airports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aeroclime.operators import decoding
from aeroclime.operators.frames import summarize
from aeroclime.session import materialize
from aeroclime.sources import archives
from aeroclime.sources.folders import list_files, repartition_by_size
from aeroclime.sources.outputs import publish_table
from aeroclime.sources.stored import VersionedTable

BUCKET_BYTES = 16 << 30


def publish_damaged_archives(verification_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish the `damaged_archives` table and return the materialized verification results for all files."""
    verification_df = materialize(verification_df)
    publish_table(
        verification_df.filter("status = 'damaged'"), f"{output_dir}/damaged_archives"
    )
    return verification_df


def verify_archive_folder(
    spark: SparkSession, archive_dir: str, output_dir: str
) -> DataFrame:
    """Verify every file in the download folder, publish the list of damaged archives and return all results."""
    return publish_damaged_archives(
        archives.verify_archives(
            repartition_by_size(list_files(spark, archive_dir)), archive_dir
        ),
        output_dir,
    )


def read_archive_observations(
    verification_df: DataFrame, archive_dir: str
) -> DataFrame:
    """Read typed records from the valid archives, with usaf, wban and year parsed from the file name."""
    valid_df = verification_df.filter("status = 'sound'").selectExpr(
        "*", *archives.KEYS_FROM_NAME
    )
    return decoding.decode_typed_records(
        archives.read_lines(valid_df, archive_dir, archives.FILE_KEYS),
        archives.FILE_KEYS,
    )


def open_archive_table(
    verification_df: DataFrame, folder: str, keys: Sequence[str] = archives.FILE_KEYS
) -> VersionedTable:
    """Open a versioned table in which reloading an archive overwrites its previous rows.

    `keys` names the usaf, wban and year columns that identify an archive. The table is partitioned by year and
    bucketed by station. For a new table, the bucket count is derived from the size of the verified files.
    """
    usaf, wban, year = keys
    existing_table = VersionedTable(verification_df.sparkSession, folder)
    if existing_table.version():
        return existing_table
    year_sizes_df = summarize(
        verification_df.selectExpr("n_bytes", *archives.KEYS_FROM_NAME),
        ["year"],
        "sum(n_bytes) AS n_bytes",
    )
    (n_buckets,) = year_sizes_df.selectExpr(
        f"coalesce(max(n_bytes), 0) DIV {BUCKET_BYTES} + 1"
    ).first()
    return VersionedTable(
        verification_df.sparkSession,
        folder,
        f"pmod(xxhash64({usaf}, {wban}), {n_buckets})",
        keys,
        [year],
    )


def get_empty_archive_keys(
    verification_df: DataFrame, keys: Sequence[str] = archives.FILE_KEYS
) -> DataFrame:
    """Return the keys of intact but empty archives, whose previously loaded rows must be deleted."""
    return (
        verification_df.filter("status = 'empty'")
        .selectExpr(*archives.KEYS_FROM_NAME)
        .toDF(*keys)
    )


def reload_archives(
    df: DataFrame,
    verification_df: DataFrame,
    folder: str,
    keys: Sequence[str] = archives.FILE_KEYS,
) -> VersionedTable:
    """Overwrite the previously loaded rows of the verified archives with `df`."""
    table = open_archive_table(verification_df, folder, keys)
    table.add(df, cleared=get_empty_archive_keys(verification_df, keys))
    return table


def load_archive_folder(
    spark: SparkSession, archive_dir: str, output_dir: str
) -> DataFrame:
    """Load every valid archive into the versioned `observations` table and return its contents.

    Reloading an archive overwrites its rows, unless it is damaged, in which case the existing rows are preserved. Only
    rows from the current load are written.
    """
    verification_df = verify_archive_folder(spark, archive_dir, output_dir)
    return reload_archives(
        read_archive_observations(verification_df, archive_dir),
        verification_df,
        f"{output_dir}/observations",
    ).read()


def validate_record_feed(
    feed_df: DataFrame, catalog_df: DataFrame, output_dir: str
) -> DataFrame:
    """Deduplicate and validate the feed, publish `valid_lines` and `quarantined_lines`, and return per-line status."""
    lines_df = decoding.with_validation_status(
        decoding.deduplicate_with_counts(feed_df),
        decoding.build_catalog_lookup(catalog_df),
    )
    lines_df = materialize(
        lines_df.selectExpr(
            "line_id", "status", "n_copies", "received_at", "record_text"
        )
    )
    valid_df = publish_table(
        lines_df.filter("status = 'valid'"), f"{output_dir}/valid_lines"
    )
    quarantined_df = publish_table(
        lines_df.filter("status <> 'valid'"), f"{output_dir}/quarantined_lines"
    )
    return valid_df.unionByName(quarantined_df).selectExpr(
        "line_id", "status", "n_copies"
    )
