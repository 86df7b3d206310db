"""Skew-resistant window operations on station time series that never sort a whole station in one task.

One station may account for a third of all reports, and one report may be resent millions of times. Each series is
therefore split into consecutive *slices* of bounded size, and every window over reports is partitioned by slice.
A second window resolves results that span slice boundaries, using at most two rows per slice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aeroclime.functions.text import comma_join
from aeroclime.functions.times import DAY, minute_to_period
from aeroclime.operators.frames import with_column_exprs, summarize, get_partition_count
from aeroclime.operators.lookup import Lookup
from aeroclime.session import materialize

SLICE_KEYS = ("slice_start", "slice_block")
SLICE_ROWS_SETTING = "spark.aeroclime.slice.rows"
DEFAULT_SLICE_ROWS = 100_000


def with_day_slices(df: DataFrame) -> DataFrame:
    """Add the `SLICE_KEYS` columns with one slice per day, which is enough for a series with one row per minute."""
    return with_column_exprs(
        df,
        slice_start=f"{minute_to_period('utc_minute', DAY)} * {DAY}",
        slice_block="0L",
    )


def _get_max_slice_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def profile_day_slices(sliced: DataFrame, keys: Sequence[str]) -> tuple[Lookup, int]:
    """Return the `with_day_slices` days that exceed the slice row limit, and the partition count for all rows."""
    counts = materialize(summarize(sliced, [*keys, "slice_start"], "count(*) AS n"))
    (n_rows,) = counts.selectExpr("coalesce(sum(n), 0)").first()
    return Lookup(
        counts.filter(f"n > {_get_max_slice_rows(sliced)}").drop("n")
    ), get_partition_count(sliced.sparkSession, n_rows)


def with_bounded_slices(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate timestamped `reports` and add `SLICE_KEYS` columns ordered by utc_minute, then report_id.

    A slice defaults to one day. After an initial row count, oversized days are split by minute, and oversized minutes
    into equal-width report_id ranges. Ranges still over the limit, e.g. due to clustered ids, are split until they fit.
    Each slice is contained in a single partition, so windows over slices need no further shuffle.
    """
    max_rows = _get_max_slice_rows(reports)
    day_keys = [*keys, "slice_start"]
    slice_keys = [*keys, *SLICE_KEYS]
    sliced = with_day_slices(reports)
    skewed_days, n_partitions = profile_day_slices(sliced, keys)
    if skewed_days.is_empty:
        return sliced.repartition(n_partitions, *day_keys).distinct()
    skewed_rows = materialize(
        with_column_exprs(
            skewed_days.join(sliced, day_keys, "left_semi").distinct(),
            slice_start="utc_minute",
        )
    )
    width_expr = "(max(decimal_id) - min(decimal_id)) DIV (ceil(sqrt(count(*))) + 2) + 1 AS width"
    id_bounds = ("min(decimal_id) AS first_id", "max(decimal_id) AS last_id")
    while True:
        with_decimal_id = with_column_exprs(
            skewed_rows, decimal_id="CAST(report_id AS DECIMAL(20))"
        )
        slice_stats = summarize(
            with_decimal_id, slice_keys, "count(*) AS n", *id_bounds, width_expr
        )
        if (
            oversized_ranges := Lookup(
                slice_stats.filter(f"n > {max_rows} AND first_id < last_id")
            )
        ).is_empty:
            return (
                skewed_days.join(sliced, day_keys, "left_anti")
                .unionByName(skewed_rows)
                .repartition(n_partitions, *slice_keys)
                .distinct()
            )
        block_expr = "coalesce(bigint(decimal_id - (decimal_id - first_id) % width), slice_block)"
        skewed_rows = materialize(
            with_column_exprs(
                oversized_ranges.join(with_decimal_id, slice_keys, "left"),
                slice_block=block_expr,
            ).select(sliced.columns)
        )


def _build_slice_window(keys: Sequence[str], ties: Sequence[str]) -> str:
    return f"PARTITION BY {comma_join([*keys, *SLICE_KEYS])} ORDER BY {comma_join(['utc_minute', *ties])}"


def _with_section(df: DataFrame, boundary_condition: str) -> DataFrame:
    """Add the `section` partition key: null for boundary rows, so they share a window, else a hash of the slice."""
    return with_column_exprs(
        df,
        section=f"if({boundary_condition}, NULL, xxhash64({comma_join(SLICE_KEYS)}))",
    )


def filter_by_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    ties: Sequence[str],
    value_col: str,
    condition: str,
) -> DataFrame:
    """Return the sliced rows that have both a previous and a next row and satisfy `condition`.

    The adjacent rows' utc_minute and `value_col` are exposed as the structs `previous` and `next`, both to the
    condition and in the result.
    """
    row_struct = f"struct(utc_minute, {value_col})"
    slice_window = f"OVER ({_build_slice_window(keys, ties)})"
    is_boundary = "previous IS NULL OR next IS NULL"
    with_slice_neighbours = with_column_exprs(
        df,
        previous=f"lag({row_struct}) {slice_window}",
        next=f"lead({row_struct}) {slice_window}",
    )
    cross_slice_window = f"OVER (PARTITION BY {comma_join(keys)}, section ORDER BY {comma_join(['utc_minute', *ties])})"
    with_all_neighbours = with_column_exprs(
        _with_section(
            with_slice_neighbours.filter(f"{is_boundary} OR ({condition})"), is_boundary
        ),
        previous=f"coalesce(previous, lag({row_struct}) {cross_slice_window})",
        next=f"coalesce(next, lead({row_struct}) {cross_slice_window})",
    )
    return with_all_neighbours.filter(f"NOT ({is_boundary}) AND ({condition})").drop(
        "section"
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str],
    ties: Sequence[str] = (),
    max_gap_minutes: int | None = None,
    lowest: Sequence[str] = (),
    wanted: str = "true",
) -> DataFrame:
    """Find each key's maximal runs of consecutive sliced rows with equal `state_cols` (gaps and islands).

    Rows are ordered by utc_minute, then by the tiebreakers in `ties`. A gap over `max_gap_minutes` starts a new run.
    Each run has its key and state columns, run_start and run_end in minutes, n_rows, the minimum of each `lowest`
    column, and the slice and segment (`piece`) in which it starts.
    Runs that fail the `wanted` predicate are dropped, most of them before the second shuffle.
    """

    def build_continuation_expr(window: str, start_col: str, end_col: str) -> str:
        conditions = [
            f"lag({end_col}) OVER ({window}) IS NOT NULL",
            *(f"{col} <=> lag({col}) OVER ({window})" for col in state_cols),
        ]
        if max_gap_minutes is not None:
            conditions.append(
                f"{start_col} - lag({end_col}) OVER ({window}) <= {max_gap_minutes}"
            )
        return " AND ".join(conditions)

    def build_run_id_expr(window: str) -> str:
        return f"count_if(NOT continues) OVER ({window} ROWS UNBOUNDED PRECEDING)"

    min_exprs = [f"min({name}) AS {name}" for name in lowest]
    slice_window = _build_slice_window(keys, ties)
    flagged_rows = with_column_exprs(
        df,
        continues=build_continuation_expr(slice_window, "utc_minute", "utc_minute"),
        is_last=f"lead(utc_minute) OVER ({slice_window}) IS NULL",
    )
    segments = summarize(
        with_column_exprs(flagged_rows, piece=build_run_id_expr(slice_window)),
        [*keys, *SLICE_KEYS, "piece", *state_cols],
        "min(utc_minute) AS run_start",
        "max(utc_minute) AS run_end",
        "count(*) AS n_rows",
        "piece = 1 OR bool_or(is_last) AS at_end",
        *min_exprs,
    )

    cross_slice_window = f"PARTITION BY {comma_join(keys)}, section ORDER BY {comma_join(SLICE_KEYS)}, piece"
    flagged_segments = with_column_exprs(
        _with_section(segments.filter(f"at_end OR ({wanted})"), "at_end"),
        continues=f"piece = 1 AND {build_continuation_expr(cross_slice_window, 'run_start', 'run_end')}",
    )
    runs = summarize(
        with_column_exprs(flagged_segments, run=build_run_id_expr(cross_slice_window)),
        [*keys, "section", "run", *state_cols],
        "min(run_start) AS run_start",
        "max(run_end) AS run_end",
        "sum(n_rows) AS n_rows",
        *min_exprs,
        *(
            f"max(if(continues, NULL, {name})) AS {name}"
            for name in (*SLICE_KEYS, "piece")
        ),
    )
    return runs.filter(wanted).drop("section", "run")


def number_and_link_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a 1-based `run_number` per key and `next_start`, the next run's start, to the output of `find_runs`."""
    runs = materialize(runs)
    slice_keys = [*keys, *SLICE_KEYS]
    cross_slice_window = (
        f"OVER (PARTITION BY {comma_join(keys)} ORDER BY {comma_join(SLICE_KEYS)})"
    )
    slice_offsets = summarize(
        runs, slice_keys, "count(*) AS n_runs", "min(run_start) AS first_start"
    ).selectExpr(
        *slice_keys,
        f"sum(n_runs) {cross_slice_window} - n_runs AS runs_before",
        f"lead(first_start) {cross_slice_window} AS later_start",
    )
    slice_window = f"OVER (PARTITION BY {comma_join(slice_keys)} ORDER BY piece)"
    return with_column_exprs(
        runs.join(slice_offsets, slice_keys),
        run_number=f"runs_before + row_number() {slice_window}",
        next_start=f"coalesce(lead(run_start) {slice_window}, later_start)",
    ).drop("runs_before", "later_start")
