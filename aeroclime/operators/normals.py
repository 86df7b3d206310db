"""Outlier-robust temperature normals, computed by iterative sigma clipping of histograms."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroclime.functions.numbers import scale_reading
from aeroclime.functions.times import minute_to_date
from aeroclime.measures import STATION_KEYS, TEMPERATURE
from aeroclime.operators.cleaning import aggregate_report_totals, deduplicate_reports
from aeroclime.operators.frames import with_column_exprs, summarize, get_partition_count
from aeroclime.operators.lookup import Lookup
from aeroclime.session import materialize

GROUP_KEYS = (*STATION_KEYS, "month")
NORMAL_KEYS = (*GROUP_KEYS, "n_values")

# Exact aggregates over bins of `n` readings per temperature. VARIANCE_NUMERATOR is the variance times sum(n)^2.
TEMPERATURE_SUM = "sum(CAST(n AS DECIMAL(18)) * temperature)"
VARIANCE_NUMERATOR = f"sum(n) * sum(CAST(n AS DECIMAL(18)) * temperature * temperature) - {TEMPERATURE_SUM} * {TEMPERATURE_SUM}"


def _clip_in_memory(bins: DataFrame, n_sigma: int) -> DataFrame:
    """Sigma-clip histograms that each fit in one row, returning the inlier bins with their group's `n_values`."""

    @F.pandas_udf("lowest int, highest int")
    def compute_inlier_range(
        bin_values: pd.Series, bin_counts: pd.Series
    ) -> pd.DataFrame:
        def sigma_clip(histogram: list[tuple[int, int]]) -> tuple[int, int]:
            while True:
                n, total, sum_squares = (
                    sum(count * value**power for value, count in histogram)
                    for power in range(3)
                )
                # Integer arithmetic keeps the comparison exact for readings right on the threshold.
                threshold = n_sigma**2 * (n * sum_squares - total**2)
                inliers = [
                    (value, count)
                    for value, count in histogram
                    if (n * value - total) ** 2 <= threshold
                ]
                if len(inliers) == len(histogram):
                    return min(inliers)[0], max(inliers)[0]
                histogram = inliers

        ranges = [
            sigma_clip(list(zip(values.tolist(), counts.tolist())))
            for values, counts in zip(bin_values, bin_counts)
        ]
        return pd.DataFrame(ranges, columns=["lowest", "highest"])

    histograms = summarize(
        bins,
        GROUP_KEYS,
        "sum(n) AS n_values",
        "collect_list(struct(temperature, n)) AS bins",
    )
    with_range = histograms.withColumn(
        "kept", compute_inlier_range("bins.temperature", "bins.n")
    )
    inliers_expr = "filter(bins, bin -> bin.temperature >= kept.lowest AND bin.temperature <= kept.highest)"
    return with_range.selectExpr(*NORMAL_KEYS, f"inline({inliers_expr})")


def _clip_by_joins(bins: DataFrame, n_sigma: int) -> DataFrame:
    """Sigma-clip histograms of any size and return the inlier bins, at the cost of one join per iteration."""
    while True:
        moments = summarize(
            bins,
            NORMAL_KEYS,
            "sum(n) AS n_left",
            f"{TEMPERATURE_SUM} AS total",
            f"{VARIANCE_NUMERATOR} AS spread",
        )
        scaled_deviation = "CAST(n_left AS DECIMAL(18)) * temperature - total"
        with_deviation = with_column_exprs(
            Lookup(moments).join(bins, NORMAL_KEYS), gap=scaled_deviation
        )
        flagged = materialize(
            with_column_exprs(
                with_deviation, is_outlier=f"gap * gap > {n_sigma**2} * spread"
            )
        )
        if flagged.where("is_outlier").isEmpty():
            return bins
        bins = flagged.where("NOT is_outlier").selectExpr(*bins.columns)


def compute_clipped_normals(
    raw: DataFrame, n_sigma: int = 3, max_bins: int = 10_000
) -> DataFrame:
    """Compute temperature statistics per station and calendar month, sigma clipping until no outliers remain.

    Reports are aggregated once into a histogram per group. A thermometer produces fewer than 2,000 distinct readings,
    so a single task can clip a typical histogram in memory; those with over `max_bins` bins use distributed joins.
    """
    n_tasks = get_partition_count(raw.sparkSession, raw.count())
    reports = deduplicate_reports(
        raw, [TEMPERATURE], required=[TEMPERATURE], n_tasks=n_tasks
    )
    with_month = with_column_exprs(
        reports, month=f"month({minute_to_date('utc_minute')})"
    )
    bins = materialize(
        aggregate_report_totals(
            with_month, [*GROUP_KEYS, "temperature"], n_tasks, {"n": "count(*)"}
        )
    )
    group_sizes = summarize(
        bins, GROUP_KEYS, "sum(n) AS n_values", "count(*) AS n_bins"
    )
    large_groups = Lookup(group_sizes.where(f"n_bins > {max_bins}").drop("n_bins"))
    small_group_bins = (
        bins
        if large_groups.is_empty
        else large_groups.join(bins, GROUP_KEYS, "left_anti")
    )
    inliers = _clip_in_memory(
        small_group_bins.repartition(n_tasks, *GROUP_KEYS), n_sigma
    )
    if not large_groups.is_empty:
        inliers = inliers.unionByName(
            _clip_by_joins(large_groups.join(bins, GROUP_KEYS), n_sigma)
        )
    statistics = {
        "mean": f"double({TEMPERATURE_SUM}) / sum(n)",
        "sd": f"sqrt({VARIANCE_NUMERATOR}) / sum(n)",
        "min": "min(temperature)",
        "max": "max(temperature)",
    }
    aggregates = (
        f"{scale_reading(expr, TEMPERATURE)} AS {name}_temperature"
        for name, expr in statistics.items()
    )
    return summarize(inliers, NORMAL_KEYS, "sum(n) AS n_kept", *aggregates)
