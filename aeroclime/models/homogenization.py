"""Detect and correct artificial changepoints in temperature series by comparing stations with their neighbours.

Neighbouring stations have similar weather, so their difference series is stationary unless one station moved or
changed its sensor. Testing pairs and attributing a changepoint to their common station follows Menne and Williams,
"Homogenization of Temperature Series via Pairwise Comparisons" (Journal of Climate, 2009).

After the first aggregation there is one row per station and day, so window sizes are bounded by the date range.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from aeroclime.functions.sphere import is_position
from aeroclime.functions.text import comma_join
from aeroclime.measures import STATION_KEYS, TEMPERATURE
from aeroclime.operators.frames import with_column_exprs, get_last_per_key, summarize
from aeroclime.operators.proximity import nearest_stations
from aeroclime.operators.rollups import aggregate_station_hours
from aeroclime.session import materialize

STATION_PAIR_KEYS = (*STATION_KEYS, "usaf", "wban")
DAY_QUARTERS = range(4)


@dataclass(frozen=True)
class ChangepointConfig:
    """Neighbour selection settings and changepoint detection thresholds."""

    neighbours: int = 5
    reach_km: float = 300.0
    min_days: int = 10
    min_score: float = 6.0
    min_step: float = 0.5
    min_witnesses: int = 2


def compute_daily_temperatures(raw_df: DataFrame) -> DataFrame:
    """Compute the mean temperature per station and UTC date by averaging the day's non-null six-hour means.

    `is_complete` is true when all four are present. Only complete days are used for changepoint detection, so that a
    night-time outage is not mistaken for warming.
    """
    quarter_mean_exprs = comma_join(
        f"avg(temperature) FILTER (WHERE hour(utc_hour) div 6 = {quarter})"
        for quarter in DAY_QUARTERS
    )
    hourly_df = aggregate_station_hours(raw_df, [TEMPERATURE]).filter(
        "temperature IS NOT NULL"
    )
    daily_df = summarize(
        hourly_df,
        [*STATION_KEYS, "CAST(utc_hour AS DATE) AS date"],
        f"array_compact(array({quarter_mean_exprs})) AS means",
    )
    mean_expr = "aggregate(means, 0D, (total, mean) -> total + mean) / size(means)"
    return with_column_exprs(
        daily_df,
        temperature=mean_expr,
        is_complete=f"size(means) = {len(DAY_QUARTERS)}",
    ).drop("means")


def _compute_pairwise_differences(
    daily_df: DataFrame, catalog_df: DataFrame, config: ChangepointConfig
) -> DataFrame:
    """Compute each station's daily temperature minus that of each neighbour, identified by `usaf` and `wban`."""
    day_counts_df = summarize(
        daily_df, ["usaf_station AS usaf", "wban_station AS wban"], "count(*) AS n_days"
    )
    geolocated_df = catalog_df.filter(is_position("lat", "lon")).selectExpr(
        "station_order", "usaf", "wban", "lat", "lon"
    )
    eligible_df = geolocated_df.join(
        day_counts_df.filter(f"n_days >= {2 * config.min_days}"),
        ["usaf", "wban"],
        "left_semi",
    )
    stations_df = materialize(
        get_last_per_key(eligible_df, ["usaf", "wban"], ["station_order"])
    )
    locations_df = stations_df.selectExpr(
        "usaf AS usaf_station",
        "wban AS wban_station",
        "lat AS latitude",
        "lon AS longitude",
    )
    nearest_df = nearest_stations(
        locations_df, stations_df, config.neighbours + 1, config.reach_km
    )
    pairs_df = nearest_df.filter(
        "usaf <> usaf_station OR wban <> wban_station"
    ).selectExpr(*STATION_PAIR_KEYS)
    neighbour_daily_df = daily_df.toDF("usaf", "wban", "date", "theirs")
    joined_df = daily_df.join(pairs_df, list(STATION_KEYS)).join(
        neighbour_daily_df, ["usaf", "wban", "date"]
    )
    return joined_df.selectExpr(
        *STATION_PAIR_KEYS, "date", "temperature - theirs AS difference"
    )


def _split_segments_once(
    differences_df: DataFrame, config: ChangepointConfig
) -> DataFrame:
    """Split each pair's segments at the candidate with the highest two-sample t statistic, if it reaches `min_score`."""
    segment_window = (
        f"PARTITION BY {comma_join(STATION_PAIR_KEYS)}, segment ORDER BY date"
    )
    over_segment = f"OVER ({segment_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    over_preceding = (
        f"OVER ({segment_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    stats_df = with_column_exprs(
        differences_df,
        n=f"count(*) {over_segment}",
        mean=f"avg(difference) {over_segment}",
        variance=f"var_pop(difference) {over_segment}",
        k=f"count(*) {over_preceding}",
        mean_before=f"avg(difference) {over_preceding}",
    )
    candidates_df = with_column_exprs(
        stats_df, step="(mean - mean_before) * n / (n - k)"
    )
    explained_sum_squares = "step * step * k * (n - k) / n"
    t_statistic = f"sqrt({explained_sum_squares} * (n - 2) / greatest(n * variance - {explained_sum_squares}, 1e-9D))"
    is_eligible = (
        f"least(k, n - k) >= {config.min_days} AND abs(step) >= {config.min_step}"
    )
    scored_df = with_column_exprs(
        candidates_df, score=f"CASE WHEN {is_eligible} THEN {t_statistic} END"
    )
    split_df = with_column_exprs(
        scored_df,
        cut=f"CASE WHEN max(score) {over_segment} >= {config.min_score} THEN max_by(date, score) {over_segment} END",
    )
    segment_expr = "if(date >= cut, cut, segment) AS segment"
    return split_df.selectExpr(
        *STATION_PAIR_KEYS, "date", "difference", segment_expr, "date = cut AS is_cut"
    )


def _run_binary_segmentation(
    differences_df: DataFrame, config: ChangepointConfig
) -> DataFrame:
    """Split until no changepoints remain. Return each segment's date range and step from the previous one, if any."""
    series_df = with_column_exprs(differences_df, segment="CAST(NULL AS DATE)")
    while True:
        series_df = materialize(_split_segments_once(series_df, config))
        if series_df.filter("is_cut").isEmpty():
            break
    segments_df = summarize(
        series_df,
        [*STATION_PAIR_KEYS, "segment"],
        "min(date) AS first_date",
        "max(date) AS last_date",
        "avg(difference) AS level",
    )
    over_pair = (
        f"OVER (PARTITION BY {comma_join(STATION_PAIR_KEYS)} ORDER BY first_date)"
    )
    return with_column_exprs(
        segments_df,
        earliest=f"date_add(lag(last_date) {over_pair}, 1)",
        step=f"level - lag(level) {over_pair}",
    )


def detect_changepoints(
    daily_df: DataFrame,
    catalog_df: DataFrame,
    config: ChangepointConfig = ChangepointConfig(),
) -> DataFrame:
    """Return each station's changepoints (`step_date`, `step`, `n_witnesses`) in `compute_daily_temperatures` output.

    A pairwise changepoint falls between two days on which both stations have data. It is attributed to a station when
    at least `min_witnesses` neighbours, and a majority of those whose data spans that date, show a step of the same
    sign at about the same time.
    """
    segments_df = _run_binary_segmentation(
        _compute_pairwise_differences(
            daily_df.filter("is_complete").drop("is_complete"), catalog_df, config
        ),
        config,
    )
    event_window = f"PARTITION BY {comma_join(STATION_KEYS)}, is_rise ORDER BY earliest, first_date, usaf, wban"
    previous_max_date = f"max(first_date) OVER ({event_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    pair_changepoints_df = with_column_exprs(
        with_column_exprs(segments_df.filter("step IS NOT NULL"), is_rise="step > 0"),
        is_new=f"coalesce(datediff(earliest, {previous_max_date}) > {config.min_days // 2}, true)",
    )
    events_df = summarize(
        with_column_exprs(
            pair_changepoints_df, event=f"count_if(is_new) OVER ({event_window})"
        ),
        [*STATION_KEYS, "is_rise", "event"],
        # The pair with the fewest missing days around the changepoint gives the most precise date.
        "min_by(first_date, struct(datediff(first_date, earliest), first_date)) AS step_date",
        "median(step) AS step",
        "size(collect_set(struct(usaf, wban))) AS n_witnesses",
    ).filter(f"n_witnesses >= {config.min_witnesses}")

    date_ranges_df = summarize(
        segments_df,
        STATION_PAIR_KEYS,
        "min(first_date) AS since",
        "max(last_date) AS until",
    )
    candidates_df = summarize(
        events_df.join(date_ranges_df, list(STATION_KEYS)),
        [*STATION_KEYS, "step_date", "step", "n_witnesses"],
        "count_if(since < step_date AND step_date <= until) AS n_present",
    )
    return candidates_df.filter("2 * n_witnesses > n_present").drop("n_present")


def adjust_series(daily_df: DataFrame, changepoints_df: DataFrame) -> DataFrame:
    """Add each changepoint's step to all earlier days, aligning the series with the station's latest segment.

    All rows are preserved. `segment` counts the changepoints up to that day. Stations without any are not adjusted.
    """
    station_changepoints_df = summarize(
        changepoints_df,
        STATION_KEYS,
        "sort_array(collect_list(struct(step_date, step))) AS steps",
    )
    adjustments_df = with_column_exprs(
        daily_df.join(station_changepoints_df, list(STATION_KEYS), "left"),
        segment="coalesce(array_size(filter(steps, s -> s.step_date <= date)), 0)",
        adjustment="coalesce(aggregate(steps, 0D, (sum, s) -> sum + if(s.step_date > date, s.step, 0D)), 0D)",
    )
    return with_column_exprs(
        adjustments_df.drop("steps"), adjusted_temperature="temperature + adjustment"
    )
