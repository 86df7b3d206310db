"""Aggregations shared by the hourly and daily tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aeroclime.functions.numbers import scale_reading
from aeroclime.functions.times import truncate_to_hour, minute_to_timestamp
from aeroclime.measures import MEASURES, STATION_KEYS, Field, Measure
from aeroclime.operators.cleaning import aggregate_report_totals, deduplicate_reports
from aeroclime.operators.frames import with_column_exprs, summarize, get_partition_count

MEAN_COLUMNS = tuple(measure.hourly for measure in MEASURES)


def extremes(measures: Sequence[Measure]) -> list[str]:
    """Build min and max expressions for each measure, scaled to its unit. Both are null if there are no readings."""
    return [
        f"{scale_reading(f'{agg_func}({measure.name})', measure)} AS {agg_func}_{measure.daily}"
        for measure in measures
        for agg_func in ("min", "max")
    ]


def aggregate_by_hour(
    readings: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Aggregate timestamped readings by `keys` and `utc_hour`, their timestamp truncated to the hour."""
    hourly = summarize(
        readings, [*keys, f"{truncate_to_hour('utc_minute')} AS utc_hour"], *agg_exprs
    )
    return with_column_exprs(hourly, utc_hour=minute_to_timestamp("utc_hour"))


def aggregate_station_hours(
    raw: DataFrame, fields: Sequence[Field] = MEASURES
) -> DataFrame:
    """Compute the report count and each field's unrounded mean per station and `utc_hour`, ignoring nulls."""
    n_partitions = get_partition_count(raw.sparkSession, raw.count())
    agg_exprs = {"n_reports": "count(*)"}
    for field in fields:
        agg_exprs |= {
            f"sum_{field.name}": f"sum({field.name})",
            f"n_{field.name}": f"count({field.name})",
        }
    reports = with_column_exprs(
        deduplicate_reports(raw, fields, n_tasks=n_partitions),
        utc_hour=truncate_to_hour("utc_minute"),
    )
    hourly = aggregate_report_totals(
        reports, [*STATION_KEYS, "utc_hour"], n_partitions, agg_exprs
    )
    mean_exprs = (
        f"{scale_reading(f'try_divide(sum_{field.name}, n_{field.name})', field)} AS {field.name}"
        for field in fields
    )
    return hourly.selectExpr(
        *STATION_KEYS,
        f"{minute_to_timestamp('utc_hour')} AS utc_hour",
        "n_reports",
        *mean_exprs,
    )
