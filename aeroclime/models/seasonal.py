"""Harmonic regression of each station's annual and diurnal temperature cycles."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroclime.functions.text import comma_join
from aeroclime.measures import STATION_KEYS, TEMPERATURE
from aeroclime.operators.frames import with_column_exprs, summarize
from aeroclime.operators.rollups import aggregate_station_hours

TIME_ORIGIN = "TIMESTAMP_NTZ '2023-01-01 00:00:00'"
HARMONIC_FEATURES = {
    "year_sin": "sin(year_angle)",
    "year_cos": "cos(year_angle)",
    "day_sin": "sin(day_angle)",
    "day_cos": "cos(day_angle)",
}


def fit_seasonal_cycles(
    raw_df: DataFrame, min_hours: int = 48, min_distinct_periods: int = 4
) -> DataFrame:
    """Fit `HARMONIC_FEATURES` per station by least squares and return the intercept, weights and RMSE.

    A station needs `min_hours` hours of data, covering at least `min_distinct_periods` calendar months and as many
    hours of the day. Spark builds the normal equations in a regular aggregation, leaving one small system per station
    to solve.
    """
    terms = ["1D", *HARMONIC_FEATURES, "temperature"]
    coefficient_names = ["intercept", *HARMONIC_FEATURES]
    upper_indices = np.triu_indices(len(terms))

    @F.pandas_udf(comma_join(f"{name} double" for name in (*coefficient_names, "rmse")))
    def solve_normal_equations(sums: pd.Series) -> pd.DataFrame:
        moments = np.zeros((len(sums), len(terms), len(terms)))
        moments[:, upper_indices[0], upper_indices[1]] = moments[
            :, upper_indices[1], upper_indices[0]
        ] = np.stack(sums)
        xtx = moments[:, :-1, :-1]
        xty = moments[:, :-1, -1]
        yty = moments[:, -1, -1]
        weights = np.einsum(
            "sij,sj->si", np.linalg.pinv(xtx, rcond=1e-14, hermitian=True), xty
        )
        mse = (yty - (weights * xty).sum(axis=1)) / moments[:, 0, 0]
        return pd.DataFrame(weights, columns=coefficient_names).assign(
            rmse=np.sqrt(mse.clip(min=0))
        )

    hourly_df = with_column_exprs(
        aggregate_station_hours(raw_df, [TEMPERATURE]).where("temperature IS NOT NULL"),
        year_angle=f"CAST(utc_hour - {TIME_ORIGIN} AS BIGINT) * {2 * math.pi / (365.25 * 86400)}D",
        day_angle="radians(hour(utc_hour) * 15)",
    )
    station_stats_df = summarize(
        with_column_exprs(hourly_df, **HARMONIC_FEATURES),
        STATION_KEYS,
        "count(*) AS n_hours",
        "bit_count(bit_or(shiftleft(1, month(utc_hour)))) AS n_months",
        "bit_count(bit_or(shiftleft(1, hour(utc_hour)))) AS n_clock_hours",
        f"array({comma_join(f'sum({terms[row]} * {terms[column]})' for row, column in zip(*upper_indices))}) AS sums",
    )
    eligible_df = station_stats_df.where(
        f"n_hours >= {min_hours} AND least(n_months, n_clock_hours) >= {min_distinct_periods}"
    )
    return eligible_df.withColumn("model", solve_normal_equations("sums")).selectExpr(
        *STATION_KEYS, "n_hours", "model.*"
    )
