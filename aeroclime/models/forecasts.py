"""Short-range forecasts and dew-point imputation.

Each model is a single regression pooled over all stations, so it also applies to unseen stations. It is trained only
on the hours before `training_end`.
"""

from pyspark.sql import DataFrame

from aeroclime.measures import (
    CEILING,
    DEWPOINT,
    LATITUDE,
    LONGITUDE,
    MEASURES,
    PRECIPITATION,
    PRESSURE,
    SKY_COVER,
    STATION_KEYS,
    TEMPERATURE,
    VISIBILITY,
    WIND_SPEED,
)
from aeroclime.models.features import (
    TRAINING_END,
    before,
    clamp,
    summer,
    build_solar_harmonics,
    with_lag_features,
)
from aeroclime.models.linear import fit_least_squares, fit_logistic
from aeroclime.operators.rollups import aggregate_station_hours
from aeroclime.session import materialize

METERS_PER_MILE = 1609
STATION_HOUR_KEYS = (*STATION_KEYS, "utc_hour")


def _alias_expressions(columns: dict[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def forecast_temperature(
    raw: DataFrame, lead_hours: int = 3, training_end: str = TRAINING_END
) -> DataFrame:
    """Forecast temperature `lead_hours` ahead, returning `predicted` and `actual` for hours from `training_end` on.

    The model predicts the change over the lead time from lagged observations and solar harmonics. Interaction terms
    capture the stronger solar effect under clear skies and in summer.
    """
    hourly_df = aggregate_station_hours(
        raw, [TEMPERATURE, SKY_COVER, LATITUDE, LONGITUDE]
    ).filter("temperature IS NOT NULL")
    features_df = with_lag_features(
        hourly_df,
        known=(
            lead_hours,
            "struct(temperature, sky_cover_percent, latitude, longitude)",
        ),
        hour_before=(lead_hours + 1, "temperature"),
    ).filter("known IS NOT NULL")
    harmonics = build_solar_harmonics("known.longitude")
    feature_exprs = {
        **harmonics,
        "cloud": clamp("known.sky_cover_percent - 4", -4, 4),
        "summer": summer("known.latitude"),
        "trend": clamp("known.temperature - hour_before", -5, 5),
    }
    temperature_exprs = [
        "known.temperature AS earlier_temperature",
        "temperature AS actual",
    ]
    features_df = materialize(
        features_df.selectExpr(
            *STATION_HOUR_KEYS, *temperature_exprs, *_alias_expressions(feature_exprs)
        )
    )

    features = [
        *feature_exprs,
        *(
            f"{harmonic} * {factor}"
            for harmonic in harmonics
            for factor in ("cloud", "summer")
        ),
    ]
    temperature_change = clamp("actual - earlier_temperature", -15, 15)
    model = fit_least_squares(
        features_df.filter(before(training_end)), temperature_change, features
    )
    prediction_expr = f"earlier_temperature + {model.value()} AS predicted"
    return features_df.filter(f"NOT {before(training_end)}").selectExpr(
        *STATION_HOUR_KEYS, "earlier_temperature", "actual", prediction_expr
    )


def forecast_low_visibility(
    raw: DataFrame,
    lead_hours: int = 3,
    limit_m: int = METERS_PER_MILE,
    training_end: str = TRAINING_END,
) -> DataFrame:
    """Forecast the `probability` of visibility below `limit_m`, `lead_hours` ahead, for hours from `training_end` on.

    Low visibility tends to persist, and to develop in humid, calm air with a low ceiling and low pressure.
    """
    fields = [
        VISIBILITY,
        TEMPERATURE,
        DEWPOINT,
        WIND_SPEED,
        CEILING,
        PRESSURE,
        PRECIPITATION,
        LONGITUDE,
    ]
    hourly_df = aggregate_station_hours(raw, fields).filter(
        "visibility_distance IS NOT NULL"
    )
    readings_struct = f"struct({', '.join(field.name for field in fields)})"
    feature_exprs = {
        **build_solar_harmonics("known.longitude"),
        "was_low": f"known.visibility_distance < {limit_m}",
        "clarity": f"ln({clamp('known.visibility_distance', 100, 20000)} / 10000)",
        "dryness": f"ln(1 + {clamp('known.temperature - known.temperature_dewpoint', 0, 20)}) - 1.5",
        "headroom": f"ln({clamp('known.ceiling_height', 30, 3000)} / 1000)",
        "wind": clamp("known.wind_speed - 4", -4, 10),
        "pressure": clamp("known.air_pressure - 1013", -40, 40),
        "is_wet": "known.precip_mm > 0",
    }
    features_df = with_lag_features(
        hourly_df, known=(lead_hours, readings_struct)
    ).filter("known IS NOT NULL")
    features_df = materialize(
        features_df.selectExpr(
            *STATION_HOUR_KEYS,
            f"visibility_distance < {limit_m} AS is_low",
            *_alias_expressions(feature_exprs),
        )
    )
    model = fit_logistic(
        features_df.filter(before(training_end)), "is_low", list(feature_exprs)
    )
    probability_expr = f"{model.probability()} AS probability"
    return features_df.filter(f"NOT {before(training_end)}").selectExpr(
        *STATION_HOUR_KEYS, "is_low", probability_expr
    )


def impute_dewpoint(raw: DataFrame, training_end: str = TRAINING_END) -> DataFrame:
    """Return the `observed` dew point, an `estimate` and their coalesce, `filled`, for each hour with a temperature.

    The model predicts the dew-point depression from cloud, visibility, precipitation and pressure. Observed dew points
    are used only for the training labels, never as features.
    """
    has_ceiling = "ceiling_height < 22000"
    feature_exprs = {
        **build_solar_harmonics("longitude"),
        "warmth": clamp("temperature - 10", -50, 40),
        "has_ceiling": f"int({has_ceiling}) - 0.5",
        "cloud_base": f"CASE WHEN {has_ceiling} THEN {clamp('ceiling_height', 0, 3000)} - 600 END",
        "cloud": clamp("sky_cover_percent - 4", -4, 4),
        "is_clear": "sky_cover_percent < 1",
        "clarity": f"ln({clamp('visibility_distance', 100, 20000)} / 10000)",
        "sight": clamp("visibility_distance - 12000", -12000, 8000),
        "wind": clamp("wind_speed - 4", -4, 10),
        "pressure": clamp("air_pressure - 1013", -40, 40),
        "is_wet": "precip_mm > 0",
    }
    hourly_df = aggregate_station_hours(raw, [*MEASURES, LONGITUDE]).filter(
        "temperature IS NOT NULL"
    )
    hourly_df = materialize(
        hourly_df.selectExpr(
            *STATION_HOUR_KEYS,
            "temperature",
            "temperature_dewpoint AS observed",
            *_alias_expressions(feature_exprs),
        )
    )
    dewpoint_depression = clamp("temperature - observed", 0, 40)
    model = fit_least_squares(
        hourly_df.filter(before(training_end)), dewpoint_depression, list(feature_exprs)
    )
    estimates_df = hourly_df.selectExpr(
        *STATION_HOUR_KEYS,
        "observed",
        f"temperature - greatest({model.value()}, 0D) AS estimate",
    )
    return estimates_df.selectExpr("*", "coalesce(observed, estimate) AS filled")
