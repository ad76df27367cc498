"""Linear models of the weekly change in reservoir fill: precipitation response and forecast."""

from datetime import date
from math import tau

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, cos, lit, sin, weekofyear, when

from tailrace.functions.conditions import all_not_null, clamp
from tailrace.functions.dates import WEEKS_IN_YEAR
from tailrace.models.precipitation import with_lagged_totals
from tailrace.models.staging import PERCENT_PLACES
from tailrace.operators import least_squares
from tailrace.operators.series import week_lag_window
from tailrace.sources.scratch import materialize

MIN_EXAMPLES = 52

# Weight, in weeks of data, of the pooled prior that regularizes each area's forecast model.
_PRIOR_WEEKS = 26

# Weekly totals above this indicate a faulty gauge rather than real precipitation.
_MAX_WEEKLY_MM = 1_000.0


def fit_fill_regression(
    reservoir_weeks: DataFrame, precipitation_weeks: DataFrame
) -> DataFrame:
    """Regress each area's weekly fill change on the current and previous week's precipitation.

    Precipitation coefficients are in percentage points per millimetre. Seasonality is modelled
    with annual sine and cosine terms. Areas with less than a year of examples are dropped, and
    the coefficients and RMSE are null if the least-squares solution is not unique.
    """
    rain_lags = {"rain_now": 0, "rain_before": 1}
    seasonal_features = _season(col("iso_week"))
    training_df = (
        with_lagged_totals(reservoir_weeks, precipitation_weeks, rain_lags)
        .filter(all_not_null(["fill_pct_change", *rain_lags]))
        .withColumns(seasonal_features)
    )
    model = when(col("model.is_unique"), col("model"))
    terms = enumerate(["intercept", *rain_lags, *seasonal_features])
    return (
        least_squares.compute_cross_products(
            training_df,
            ["el_area"],
            [*rain_lags, *seasonal_features],
            "fill_pct_change",
        )
        .filter(col("examples") >= MIN_EXAMPLES)
        .withColumn("model", least_squares.fit("products"))
        .select(
            "el_area",
            "examples",
            *(model["coefficients"][index].alias(name) for index, name in terms),
            model["rmse"].alias("rmse"),
        )
    )


def forecast_fill(
    reservoir_weeks: DataFrame,
    bands: DataFrame,
    precipitation_weeks: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Forecast fill one week ahead from ``cutoff`` onward, using models trained on earlier weeks.

    Each area has its own model, regularized toward the pooled model of all areas. Unseen areas
    use the pooled model. With no training data, the forecast is the previous week's fill.
    """
    features_df, feature_names = _build_forecast_features(
        reservoir_weeks, bands, precipitation_weeks
    )
    features_df = materialize(features_df)
    is_training = col("observation_date") < cutoff
    area_products_df = materialize(
        least_squares.compute_cross_products(
            features_df.filter(is_training), ["el_area"], feature_names, "change"
        )
    )
    forecast_df = features_df.filter(~is_training)
    predicted_change = lit(0.0)
    if len(pooled_products := least_squares.pool_cross_products(area_products_df)):
        area_coefs = least_squares.fit(
            "products", prior=_PRIOR_WEEKS * pooled_products
        )["coefficients"]
        forecast_df = forecast_df.join(
            area_products_df.select("el_area", area_coefs.alias("own")),
            "el_area",
            "left",
        )
        pooled_coefs = lit(least_squares.solve(pooled_products)[0])
        predicted_change = least_squares.predict(
            coalesce("own", pooled_coefs), feature_names
        )
    predicted_fill = F.round(
        clamp(col("previous_fill_pct") + predicted_change, 0, 100), PERCENT_PLACES
    )
    return forecast_df.select(
        "el_area",
        "observation_date",
        "fill_pct",
        "previous_fill_pct",
        predicted_fill.alias("predicted_fill_pct"),
    )


def _build_forecast_features(
    reservoir_weeks: DataFrame, bands: DataFrame, precipitation_weeks: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the feature rows and feature names for weeks that have a previous week's fill.

    Features only use data available as of the previous week.
    """
    date_col = "observation_date"
    fill = clamp(col("fill_pct"), 0, 100)
    median = clamp(col("median_fill_pct"), 0, 100)
    rain = clamp(col("rain_before"), 0, _MAX_WEEKLY_MM)
    features = {
        "last_change": _lag_one_week(col("change")),
        "last_vs_median": _lag_one_week(fill - median),
        "usual_change": median - _lag_one_week(median),
        "rain": rain,
        "has_rain_data": rain.isNotNull().cast("double"),
        **_season(col("iso_week")),
    }
    with_bands_df = (
        reservoir_weeks.filter(col("fill_pct").isNotNull())
        .withColumn("iso_week", weekofyear(date_col))
        .join(bands, ["el_area", "iso_week"], "left")
    )
    features_df = (
        with_lagged_totals(with_bands_df, precipitation_weeks, {"rain_before": 1})
        .withColumn("previous_fill_pct", _lag_one_week(col("fill_pct")))
        .withColumn("change", fill - clamp(col("previous_fill_pct"), 0, 100))
        .withColumns(
            {name: coalesce(value, lit(0.0)) for name, value in features.items()}
        )
        .filter(col("previous_fill_pct").isNotNull())
        .select(
            "el_area", date_col, "fill_pct", "previous_fill_pct", "change", *features
        )
    )
    return features_df, list(features)


def _lag_one_week(value: Column) -> Column:
    """Return the area's value exactly seven days earlier, or null if there is no such row."""
    return F.max(value).over(week_lag_window(1, ["el_area"], "observation_date"))


def _season(week: Column) -> dict[str, Column]:
    angle = week * tau / WEEKS_IN_YEAR
    return {"season_sin": sin(angle), "season_cos": cos(angle)}
