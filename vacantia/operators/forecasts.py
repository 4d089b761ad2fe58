"""Per-skill ridge regression models of monthly demand, with recursive multi-step forecasts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.dates import month_label
from vacantia.operators.ordering import rank_top_k

PENALTY = 0.01
MIN_MONTHS = 3
FORECAST_MONTHS = 6
MAX_FORECAST_SKILLS = 20

COEFFICIENTS = ("intercept", "b_index", "b_lag_1", "b_lag_2", "b_rolling")
FIT_METRICS = ("model_mae", "optimization_objective")

# Errors below this threshold are floating-point noise from a perfect fit.
_EPSILON = 1e-9

# One outlier date can extend every series over thousands of years, so chunk size is bounded in months, not skills.
_MONTHS_PER_CHUNK = 1 << 18


def _ridge_fit_udf(penalty: float, past_only: bool):
    """Build a UDF that maps a series to its coefficients and fit metrics, vectorized over chunks of skills.

    The penalty is added as four extra rows of a least-squares problem, which QR decomposition solves without
    squaring the condition number. This matters because the predictors are nearly collinear.
    """

    def fit_chunk(series: pa.Array) -> pa.Array:
        actual = series.flatten().to_numpy().astype(float).reshape(len(series), -1)
        n_skills, n_months = actual.shape
        index = np.broadcast_to(np.arange(n_months, dtype=float), actual.shape)
        lags = [np.pad(actual, ((0, 0), (lag, 0)))[:, :n_months] for lag in range(4)]
        shift = int(past_only)
        rolling_mean = sum(lags[shift : shift + 3]) / np.clip(index + 1 - shift, 1, 3)
        design = np.stack(
            [np.ones_like(actual), index, lags[1], lags[2], rolling_mean], axis=2
        )

        # Least squares minimises the sum of squared errors, not the mean, so scale the penalty by the month count.
        ridge_rows = np.broadcast_to(
            np.sqrt(penalty * n_months) * np.eye(5)[1:], (n_skills, 4, 5)
        )
        q, r = np.linalg.qr(np.concatenate([design, ridge_rows], axis=1))
        weights = np.linalg.solve(
            r, q[:, :n_months].transpose(0, 2, 1) @ actual[..., None]
        )
        residuals = actual - (design @ weights)[..., 0]
        objective = (residuals**2).mean(axis=1) + penalty * (
            weights[:, 1:, 0] ** 2
        ).sum(axis=1)
        results = np.column_stack(
            [weights[..., 0], np.abs(residuals).mean(axis=1), objective]
        )
        return pa.array(list(results), pa.list_(pa.float64()))

    def fit(series: pa.Array) -> pa.Array:
        if len(series) == 0:
            return pa.array([], pa.list_(pa.float64()))
        size = max(1, _MONTHS_PER_CHUNK // len(series[0]))
        return pa.concat_arrays(
            [
                fit_chunk(series[start : start + size])
                for start in range(0, len(series), size)
            ]
        )

    return F.arrow_udf(fit, "array<double>")


def fit_demand_models(
    series: DataFrame, penalty: float = PENALTY, past_only: bool = False
) -> DataFrame:
    """Add each skill's fit metrics and its coefficients for month index, two lags and the three-month rolling mean.

    The coefficients minimise the mean squared error plus ``penalty`` times the squared slopes. By
    default the rolling mean includes the target month, which gives a close fit but can make
    forecasts diverge; ``past_only`` uses the three preceding months instead.
    """
    eligible = series.filter(F.size("series") >= MIN_MONTHS)
    fit = F.col("_fit")
    columns = {
        name: fit[index] for index, name in enumerate((*COEFFICIENTS, *FIT_METRICS))
    }
    columns |= {
        name: F.when(columns[name] < _EPSILON, 0.0).otherwise(columns[name])
        for name in FIT_METRICS
    }
    return (
        eligible.withColumn("_fit", _ridge_fit_udf(penalty, past_only)("series"))
        .withColumns(columns)
        .drop("_fit")
    )


def _recursive_forecast(periods: int) -> Column:
    """Forecast the next ``periods`` values of a fitted series, feeding each prediction into the next step."""
    if periods < 1:
        raise ValueError("a forecast needs at least one period")

    def append_next(history: Column, _step: Column) -> Column:
        lag_1, lag_2, lag_3 = (F.element_at(history, -lag) for lag in (1, 2, 3))
        predictors = (
            F.lit(1),
            F.size(history),
            lag_1,
            lag_2,
            (lag_1 + lag_2 + lag_3) / 3,
        )
        prediction = sum(
            F.col(name) * predictor
            for name, predictor in zip(COEFFICIENTS, predictors, strict=True)
        )
        return F.array_append(history, F.greatest(prediction, F.lit(0.0)))

    history = F.aggregate(
        F.sequence(F.lit(1), F.lit(periods)),
        F.col("series").cast("array<double>"),
        append_next,
    )
    return F.slice(history, -periods, periods)


def forecast_demand(
    series: DataFrame,
    periods: int = FORECAST_MONTHS,
    max_skills: int = MAX_FORECAST_SKILLS,
    past_only: bool = False,
) -> DataFrame:
    """Forecast ``periods`` months for the most mentioned skills, one row per skill and month."""
    top_skills = series.orderBy(F.desc("total_mentions"), "skill").limit(max_skills)
    exploded_forecast = F.posexplode(_recursive_forecast(periods)).alias(
        "index", "forecast"
    )
    forecasts = fit_demand_models(top_skills, past_only=past_only).select(
        "*", exploded_forecast
    )
    return forecasts.select(
        "skill",
        month_label(F.col("first_month") + F.size("series") + F.col("index")).alias(
            "forecast_month"
        ),
        (F.col("index") + 1).alias("step"),
        F.round("forecast", 2).alias("forecast_mentions"),
        F.round("model_mae", 3).alias("model_mae"),
        F.round("optimization_objective", 4).alias("optimization_objective"),
    )


def pivot_top_forecasts(
    forecasts: DataFrame, periods: int = FORECAST_MONTHS, max_skills: int = 14
) -> DataFrame:
    """Return the skills with the highest forecast demand, pivoted to one column per forecast month."""

    def sum_for_month(step: int) -> Column:
        return F.sum(
            F.when(F.col("step") == step, F.col("forecast_mentions")).otherwise(0.0)
        ).alias(f"month_{step}")

    df = forecasts.groupBy("skill").agg(
        F.min_by("forecast_month", "step").alias("first_month"),
        *(sum_for_month(step) for step in range(1, periods + 1)),
        F.round(F.sum("forecast_mentions"), 2).alias("forecast_total"),
    )
    return rank_top_k(df, [F.desc("forecast_total"), "skill"], max_skills).select(
        "skill", "rank_no", *df.columns[1:]
    )


def backtest(series: DataFrame, periods: int = FORECAST_MONTHS) -> DataFrame:
    """Hold out each skill's last ``periods`` months and measure the forecast error on them.

    In-sample fit says little about forecast accuracy. This returns the out-of-sample mean absolute error
    of the default model, the ``past_only`` model, and a naive baseline that repeats the last month.
    """

    def compute_mae(forecast: Column) -> Column:
        abs_errors = F.zip_with(
            forecast, "held_out", lambda predicted, actual: F.abs(predicted - actual)
        )
        return F.round(
            F.aggregate(abs_errors, F.lit(0.0), lambda acc, error: acc + error)
            / periods,
            3,
        )

    split = series.filter(F.size("series") >= MIN_MONTHS + periods).select(
        "skill",
        "total_mentions",
        F.slice("series", 1, F.greatest(F.size("series") - periods, F.lit(0))).alias(
            "series"
        ),
        F.slice("series", -periods, periods).alias("held_out"),
    )
    df = split.withColumn(
        "last_month_mae",
        compute_mae(F.array_repeat(F.element_at("series", -1), periods)),
    )
    for name, past_only in (("default_mae", False), ("past_only_mae", True)):
        df = fit_demand_models(df, past_only=past_only).withColumn(
            name, compute_mae(_recursive_forecast(periods))
        )
    return df.select(
        "skill", "total_mentions", "default_mae", "past_only_mae", "last_month_mae"
    )
