"""Test trends and forecasts against a NumPy reference using the normal equations and a recursive forecast loop."""

import numpy as np
import pytest

from tests.support import collect_dicts, run_sql, table, collect_sorted_tuples
from vacantia.operators import forecasts, trends
from vacantia.queries import trends as queries
from vacantia.queries.trends_sql import SKILL_MONTHLY_PANEL


def compute_reference_fits(
    data_dir: str,
) -> dict[str, tuple[list, np.ndarray, float, float]]:
    fits = {}
    for skill, panel in (
        run_sql(data_dir, SKILL_MONTHLY_PANEL)
        .to_pandas()
        .sort_values("month")
        .groupby("skill")
    ):
        design = np.column_stack(
            [
                np.ones(len(panel)),
                panel[["month_index", "lag_1", "lag_2", "rolling_3m"]],
            ]
        )
        actual = panel.mentions.to_numpy()
        penalty = 0.01 * np.diag([0, 1, 1, 1, 1])
        weights = np.linalg.solve(
            design.T @ design / len(actual) + penalty, design.T @ actual / len(actual)
        )
        errors = actual - design @ weights
        fits[skill] = (
            list(actual),
            weights,
            np.abs(errors).mean(),
            (errors**2).mean() + weights @ penalty @ weights,
        )
    return fits


def series(spark, **mentions_by_skill: list[int]):
    rows = [
        {"month": f"2024-{month:02d}", "skill": skill, "mentions": count}
        for skill, counts in mentions_by_skill.items()
        for month, count in enumerate(counts, 1)
        if count
    ]
    return trends.build_monthly_series(
        table(spark, "month string, skill string, mentions bigint", rows)
    )


def test_model_fits_match_normal_equation_solution(spark, data):
    actual_fits = {
        skill: values
        for skill, *values in collect_sorted_tuples(
            queries.forecast_model_fit(spark, data)
        )
    }
    reference = compute_reference_fits(data)
    assert actual_fits == {
        skill: pytest.approx([*weights, *metrics], abs=1e-8)
        for skill, (_, weights, *metrics) in reference.items()
    }


def test_multi_step_forecasts_are_recursive(spark, data):
    fits = compute_reference_fits(data)
    expected = {}
    for skill in sorted(fits, key=lambda skill: (-sum(fits[skill][0]), skill))[:20]:
        history, weights, mae, objective = fits[skill]
        for step in range(1, 7):
            history.append(
                max(
                    0,
                    weights
                    @ [
                        1,
                        len(history),
                        history[-1],
                        history[-2],
                        np.mean(history[-3:]),
                    ],
                )
            )
            expected[skill, step] = pytest.approx(
                [round(history[-1], 2), round(mae, 3), round(objective, 4)]
            )
    forecast_rows = collect_sorted_tuples(queries.skill_forecasts(spark, data))
    assert {
        (skill, step): values for skill, _, step, *values in forecast_rows
    } == expected


def test_forecast_surface_pivots_top_forecasts(spark, data):
    by_skill: dict[str, list] = {}
    forecast_df = queries.skill_forecasts(spark, data)
    for skill, month, mentions in collect_sorted_tuples(
        forecast_df, "skill", "forecast_month", "forecast_mentions"
    ):
        by_skill.setdefault(skill, [month]).append(mentions)
    totals = {skill: round(sum(values[1:]), 2) for skill, values in by_skill.items()}
    top_skills = sorted(totals, key=lambda skill: (-totals[skill], skill))[:14]
    expected = sorted(
        (skill, rank, *by_skill[skill], totals[skill])
        for rank, skill in enumerate(top_skills, 1)
    )
    assert collect_sorted_tuples(queries.forecast_surface(spark, data)) == expected


def test_forecast_starts_after_last_observed_month(spark):
    series_df = series(spark, A=[1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144])
    assert collect_sorted_tuples(
        forecasts.forecast_demand(series_df, periods=3), "forecast_month"
    ) == [
        ("2024-12",),
        ("2025-01",),
        ("2025-02",),
    ]


def test_two_month_series_produces_trends_but_no_forecast(spark):
    series_df = series(spark, A=[2, 9])
    assert collect_sorted_tuples(trends.skill_trends(series_df)) == [
        ("A", 11, 2.0, 5.5, 7.0, 2.1667, "Emerging", "2024-02")
    ]
    assert forecasts.pivot_top_forecasts(forecasts.forecast_demand(series_df)).isEmpty()


def test_trend_labels_at_threshold_boundaries(spark):
    trends_df = trends.skill_trends(
        series(spark, Up=[1, 2, 3], Down=[3, 2, 1], Peak=[1, 4, 1], Rare=[0, 1, 3])
    )
    assert collect_sorted_tuples(trends_df, "skill", "growth_score", "trend_label") == [
        ("Down", 0.75, "Declining"),
        ("Peak", 1.5, "Stable"),
        ("Up", 1.5, "Emerging"),
    ]


def test_past_only_model_extrapolates_linear_trend(spark):
    series_df = series(spark, A=list(range(100, 220, 10)))
    predictions = [
        mentions
        for _, mentions in collect_sorted_tuples(
            forecasts.forecast_demand(series_df, 3, past_only=True),
            "step",
            "forecast_mentions",
        )
    ]
    assert predictions == pytest.approx([220, 230, 240], rel=0.01)


def test_model_fit_is_numerically_stable_for_large_counts(spark):
    series_df = series(
        spark, A=[10**9 * count for count in (0, 0, 3, 1, 4, 1, 5, 9, 2, 6)], B=[1]
    )
    (fit,) = collect_dicts(forecasts.fit_demand_models(series_df.where("skill = 'A'")))
    # The rolling mean includes the target month, so mentions = 3 * rolling_3m - lag_1 - lag_2.
    # At this scale the ridge penalty is negligible and the fit recovers that identity.
    assert (fit["b_rolling"], fit["b_lag_1"], fit["b_lag_2"]) == pytest.approx(
        (3, -1, -1)
    )


@pytest.mark.parametrize(
    ("column", "past_only"), [("default_mae", False), ("past_only_mae", True)]
)
def test_backtest_scores_forecasts_on_holdout_months(spark, column, past_only):
    train = [4, 6, 5, 9, 8, 12, 11, 15]
    holdout = [14, 0, 20]
    forecast_df = forecasts.forecast_demand(
        series(spark, A=train), periods=3, past_only=past_only
    )
    expected_mae = np.abs(
        np.array(collect_sorted_tuples(forecast_df, "step", "forecast_mentions"))[:, 1]
        - holdout
    ).mean()
    (scores,) = collect_dicts(
        forecasts.backtest(series(spark, A=train + holdout), periods=3)
    )
    assert scores[column] == pytest.approx(expected_mae, abs=0.01)
    assert scores["last_month_mae"] == 7.0


def test_backtest_is_empty_for_short_series(spark):
    assert forecasts.backtest(series(spark, A=[1, 2, 3, 4, 5]), periods=3).isEmpty()
