"""Tests for persisted model state and forecast accuracy on held-out months."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.operators.columns import create_literal_df
from tallyhouse.plans.forecasting import pooled, training
from tallyhouse.plans.forecasting.smoothing import statement_smoothing_forecast
from tallyhouse.plans.forecasting.trend import statement_trend_forecast
from tests.samples import entry
from tests.support import assert_matches_sql, rows


def collect_by_key(df) -> dict:
    return {row[:-1]: row[-1] for row in df.collect()}


def error_ratios(forecasts, *group_columns) -> list[float]:
    ratio = expr("sum(abs(forecast - actual)) / sum(abs(baseline - actual))")
    return [row[-1] for row in forecasts.groupBy(*group_columns).agg(ratio).collect()]


def test_smoothing_resumes_from_persisted_state(spark, awkward_source, warehouse):
    statement_smoothing_forecast(spark, awkward_source, warehouse, cutoff="2024-02-01")
    resumed = statement_smoothing_forecast(
        spark, awkward_source, warehouse, resume_from="2024-02-01"
    )
    assert_matches_sql(resumed, awkward_source, "statement_smoothing_forecast")


def test_trend_is_stored_by_cutoff_and_ignores_later_months(spark, source, warehouse):
    trend_entries = [
        entry(day=f"{2022 + t // 12}-{t % 12 + 1:02d}-15", amount=str(t))
        for t in range(15)
    ]
    source_dir = source(
        lancamentos=[*trend_entries, entry(day="2023-04-01", amount="999")]
    )
    statement_trend_forecast(
        spark, source_dir, warehouse, cutoff="2023-03-31", horizon=2
    )
    stored = spark.read.parquet(f"{warehouse}/forecasts/trend").select(
        "cutoff", "mes", "forecast"
    )
    cutoff = date(2023, 3, 1)
    expected = {(cutoff, date(2023, 4, 1)): 15, (cutoff, date(2023, 5, 1)): 16}
    assert collect_by_key(stored) == pytest.approx(expected)


def test_insufficient_history_is_rejected(spark, source):
    with pytest.raises(ValueError, match="12 are needed"):
        statement_trend_forecast(spark, source(), cutoff="2022-06-01")


def test_pooled_model_learns_trend_and_seasonality_without_leakage(spark):
    def series_value(scale, month):
        return scale * 1.01**month * (2 if month % 12 == 11 else 1)

    def fit_and_forecast(future_values):
        series = [
            (scale, 0, [series_value(scale, t) for t in range(36)] + future_values)
            for scale in (-50, 0, 300)
        ]
        series.append((7, 40, [0.0] * 36 + future_values))
        df = create_literal_df(
            spark, series, "size int, since int, values array<double>"
        )
        model = pooled.fit(df.withColumn("line", lit(1)), ["size"], "line", 36)
        return dict(model.select("size", pooled.forecast_at(lit(47))).collect())

    forecasts = fit_and_forecast([0.0] * 12)
    assert forecasts == pytest.approx(
        {scale: series_value(scale, 47) for scale in (-50, 0, 300)}, abs=0.01
    )
    assert fit_and_forecast([1e9] * 12) == forecasts


def test_retrained_models_beat_baseline_and_all_versions_are_retained(
    spark, data_dir, warehouse
):
    source = data_dir / "sf0.01"
    forecasts = training.statement_model_retrain(spark, source, warehouse)
    assert [ratio < 0.95 for ratio in error_ratios(forecasts, "cutoff")] == [True, True]
    assert_matches_sql(
        forecasts.drop("forecast"), source, "statement_actuals_and_baselines"
    )

    initial_rows = rows(forecasts)
    rerun = training.statement_model_retrain(
        spark, source, warehouse, cutoffs=["2025-06-30"]
    )
    assert rows(rerun) == [row for row in initial_rows if row[0] == date(2025, 6, 1)]
    assert len(list(Path(warehouse, "models/statement").glob("cutoff=*"))) == 2
    scores = spark.read.json(f"{warehouse}/control/model_scores")
    assert scores.filter("model_error < baseline_error").count() == 2


def test_coherent_forecast_reconciles_at_every_level(spark, data_dir):
    forecasts = training.statement_coherent_forecast(spark, data_dir / "sf0.01")
    assert error_ratios(forecasts.filter("grain = 'base'"))[0] < 0.95
    forecast_by_key = collect_by_key(forecasts.drop("actual", "baseline"))
    expected = Counter()
    for (grain, item, region, month), forecast in forecast_by_key.items():
        if grain == "base":
            expected["base", item, region, month] += forecast
            expected["item", item, None, month] += forecast
            expected["region", None, region, month] += forecast
            expected["total", None, None, month] += forecast
    assert forecast_by_key == pytest.approx(dict(expected), abs=0.001)


def test_city_revenue_model_beats_the_yearly_mean(spark, data_dir):
    assert (
        error_ratios(training.city_revenue_forecast(spark, data_dir / "sf0.1"))[0] < 0.8
    )


@pytest.mark.parametrize(
    ("job", "known_part"),
    [
        (training.statement_model_retrain, "statement_actuals_and_baselines"),
        (training.city_revenue_forecast, "city_revenue_actuals_and_baselines"),
    ],
)
def test_forecasts_are_finite_for_sparse_and_erratic_series(
    spark, awkward_source, job, known_part
):
    forecasts = job(spark, awkward_source)
    assert_matches_sql(forecasts.drop("forecast"), awkward_source, known_part)
    assert all(abs(forecast) < 1e6 for (forecast,) in rows(forecasts, "forecast"))


def test_fast_growth_is_not_clamped(spark):
    series = [(1, 0, [100 * 1.1**month for month in range(18)])]
    df = create_literal_df(spark, series, "line int, since int, values array<double>")
    model = pooled.fit(df, ["line"], "line", 18)
    [(forecast,)] = rows(model.select(pooled.forecast_at(lit(20))))
    assert forecast == pytest.approx(100 * 1.1**20, abs=0.01)


def test_open_months_are_excluded_from_error_metrics(spark, source, warehouse):
    forecasts = training.statement_model_retrain(
        spark, source(), warehouse, cutoffs=["2025-12-01"], horizon=2
    )
    assert rows(forecasts, "actual") == [(None,), (None,)]
    scores = spark.read.json(f"{warehouse}/control/model_scores")
    assert rows(scores, "scored", "model_error", "baseline_error") == [(0, None, None)]
