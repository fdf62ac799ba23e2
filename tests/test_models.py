"""ML model tests: check deterministic columns against SQL and predictions on held-out data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from runrate import Sources
from runrate.functions.periods import first_day_of, month_of
from runrate.models import churn, forecast, signup_value
from runrate.plans import models
from runrate.plans.common import MID_JUNE_2025
from runrate.plans.common_sql import MONTH_END_CTES
from runrate.sources.releases import read_published
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_dataframe,
    write_tables,
)

AS_OF = MID_JUNE_2025.as_of
YEAR_END = date(2024, 12, 31)


def snapshot_at_year_end(sources: Sources):
    """Return customers and subscriptions as of YEAR_END: drop later rows, null later end dates."""
    known_end_date = when(col("end_date") <= YEAR_END, col("end_date"))
    return (
        sources.customers.where(col("signup_date") <= YEAR_END),
        sources.subscriptions.where(col("start_date") <= YEAR_END).withColumn(
            "end_date", known_end_date
        ),
    )


def test_churn_backtest_meets_auc_and_calibration_thresholds(
    spark, larger_tables, tmp_path
):
    scores_df = models.churn_risk(spark, larger_tables, target=str(tmp_path))

    labels_sql = f"""{MONTH_END_CTES}
        SELECT now.month_start AS origin_month, now.customer_id,
               if(origin_month = '2024-12-01', ifnull(later.mrr, 0) <= 0, NULL) AS churned
        FROM account_months AS now LEFT JOIN account_months AS later
            ON later.customer_id = now.customer_id AND later.month_start = '2025-06-01'
        WHERE now.mrr > 0 AND now.month_start IN ('2024-12-01', '2025-06-01')
    """
    assert_matches_sql(scores_df.drop("score"), larger_tables, labels_sql)
    test_pdf = scores_df.where("churned IS NOT NULL").toPandas()
    churned_scores = test_pdf.score[test_pdf.churned].to_numpy()
    retained_scores = test_pdf.score[~test_pdf.churned].to_numpy()
    auc = (np.sign(churned_scores[:, None] - retained_scores).mean() + 1) / 2
    assert auc >= 0.6
    assert abs(test_pdf.score.mean() - test_pdf.churned.mean()) <= 0.03
    metrics = read_published(spark, str(tmp_path), "backtest").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.001)

    sources = Sources.at(spark, larger_tables)
    rescored_df = churn.score_with_saved_model(
        spark, str(tmp_path), sources.customers, sources.subscriptions, AS_OF
    )
    assert_rows_equal(rescored_df, scores_df.where("churned IS NULL"))


def test_churn_features_do_not_leak_future_data(spark, messy_tables):
    sources = Sources.at(spark, messy_tables)
    months = [month_of(YEAR_END)]
    assert_rows_equal(
        churn.build_snapshots(
            sources.customers, sources.subscriptions, AS_OF, months
        ).drop("churned"),
        churn.build_snapshots(*snapshot_at_year_end(sources), AS_OF, months).drop(
            "churned"
        ),
    )


def test_signup_value_model_beats_training_mean_baseline(
    spark, larger_tables, tmp_path
):
    predictions_df = models.signup_value_model(
        spark, larger_tables, target=str(tmp_path)
    )

    actuals_sql = f"""{MONTH_END_CTES}
        SELECT accounts.customer_id,
               if(cohort_month <= '2024-07-01', ifnull(sum(mrr), 0), NULL)::DOUBLE AS actual_revenue
        FROM accounts LEFT JOIN account_months ON account_months.customer_id = accounts.customer_id
            AND datediff('month', cohort_month, month_start) BETWEEN 0 AND 11
        WHERE cohort_month >= '2023-07-01' GROUP BY accounts.customer_id, cohort_month
    """
    assert_matches_sql(
        predictions_df.drop("predicted_revenue"), larger_tables, actuals_sql
    )
    mae = predictions_df.selectExpr(
        "avg(abs(actual_revenue - predicted_revenue))"
    ).first()[0]
    metrics = read_published(spark, str(tmp_path), "test_error").first()
    assert metrics.mean_absolute_error == pytest.approx(mae)
    assert mae <= 0.7 * metrics.error_of_training_mean

    unseen_df = create_dataframe(
        spark, "customers", [(1,), (2, "2030-01-01", "Unheard of", "pigeon", -5)]
    )
    for row in signup_value.predict_with_saved_model(
        spark, str(tmp_path), unseen_df
    ).collect():
        assert 0 <= row.predicted_revenue < float("inf")


def test_customer_clusters_explain_most_variance(spark, sample_tables, tmp_path):
    clusters_df = models.customer_clusters(spark, sample_tables, target=str(tmp_path))

    features_sql = f"""{MONTH_END_CTES}
        SELECT customer_id, arg_max(mrr, month_start)::DOUBLE AS mrr, count(*) AS paying_months,
               arg_max(mrr, month_start) / arg_min(mrr, month_start) AS growth
        FROM account_months WHERE mrr > 0 GROUP BY ALL HAVING max(month_start) = '2025-06-01'
    """
    assert_matches_sql(clusters_df.drop("tier"), sample_tables, features_sql)
    features_pdf = clusters_df.selectExpr(
        "ln(mrr)", "paying_months", "ln(growth)", "tier"
    ).toPandas()
    tiers = features_pdf.pop("tier")
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    squared_errors = (scaled_pdf - scaled_pdf.groupby(tiers).transform("mean")) ** 2
    assert squared_errors.sum().sum() <= 0.5 * (scaled_pdf**2).sum().sum()
    centroids_df = read_published(spark, str(tmp_path), "centres").orderBy("mrr")
    cluster_sizes = [(tier, sum(tiers == tier)) for tier in range(5)]
    assert_rows_equal(
        centroids_df.select("tier", "customers"), cluster_sizes, ordered=True
    )


def test_forecast_backtest_error_is_within_tolerance(spark, larger_tables):
    forecast_df = models.mrr_forecast(spark, larger_tables)
    backtest_df = forecast_df.where(
        "actual_mrr IS NOT NULL AND segment IN ('SMB', 'Mid-Market')"
    )
    wape_df = backtest_df.groupBy("segment").agg(
        expr("sum(abs(forecast_mrr - actual_mrr)) / sum(actual_mrr) AS error")
    )
    assert [row.error <= 0.065 for row in wape_df.collect()] == [True, True]


def test_forecast_covers_all_paying_segments_without_leaking_future_data(
    spark, messy_tables
):
    forecast_df = models.mrr_forecast(spark, messy_tables)

    actuals_sql = f"""{MONTH_END_CTES},
        series AS (
            SELECT month_start, segment, sum(mrr) AS mrr
            FROM account_months LEFT JOIN accounts USING (customer_id) GROUP BY ALL
        ),
        ahead AS (
            SELECT month_start AS origin_month, segment,
                   (month_start + to_months(unnest(range(1, 7))::INT))::DATE AS month_start
            FROM series WHERE mrr > 0 AND month_start IN ('2024-12-01', '2025-06-01')
        )
        SELECT ahead.*,
               if(ahead.month_start <= '2025-06-01', ifnull(mrr, 0), NULL)::DOUBLE AS actual_mrr
        FROM ahead LEFT JOIN series ON series.month_start = ahead.month_start
            AND series.segment IS NOT DISTINCT FROM ahead.segment
    """
    assert_matches_sql(forecast_df.drop("forecast_mrr"), messy_tables, actuals_sql)
    snapshot_forecast_df = forecast.mrr_forecast(
        Sources.at(spark, messy_tables).customers,
        snapshot_at_year_end(Sources.at(spark, messy_tables))[1],
        YEAR_END,
    )
    year_end_filter = "origin_month = '2024-12-01' AND forecast_mrr >= 0"
    assert_rows_equal(
        snapshot_forecast_df.where(year_end_filter).drop("actual_mrr"),
        forecast_df.where("origin_month = '2024-12-01'").drop("actual_mrr"),
    )


def test_forecast_extrapolates_linear_growth(spark):
    start_dates = [
        first_day_of(month_of(AS_OF) - months_ago) for months_ago in range(30)
    ]
    rows = [(i, i, "team", start, None, 10) for i, start in enumerate(start_dates)]
    forecast_df = forecast.mrr_forecast(
        create_dataframe(spark, "customers", []),
        create_dataframe(spark, "subscriptions", rows),
        AS_OF,
    )
    assert_rows_equal(
        forecast_df.select("forecast_mrr"), [(250 + 10 * step,) for step in range(12)]
    )


def test_models_handle_single_new_customer(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        customers=[(1, "2025-06-01")],
        subscriptions=[(1, 1, "team", "2025-06-01", None, 10)],
    )
    assert_rows_equal(
        models.churn_risk(spark, data_dir), [("2025-06-01", 1, None, 0.5)]
    )
    assert_rows_equal(models.signup_value_model(spark, data_dir), [(1, None, 0)])
    assert_rows_equal(models.customer_clusters(spark, data_dir), [(1, 10, 1, 1, 0)])
