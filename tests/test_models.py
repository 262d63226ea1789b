"""Model tests: deterministic output columns, holdout accuracy and data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import add_months, col, when

from tests import made_up
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    query,
    collect_dicts,
    collect_tuples,
)
from tillhouse.models import clusters, customers, forecast, margins, recommend, sql
from tillhouse.models.forecast import forecast_monthly_sales
from tillhouse.reports.segmentation import customer_measures
from tillhouse.sources.store import Snapshot
from tillhouse.warehouse.star import Warehouse

# Job -> (reference SQL for its deterministic columns, prediction column, prediction upper bound).
MODELS = {
    clusters.cluster_customers: (sql.CUSTOMER_MEASURES, "cluster_id", 4),
    customers.predict_customer_churn: (sql.HOLDOUT_CHURN, "churn_probability", 1),
    customers.predict_customer_value: (
        sql.HOLDOUT_CUSTOMER_SALES,
        "predicted_sales",
        1e12,
    ),
    margins.predict_loss_lines: (sql.HOLDOUT_LINES, "loss_probability", 1),
    forecast_monthly_sales: (sql.HOLDOUT_MARKET_MONTHS, "forecast_sales", 1e12),
}


def as_pandas(result) -> pd.DataFrame:
    """Collect the result into a pandas DataFrame, casting sales columns to float."""
    pdf = pd.DataFrame(collect_dicts(result))
    return pdf.astype({column: float for column in pdf if column.endswith("sales")})


@pytest.mark.parametrize("job", MODELS, ids=lambda job: job.__name__)
def test_rows_match_sql_and_predictions_are_in_range(spark, tables, job):
    statement, prediction_column, upper_bound = MODELS[job]
    result = job(spark, tables).toArrow()
    assert_matches_sql(result, tables, statement, ignore=[prediction_column])
    assert all(
        0 <= value <= upper_bound for value in result[prediction_column].to_pylist()
    )


@pytest.mark.parametrize(
    ("job", "held_out_after", "changes"),
    [
        (
            customers.predict_customer_churn,
            date(2023, 2, 28),
            {"customer_key": 4, "sales": "777"},
        ),
        (
            customers.predict_customer_value,
            date(2023, 2, 28),
            {"customer_key": 4, "sales": "777"},
        ),
        (forecast_monthly_sales, date(2023, 2, 28), {"sales": "777"}),
        (margins.predict_loss_lines, date(2023, 12, 31), {"profit": "-777"}),
    ],
    ids=["churn", "value", "forecast", "loss"],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, awkward, tmp_path, job, held_out_after, changes
):
    modified_tables = made_up.make_edge_case_tables()
    for line in modified_tables["wh_fact"]:
        if line["order_date"] > held_out_after:
            line.update(
                {
                    column: value
                    for column, value in changes.items()
                    if line[column] is not None
                }
            )
    before = job(spark, awkward).toArrow()
    after = job(spark, made_up.write_tables(tmp_path, modified_tables)).toArrow()
    assert_same_rows(after, before, ignore=["churned", "actual_sales", "is_loss"])
    with pytest.raises(AssertionError):
        assert_same_rows(after, before)


def test_clusters_have_lower_inertia_than_single_feature_bins(
    spark, large_sample, tmp_path
):
    clustered_df = clusters.cluster_customers(spark, large_sample, str(tmp_path))
    pdf = as_pandas(clustered_df)
    features = (
        pdf.recency_days,
        np.log1p(pdf.order_count),
        np.log1p(pdf.total_sales.clip(0)),
    )
    points = np.column_stack(
        [(values - values.mean()) / values.std(ddof=0) for values in features]
    )
    centroids = np.array(
        [points[pdf.cluster_id == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    def binned_inertia(feature_index: int) -> float:
        buckets = np.array_split(points[np.argsort(points[:, feature_index])], 5)
        return sum(((bucket - bucket.mean(axis=0)) ** 2).sum() for bucket in buckets)

    assert set(pdf.cluster_id) == set(range(5))
    assert (squared_distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.95
    assert squared_distances[pdf.index, pdf.cluster_id].sum() <= 0.75 * min(
        map(binned_inertia, range(3))
    )

    saved_model_expr = clusters.nearest_cluster(Snapshot(spark, str(tmp_path)))
    features_df = customer_measures(Warehouse.open(spark, large_sample))
    assert_same_rows(
        features_df.withColumn("cluster_id", saved_model_expr), clustered_df
    )


@pytest.mark.parametrize("tables", ["sample", "large_sample"], indirect=True)
def test_churn_model_is_calibrated_and_matches_or_beats_recency_auc(spark, tables):
    pdf = as_pandas(customers.predict_customer_churn(spark, tables))

    def area_under_roc(scores: pd.Series) -> float:
        churn_count = pdf.churned.sum()
        u_statistic = (
            scores.rank()[pdf.churned].sum() - churn_count * (churn_count + 1) / 2
        )
        return u_statistic / (churn_count * (len(pdf) - churn_count))

    assert (
        area_under_roc(pdf.churn_probability) >= area_under_roc(pdf.recency_days) - 0.02
    )
    assert ((pdf.churn_probability - pdf.churned) ** 2).mean() <= 0.8 * pdf.churned.var(
        ddof=0
    )


def test_customer_value_beats_prior_year_baseline(spark, large_sample, tmp_path):
    predictions_df = customers.predict_customer_value(
        spark, large_sample, str(tmp_path)
    )
    pdf = as_pandas(predictions_df)
    mae = (
        pdf[["predicted_sales", "prior_sales"]]
        .sub(pdf.actual_sales, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_sales <= 0.95 * mae.prior_sales
    assert pdf.predicted_sales.sum() == pytest.approx(pdf.actual_sales.sum(), rel=0.25)

    warehouse = Warehouse.open(spark, large_sample)
    snapshots_df = customers.build_customer_snapshots(
        warehouse, add_months(warehouse.last_order_date(), -12)
    )
    saved_model_expr = customers.expected_sales(Snapshot(spark, str(tmp_path)))
    assert_same_rows(
        snapshots_df.withColumn("predicted_sales", saved_model_expr).select(
            predictions_df.columns
        ),
        predictions_df,
    )


def test_customer_models_train_on_two_years_of_history(spark, large_sample, tmp_path):
    warehouse = Warehouse.open(spark, large_sample)
    warehouse.lines_of(2022, 2023).write.parquet(f"{tmp_path}/wh_fact.parquet")
    warehouse.customer.write.parquet(f"{tmp_path}/wh_customer.parquet")
    churn_pdf = as_pandas(customers.predict_customer_churn(spark, str(tmp_path)))
    assert churn_pdf.churn_probability.nunique() > 100
    assert (
        (churn_pdf.churn_probability - churn_pdf.churned) ** 2
    ).mean() < churn_pdf.churned.var(ddof=0)

    model_dir = str(tmp_path / "models")
    value_pdf = as_pandas(
        customers.predict_customer_value(spark, str(tmp_path), model_dir)
    )
    assert Snapshot(spark, model_dir).read(customers.VALUE_MODEL).first().is_trained
    assert value_pdf.predicted_sales.sum() == pytest.approx(
        value_pdf.actual_sales.sum(), rel=0.35
    )


def test_model_without_training_data_is_flagged_untrained(spark, tmp_path, caplog):
    lines = [
        made_up.make_fact_line(1, date(2022, 5, 20)),
        made_up.make_fact_line(2, date(2023, 6, 1)),
    ]
    tables = {"wh_fact": lines, "wh_customer": [made_up.customer(1)]}
    source_dir = made_up.write_tables(tmp_path, tables)
    model_dir = str(tmp_path / "models")
    assert customers.predict_customer_value(spark, source_dir, model_dir).count() == 1
    assert "untrained" in caplog.text
    for name in (customers.CHURN_MODEL, customers.VALUE_MODEL):
        assert not Snapshot(spark, model_dir).read(name).first().is_trained


def test_scoring_uses_same_feature_rounding_as_training(spark, tmp_path):
    training_values = [("0", "5"), ("0.5", "-5")] * 5
    lines = [
        made_up.make_fact_line(key, date(2022, 1, 1), discount=discount, profit=profit)
        for key, (discount, profit) in enumerate(training_values)
    ]
    lines += [made_up.make_fact_line(key, discount=f"0.{key}") for key in (10, 49, 51)]
    source_dir = made_up.write_tables(tmp_path, {"wh_fact": lines})
    scored_df = margins.predict_loss_lines(spark, source_dir, feature_step=0.5)
    probabilities = dict(
        collect_tuples(scored_df.select("fact_key", "loss_probability"))
    )
    assert probabilities[10] < 0.5 < probabilities[49] == probabilities[51]


def test_trend_weight_increases_with_history_length(spark):
    series_df = spark.range(2, 31).selectExpr(
        "id AS market", "explode(sequence(1, id + 1)) AS month"
    )
    observed = when(col("month") <= col("market"), 100.0 + col("month"))
    trend_df = series_df.withColumn("line", forecast._trend_line(observed)).where(
        "month > market"
    )
    market_weights = collect_tuples(
        trend_df.selectExpr("market", "(line - 100) / ((market + 1) / 2) - 1")
    )
    weights = [weight for _, weight in sorted(market_weights)]
    assert all(0 < step < 0.1 for step in np.diff(weights))
    assert dict(market_weights)[forecast.HALF_TREND_MONTHS] == pytest.approx(0.5)


def test_loss_model_beats_discount_only_baseline(spark, large_sample, tmp_path):
    predictions_df = margins.predict_loss_lines(spark, large_sample, str(tmp_path))
    statement = """
        SELECT fact_key, coalesce(discount, -1)::DOUBLE AS discount, profit < 0 AS lost
        FROM wh_fact WHERE sales > 0 AND profit IS NOT NULL
    """
    lines_pdf = as_pandas(query(large_sample, statement))
    scored_pdf = lines_pdf.merge(as_pandas(predictions_df))
    train_pdf = lines_pdf[~lines_pdf.fact_key.isin(scored_pdf.fact_key)]
    baseline_probabilities = scored_pdf.discount.map(
        train_pdf.groupby("discount").lost.mean()
    )
    baseline_brier_score = (
        (baseline_probabilities.fillna(train_pdf.lost.mean()) - scored_pdf.lost) ** 2
    ).mean()
    assert (
        (scored_pdf.loss_probability - scored_pdf.lost) ** 2
    ).mean() <= 0.85 * baseline_brier_score

    holdout_df = Warehouse.open(spark, large_sample).fact.join(
        predictions_df, "fact_key", "left_semi"
    )
    rescored_df = margins.score_lines(
        Snapshot(spark, str(tmp_path)), holdout_df.drop("profit")
    )
    assert_same_rows(
        rescored_df.select("fact_key", "loss_probability"),
        predictions_df.drop("is_loss"),
    )


def test_forecast_error_is_within_tolerance_of_prior_year_baseline(spark, large_sample):
    pdf = as_pandas(forecast_monthly_sales(spark, large_sample))
    errors = pdf.filter(like="_sales").sub(pdf.actual_sales, axis=0).abs().sum()
    assert errors.forecast_sales <= 1.15 * errors.year_before_sales
    assert not np.isclose(pdf.forecast_sales, pdf.year_before_sales).any()


def test_forecast_extrapolates_trend_and_seasonality(spark, tmp_path):
    order_dates = [date(2019 + month // 12, month % 12 + 1, 15) for month in range(60)]
    lines = [
        made_up.make_fact_line(
            key,
            order_date,
            sales=(1_000 + 20 * key) * (2 if order_date.month == 11 else 1),
        )
        for key, order_date in enumerate(order_dates)
    ]
    source_dir = made_up.write_tables(
        tmp_path, {"wh_fact": lines, "wh_location": [made_up.location(1)]}
    )
    pdf = as_pandas(forecast_monthly_sales(spark, source_dir))
    assert list(pdf.forecast_sales) == pytest.approx(list(pdf.actual_sales), rel=0.15)


def test_recommendations_match_brute_force_scoring(spark, tables, monkeypatch):
    # Use small candidate chunks so some customers read only the first and others read several.
    monkeypatch.setattr(recommend, "STRETCH", 6)
    recommendations = recommend.recommend_products(spark, tables, offers=3).toArrow()

    scores = defaultdict(dict)
    for customer, product, score in collect_tuples(query(tables, sql.PRODUCT_SCORES)):
        scores[customer][product] = score
    recommended_products = defaultdict(list)
    for customer, rank, product, _, score in sorted(collect_tuples(recommendations)):
        recommended_products[customer].append(product)
        assert rank == len(set(recommended_products[customer]))
        assert score == pytest.approx(scores[customer][product])
    for customer, product_scores in scores.items():
        top_scores = sorted(product_scores.values(), reverse=True)[:3]
        assert [
            product_scores[product] for product in recommended_products[customer]
        ] == pytest.approx(top_scores)


def test_recommendations_beat_best_seller_baseline(spark, large_sample):
    warehouse = Warehouse.open(spark, large_sample)
    cutoff = date(2023, 1, 1)
    train_df = warehouse.fact.where(col("order_date") < cutoff)
    train_warehouse = Warehouse(
        lambda name: train_df if name == "wh_fact" else warehouse.read(name)
    )
    recommendations = collect_tuples(
        recommend.recommendations(train_warehouse).select("customer_id", "product_id")
    )

    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    statement = """
        SELECT customer_id, product_id, order_date
        FROM wh_fact NATURAL JOIN wh_customer NATURAL JOIN wh_product WHERE quantity > 0
    """
    for customer, product, order_date in collect_tuples(query(large_sample, statement)):
        (train_purchases if order_date < cutoff else holdout_purchases)[customer].add(
            product
        )
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            purchased.intersection(
                [p for p in best_sellers if p not in train_purchases[customer]][:10]
            )
        )
        for customer, purchased in holdout_purchases.items()
    )
    assert (
        sum(
            product in holdout_purchases[customer]
            for customer, product in recommendations
        )
        > 1.05 * baseline_hits
    )
