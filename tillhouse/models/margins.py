"""Margin-on-discount regression per sub-category, and a classifier for loss-making order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    rint,
    struct,
    trunc,
    try_divide,
    when,
)

from tillhouse.functions.amounts import zero_if_null
from tillhouse.models import logistic
from tillhouse.operators.frames import materialize, alias_columns
from tillhouse.operators.joins import lookup_join, aggregate_star_join
from tillhouse.reports.products import margin_moments
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Load, Snapshot
from tillhouse.warehouse.star import Warehouse, open_derived_load

LOSS_MODEL = "loss_model"
LINE_MEANS = "line_means"
PRODUCT_COSTS = "product_costs"
LOCATION_COSTS = "place_costs"
LOSS_FEATURES = ("shortfall", "place_cost", "discount_or_mean", "lacks_discount")
# Prior weights, in order lines, for smoothing the mean cost of a product or country.
PRODUCT_PRIOR_LINES = 2
LOCATION_PRIOR_LINES = 500
SLOPE_EPSILON = 1e-9


def fit_discount_margin(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Regress margin on discount per sub-category and compute the break-even discount.

    The least-squares fit takes a single aggregation pass. It is null if the discount is constant.
    """
    moments = margin_moments(
        Warehouse.open(spark, warehouse_dir), "category", "sub_category"
    )
    is_constant_margin = col("margin_variance") == 0
    covariance = when(is_constant_margin, 0.0).otherwise(col("covariance"))
    slope = try_divide(covariance, "discount_variance")
    intercept = col("avg_margin") - slope * col("avg_discount")
    r_squared = try_divide(slope * covariance, "margin_variance")
    fit_columns = {
        "intercept": intercept,
        "slope": slope,
        "r_squared": when(r_squared > 1, 1.0).otherwise(r_squared),
        "break_even_discount": when(slope < -SLOPE_EPSILON, -intercept / slope),
    }
    return moments.select(
        "category", "sub_category", "line_count", *alias_columns(fit_columns)
    )


def predict_loss_lines(
    spark: SparkSession,
    warehouse_dir: str,
    model_dir: str | None = None,
    feature_step: float = 0.01,
    max_cost: float = 3.0,
) -> DataFrame:
    """Train a loss classifier on earlier years, save it, and score the latest year's order lines.

    Features are rounded to multiples of ``feature_step`` in both training and scoring, so the fit
    can run on counts of identical rows. A line's cost is clipped at ``max_cost`` times its list
    price, so a single profit outlier cannot skew a product's mean cost.
    """
    job = f"loss-model-{feature_step}-{max_cost}"
    load, warehouse = open_derived_load(spark, warehouse_dir, model_dir, job)
    lines = warehouse.fact.filter((col("sales") > 0) & isnotnull("profit"))
    lines = lines.withColumn("is_loss", col("profit") < 0)
    (holdout_start,) = lines.agg(trunc(F.max("order_date"), "year")).first()
    train_df = lines.filter(col("order_date") < lit(holdout_start))
    train_loss_model(load, train_df, warehouse, feature_step, max_cost)
    load.commit()
    scored = score_lines(load, lines.filter(col("order_date") >= lit(holdout_start)))
    return scored.select("fact_key", "is_loss", "loss_probability")


def train_loss_model(
    load: Load,
    lines: DataFrame,
    warehouse: Warehouse,
    feature_step: float,
    max_cost: float,
) -> None:
    """Train the ``is_loss`` model and write its cost lookup tables and coefficients.

    A line's ratio of cost to list price is derived from its margin and discount. The line makes
    a loss if that ratio exceeds ``1 - discount``, so their expected difference (``shortfall``)
    is the main feature of the logistic regression.
    """
    net_price_ratio = 1 - col("discount").cast("double")
    cost_ratio = (
        1 - col("profit").cast("double") / col("sales").cast("double")
    ) * net_price_ratio
    clipped_cost = least(greatest(cost_ratio, lit(0.0)), lit(float(max_cost)))
    lines = lines.withColumn("cost", when(net_price_ratio > 0, clipped_cost))

    mean_cols = (
        zero_if_null(avg(name)).cast("double").alias(name)
        for name in ("cost", "discount")
    )
    step_col = lit(float(feature_step)).alias("feature_step")
    mean_cost = (
        load.write(LINE_MEANS, lambda: lines.agg(*mean_cols, step_col)).first().cost
    )
    run_concurrently(
        load.spark,
        lambda: load.write(
            PRODUCT_COSTS, lambda: _compute_product_costs(lines, warehouse, mean_cost)
        ),
        lambda: load.write(
            LOCATION_COSTS, lambda: _compute_location_costs(lines, warehouse, mean_cost)
        ),
    )

    def fit_coefficients() -> DataFrame:
        # Pre-aggregate identical rows into counts so the solver never rescans the fact table.
        features_df = _with_features(load, lines, own_cost=col("cost"))
        weighted_rows = features_df.groupBy("is_loss", *LOSS_FEATURES).count()
        return logistic.fit(
            materialize(weighted_rows), LOSS_FEATURES, "is_loss", weight=col("count")
        )

    load.write(LOSS_MODEL, fit_coefficients)


def score_lines(model: Snapshot, lines: DataFrame) -> DataFrame:
    """Add a saved model's ``loss_probability`` from each line's product, location and discount."""
    features_df = _with_features(model, lines, own_cost=lit(None).cast("double"))
    probability = logistic.probability(model.read(LOSS_MODEL))
    return features_df.select(*lines.columns, probability.alias("loss_probability"))


def _cost_aggregates() -> dict[str, Column]:
    return {"cost_sum": F.sum("cost"), "cost_lines": count("cost")}


def _smoothed_mean_cost(
    prior: Column | float, prior_weight: int, own_cost: Column | None = None
) -> Column:
    """Return ``cost_sum / cost_lines`` smoothed toward ``prior``, excluding any ``own_cost``."""
    cost_sum = zero_if_null("cost_sum")
    line_count = zero_if_null("cost_lines")
    if own_cost is not None:
        cost_sum = cost_sum - zero_if_null(own_cost)
        line_count = line_count - own_cost.isNotNull().cast("int")
    return (cost_sum + prior * prior_weight) / (line_count + prior_weight)


def _compute_product_costs(
    lines: DataFrame, warehouse: Warehouse, mean_cost: float
) -> DataFrame:
    """Aggregate costs per product, with its sub-category's smoothed mean cost as the prior."""
    product_totals = lines.groupBy("product_key").agg(
        *alias_columns(_cost_aggregates())
    )
    sub_category = struct("category", "sub_category").alias("shelf")
    products = materialize(
        warehouse.product.select("product_key", sub_category).join(
            product_totals, "product_key", "full"
        )
    )
    sub_category_totals = products.groupBy("shelf").agg(
        *(F.sum(name).alias(name) for name in _cost_aggregates())
    )
    priors = sub_category_totals.select(
        "shelf", _smoothed_mean_cost(mean_cost, PRODUCT_PRIOR_LINES).alias("prior_cost")
    )
    return lookup_join(products, {"shelf": priors}, "left").drop("shelf")


def _compute_location_costs(
    lines: DataFrame, warehouse: Warehouse, mean_cost: float
) -> DataFrame:
    """Compute, per location, its country's smoothed mean cost minus the global mean."""
    dimensions = warehouse.attributes("country")
    country_totals = aggregate_star_join(
        lines, dimensions, ["country"], _cost_aggregates()
    )
    excess_cost = (
        _smoothed_mean_cost(mean_cost, LOCATION_PRIOR_LINES) - mean_cost
    ).alias("place_cost")
    return (
        dimensions["location_key"]
        .join(country_totals, "country")
        .select("location_key", excess_cost)
    )


def _with_features(model: Snapshot, lines: DataFrame, own_cost: Column) -> DataFrame:
    """Add the feature columns. In training, ``own_cost`` gives a leave-one-out product mean."""
    means = model.read(LINE_MEANS).first()
    lookups = {
        "product_key": model.read(PRODUCT_COSTS),
        "location_key": model.read(LOCATION_COSTS),
    }
    expected_cost = _smoothed_mean_cost(
        coalesce("prior_cost", lit(means.cost)), PRODUCT_PRIOR_LINES, own_cost
    )
    discount = coalesce(col("discount").cast("double"), lit(means.discount))
    features = (
        expected_cost - (1 - discount),
        zero_if_null("place_cost"),
        discount,
        isnull("discount").cast("double"),
    )
    rounded = (
        rint(feature / means.feature_step) * means.feature_step for feature in features
    )
    return lookup_join(lines, lookups, "left").withColumns(
        dict(zip(LOSS_FEATURES, rounded, strict=True))
    )
