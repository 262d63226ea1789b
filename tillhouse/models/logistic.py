"""Logistic regression, trained with MLlib and stored as a table of coefficients."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from tillhouse.operators.frames import create_small_df

log = logging.getLogger(__name__)

INTERCEPT = "intercept"
# A small L2 penalty keeps the coefficients finite when the classes are linearly separable.
RIDGE = 1e-4


def fit(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, weight: Column
) -> DataFrame:
    """Fit the boolean ``label_col`` and return (``feature``, ``coefficient``, ``is_trained``) rows.

    ``df`` is scanned several times. Training requires both classes; otherwise a warning is
    logged and an intercept-only model is returned with ``is_trained`` set to false.
    """
    feature_array = array(*(col(name).cast("double") for name in feature_cols))
    train_df = df.select(
        array_to_vector(feature_array).alias("features"),
        col(label_col).cast("double").alias("label"),
        weight.cast("double").alias("weight"),
    )
    weight_by_label = dict(train_df.groupBy("label").sum("weight").collect())
    is_trained = len(weight_by_label) == 2
    if is_trained:
        model = LogisticRegression(weightCol="weight", regParam=RIDGE, tol=1e-5).fit(
            train_df
        )
        terms = [
            (INTERCEPT, model.intercept),
            *zip(feature_cols, map(float, model.coefficients), strict=True),
        ]
    else:
        log.warning(
            "the model of %s is untrained: its examples lack one outcome or both",
            label_col,
        )
        terms = [
            (
                INTERCEPT,
                math.log(
                    (weight_by_label.get(1.0, 0) + 1)
                    / (weight_by_label.get(0.0, 0) + 1)
                ),
            )
        ]
    schema = "feature string, coefficient double, is_trained boolean"
    return create_small_df(
        df.sparkSession, [(*term, is_trained) for term in terms], schema
    )


def probability(coefficients: DataFrame) -> Column:
    """Return the predicted probability for rows that have the model's feature columns."""
    terms = dict(coefficients.select("feature", "coefficient").collect())
    intercept = lit(terms.pop(INTERCEPT))
    log_odds = sum(
        (col(name) * coefficient for name, coefficient in terms.items()), intercept
    )
    return 1 / (1 + exp(-log_odds))
