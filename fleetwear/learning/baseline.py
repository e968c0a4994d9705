"""Binary logistic regression for any failure, used as an interpretable baseline for the boosted trees."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fleetwear.functions.values import nan_to_null
from fleetwear.learning.classifier import labelled
from fleetwear.schemas import NO_FAILURE
from fleetwear.sources.tables import small_table

_ODDS_RATIOS_SCHEMA = "term string, odds_ratio double"


def fit_odds_ratios(
    train_df: DataFrame, predictors: Sequence[str], l2_penalty: float = 0.005
) -> DataFrame:
    """Fit a logistic regression and return each predictor's odds ratio for failure, per standard deviation.

    Missing values are imputed with the predictor's mean. The fit minimizes the mean log loss plus `l2_penalty`
    times the sum of squared weights. The last term, 'intercept', is not regularized and gives the odds with all
    predictors at their mean. All ratios are null unless the training data contains both classes.
    """
    spark = train_df.sparkSession
    terms = [*predictors, "intercept"]
    label_col = (col("failure") != NO_FAILURE).cast("double").alias("label")
    labeled_df = labelled(train_df).select(
        label_col, *[nan_to_null(name).alias(name) for name in predictors]
    )
    summary = labeled_df.selectExpr(
        "min(label) < max(label) AS has_both",
        f"array({', '.join(f'coalesce(avg({name}), 0)' for name in predictors)}) AS means",
        f"array({', '.join(f'coalesce(stddev_samp({name}), 0)' for name in predictors)}) AS deviations",
    ).first()
    if not summary.has_both:
        return small_table(spark, [(term, None) for term in terms], _ODDS_RATIOS_SCHEMA)

    z_score_exprs = [
        f"coalesce(({name} - {mean!r}D) / {stddev!r}D, 0D)" if stddev else "0D"
        for name, mean, stddev in zip(predictors, summary.means, summary.deviations)
    ]
    scaled_df = labeled_df.select(
        "label",
        array_to_vector(expr(f"array({', '.join(z_score_exprs)})")).alias("features"),
    )
    # MLlib's L2 penalty is regParam / 2 times the sum of squared weights.
    model = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, tol=1e-14, maxIter=1000
    ).fit(scaled_df)
    weights = [*model.coefficients.toArray(), model.intercept]
    return small_table(
        spark,
        [(term, math.exp(weight)) for term, weight in zip(terms, weights)],
        _ODDS_RATIOS_SCHEMA,
    )
