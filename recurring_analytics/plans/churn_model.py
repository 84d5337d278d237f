"""A churn model on the monthly engagement features.

A logistic regression learns from complete months which customer months ended
with a cancellation, and gives every customer month its probability.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurring_analytics import DEFAULT_AS_OF
from recurring_analytics.functions.dates import first_of_month
from recurring_analytics.plans import jobs
from recurring_analytics.sources.warehouse import checkpoint_base

FEATURES = ("total_login_events", "total_feature_actions", "support_tickets")

#: Weight of the sum of squared weights beside the mean log loss.
PENALTY = 0.005


def fit_and_score(examples: DataFrame, training: F.Column, label: str, features: tuple[str, ...], penalty: float = PENALTY) -> DataFrame:
    """Add ``churn_probability`` to ``examples``, learnt from those where ``training`` holds.

    Features are scaled to mean 0 and standard deviation 1 over the training
    rows, and one that is constant there is not used. The loss is the mean log
    loss plus ``penalty`` times the sum of squared weights, without the
    intercept. With only one label in training, that label is the probability
    everywhere; without training rows there are no results. ``examples`` is read
    several times and should be stored.
    """
    train = examples.where(training)
    moments = [f(c).alias(f"{name}_{c}") for c in features for name, f in (("mean", F.avg), ("sd", F.stddev_samp))]
    seen = train.agg(F.count(F.lit(1)).alias("n"), F.min(label).alias("low"), F.max(label).alias("high"), *moments).first()
    if not seen["n"]:
        return examples.withColumn("churn_probability", F.lit(0.0)).limit(0)
    if seen["low"] == seen["high"]:
        return examples.withColumn("churn_probability", F.lit(float(seen["low"])))
    scaled = {c: (F.col(c) - seen[f"mean_{c}"]) / seen[f"sd_{c}"] for c in features if seen[f"sd_{c}"]}
    if scaled:
        table = VectorAssembler(inputCols=list(scaled), outputCol="features").transform(
            train.select(F.col(label).cast("double").alias("label"), *(x.alias(c) for c, x in scaled.items()))
        )
        # Spark halves the penalty on squared weights.
        learner = LogisticRegression(regParam=2 * penalty, elasticNetParam=0.0, standardization=False, tol=1e-14, maxIter=500)
        model = learner.fit(table)
        intercept, weights = float(model.intercept), [float(w) for w in model.coefficients]
    else:
        share = train.agg(F.avg(label)).first()[0]
        intercept, weights = math.log(share / (1 - share)), []
    score = sum((w * x for w, x in zip(weights, scaled.values())), F.lit(intercept))
    return examples.withColumn("churn_probability", 1 / (1 + F.exp(-score)))


def churn_model(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Churn probability of every customer month, learnt from the months before that of ``as_of``.

    The features are the logarithms of a customer's events, feature actions and
    support tickets in the month; the label is whether one of their
    subscriptions was cancelled in it.
    """
    months = jobs.usage_signals_per_customer(spark, tables_dir).where("month_date is not null")
    counts = (F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")).alias(c) for c in FEATURES)
    checkpoint_base(spark)
    examples = months.select("customer_id", "month_date", "is_churned_this_month", *counts).checkpoint()
    before = F.col("month_date") < F.lit(first_of_month(as_of))
    return fit_and_score(examples, before, "is_churned_this_month", FEATURES).drop(*FEATURES)
