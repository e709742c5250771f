"""Model each policy's claim probability to cross-check the scores supplied by senders."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit

from millrace.operators.dedup import first_per_key
from millrace.plans.claims.master import newest_first
from millrace.plans.claims.schema import POLICY_KEY
from millrace.storage.scratch import materialize

FEATURES = ["months_insured", "items_insured"]
# Deterministically hold out 20 percent of the policies as a test set.
IS_HOLDOUT = "right(policy_number, 1) IN ('0', '5')"


def score_policies(master_df: DataFrame) -> DataFrame:
    """Score each policy's latest complete record, adding the ``held_out`` flag and predicted ``claim_chance``."""
    complete_df = master_df.select(
        *POLICY_KEY, "has_claims", *FEATURES, "date_loaded", "row_id"
    ).dropna()
    latest_df = first_per_key(complete_df, POLICY_KEY, newest_first())
    policies_df = materialize(
        latest_df.selectExpr(
            *POLICY_KEY, "has_claims", *FEATURES, f"{IS_HOLDOUT} AS held_out"
        )
    )
    return policies_df.withColumn(
        "claim_chance", fit_claim_model(policies_df.filter("NOT held_out"))
    ).drop(*FEATURES)


def fit_claim_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression over the features.

    Policies with identical features and label are first aggregated into one weighted row to keep iterations cheap.
    """
    weighted_df = materialize(
        train_df.groupBy(*FEATURES, expr("double(has_claims) AS label")).count()
    )
    if weighted_df.isEmpty():
        return lit(0.5)
    features_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        weighted_df
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4).fit(features_df)
    coefficients = model.coefficients.toArray().tolist()
    log_odds = sum(
        (col(name) * coef for name, coef in zip(FEATURES, coefficients)),
        lit(model.intercept),
    )
    return 1 / (1 + exp(-log_odds))
