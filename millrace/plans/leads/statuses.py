"""Analyze lead status transitions from full report snapshots that have one row per lead."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from millrace.operators.changes import successive_pairs
from millrace.operators.walks import compute_hitting_probabilities
from millrace.storage.scratch import materialize

PULLED_AT = "pulled_at"
WON, LOST = "Converted", "Lost"


def count_transitions(reports: DataFrame) -> DataFrame:
    """Count added, removed, unchanged and changed leads by old and new status, for each snapshot after the first."""
    status_pairs = _pair_consecutive_statuses(reports).filter(
        col(PULLED_AT) > reports.agg(F.min(PULLED_AT)).scalar()
    )
    transitions = status_pairs.selectExpr(
        PULLED_AT,
        """CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed'
                WHEN before = after THEN 'stayed' ELSE 'moved' END AS movement""",
        "before.status AS from_status",
        "after.status AS to_status",
    )
    return transitions.groupBy(*transitions.columns).agg(count("*").alias("lead_count"))


def compute_conversion_probabilities(reports: DataFrame) -> DataFrame:
    """Compute the probability of conversion before loss per status, assuming the observed transition rates hold."""
    status_pairs = _pair_consecutive_statuses(reports)
    edges = materialize(
        status_pairs.groupBy("before.status", "after.status")
        .count()
        .toDF("source", "target", "weight")
    )
    endpoints = edges.selectExpr(
        "stack(2, source, IF(target IS NULL, 0, weight), target, 0L) AS (status, moves)"
    )
    statuses = (
        endpoints.dropna().groupBy("status").agg(F.sum("moves").alias("move_count"))
    )
    probabilities = compute_hitting_probabilities(edges.dropna(), WON, LOST).toDF(
        "status", "conversion_chance"
    )
    return statuses.join(probabilities, "status", "left").fillna(
        {"conversion_chance": 0.0}
    )


def _pair_consecutive_statuses(reports: DataFrame) -> DataFrame:
    return successive_pairs(
        reports.select("lead_id", PULLED_AT, "status"), ["lead_id"], PULLED_AT
    )
