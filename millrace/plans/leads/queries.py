"""Queries on the lead list ``customer_leads`` and the weekly snapshots in ``lead_reports``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from millrace.operators.ordering import top_rows
from millrace.plans.leads.identity import cluster_leads
from millrace.plans.leads.statuses import (
    PULLED_AT,
    compute_conversion_probabilities,
    count_transitions,
)
from millrace.sources.tables import load_table


def lead_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leads added, removed, unchanged or changed between snapshots, to explain the status count deltas."""
    return count_transitions(load_table(spark, data_dir, "lead_reports"))


def lead_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a lead in each status eventually converts."""
    return compute_conversion_probabilities(load_table(spark, data_dir, "lead_reports"))


def lead_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lead records by shared email addresses and phone numbers."""
    return cluster_leads(load_table(spark, data_dir, "customer_leads"))


def top_leads_preview(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` leads by deal value as a preview of the table."""
    tiebreak_cols = ["email", "last_name", "first_name", "company_name"]
    leads = load_table(spark, data_dir, "customer_leads").select(
        "deal_value", *tiebreak_cols
    )
    return top_rows(leads, [desc("deal_value"), *tiebreak_cols], count)
