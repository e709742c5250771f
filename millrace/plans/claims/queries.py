"""Queries on the ``claim_mails`` inbox, the ``claim_history`` master table and the ``policy_dim`` dimension table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.columns import (
    drop_matching,
    fill_by_type,
    rename_columns,
    union_by_name,
)
from millrace.operators.csv_text import infer_types
from millrace.operators.joins import audit_overrides
from millrace.plans.claims.likelihood import score_policies
from millrace.plans.claims.schema import CLAIM_KEY, IS_CLAIM, POLICY_KEY
from millrace.sources.tables import load_table
from millrace.storage.scratch import new_scratch_path
from millrace.storage.tables import VersionedTable

# Default reporting date. Queries never read the system clock.
REPORT_DATE = date(2025, 7, 15)


def _load_claim_mails(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "claim_mails", spread=True)


def _load_claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "claim_history")


def _load_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "policy_dim")


def policy_override_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the policy table confirms, fills or overrides a claim's value in each shared column."""
    return audit_overrides(
        _load_claim_history(spark, data_dir).filter(IS_CLAIM),
        _load_policies(spark, data_dir),
        POLICY_KEY,
    )


def select_columns_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master table without date or insured-detail columns, with null amounts and flags filled."""
    return (
        _load_claim_history(spark, data_dir)
        .transform(drop_matching, "^date_|_date$|insured")
        .transform(fill_by_type, {"double": 0, "boolean": False})
        .transform(
            rename_columns, {"claim_reference": "claim_id", "claim_status": "status"}
        )
    )


def claim_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each policy's claim probability from the months and items insured."""
    return score_policies(_load_claim_history(spark, data_dir))
