"""Streaming jobs that ingest claim emails and enrich claim loads."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from millrace.frames import create_empty_df
from millrace.operators.merge import find_new_rows
from millrace.plans.claims.intake import consolidate
from millrace.plans.claims.master import EnrichedClaims, enrich
from millrace.plans.claims.schema import CLAIM_KEY
from millrace.storage.scratch import materialize
from millrace.storage.tables import HistoryTable
from millrace.streaming.batches import append_batches, run_batches


def ingest_claim_mail(
    spark: SparkSession, *, mail_stream: DataFrame, tables_dir: str
) -> DataFrame:
    """Ingest unread emails into daily loads, keeping the first record per claim and day. Emails must arrive in order."""
    table = HistoryTable(spark, tables_dir, "daily_claim_loads")

    def consolidate_by_day(emails_df: DataFrame) -> DataFrame:
        return consolidate(emails_df, expr("date(received_at)"))

    def find_new_claims(emails_df: DataFrame) -> DataFrame:
        claims_df = consolidate_by_day(emails_df)
        stored_df = table.read()
        if stored_df is not None:
            # Duplicates can only occur on this batch's load dates, so the scan can skip files from earlier dates.
            claims_df = materialize(claims_df)
            stored_df = stored_df.filter(
                col("date_loaded") >= claims_df.agg(F.min("date_loaded")).first()[0]
            )
        return find_new_rows(claims_df, stored_df, ["date_loaded", *CLAIM_KEY])

    append_batches(mail_stream.filter("NOT seen"), table, find_new_claims)
    return table.read() or consolidate_by_day(
        create_empty_df(spark, mail_stream.schema)
    )


def refresh_enriched_claims(
    spark: SparkSession,
    *,
    claim_stream: DataFrame,
    read_policies: Callable[[], DataFrame],
    tables_dir: str
) -> DataFrame:
    """Append each load to the master table and keep all claims enriched with current policy data.

    Each batch enriches its new claims and re-enriches only the existing claims whose policy changed.
    """
    view = EnrichedClaims(spark, tables_dir)
    run_batches(
        claim_stream,
        view.facts.root,
        lambda claims_df, batch_id: view.refresh(claims_df, read_policies(), batch_id),
    )
    return view.current() or enrich(
        create_empty_df(spark, claim_stream.schema), read_policies()
    )
