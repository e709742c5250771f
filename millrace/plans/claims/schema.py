"""Schema and key columns for claim records."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Target schema for all claim files. Dates remain strings in the sender's original format.
CLAIM_SCHEMA = StructType(
    [
        StructField("policy_number", StringType()),
        StructField("months_insured", LongType()),
        StructField("has_claims", BooleanType()),
        StructField("items_insured", LongType()),
        StructField("claim_reference", StringType()),
        StructField("insured_name", StringType()),
        StructField("policy_start_date", StringType()),
        StructField("date_of_loss", StringType()),
        StructField("date_reported", StringType()),
        StructField("claim_status", StringType()),
        StructField("loss_type", StringType()),
        StructField("paid_amount", DoubleType()),
        StructField("reserve_amount", DoubleType()),
        StructField("total_incurred", DoubleType()),
        StructField("claim_propensity", DoubleType()),
        StructField("broker_id", StringType()),
    ]
)
MASTER_COLUMNS = [*CLAIM_SCHEMA.names, "date_loaded"]

POLICY_KEY = ["policy_number"]
CLAIM_KEY = ["policy_number", "claim_reference"]

# Rows with a null claim reference represent policies with no claims.
IS_CLAIM = "claim_reference IS NOT NULL"
