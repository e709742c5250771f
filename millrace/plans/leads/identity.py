"""Entity resolution: find the lead records that belong to the same person or company."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    coalesce,
    concat,
    explode,
    expr,
    get,
    lit,
)

from millrace.functions.text import ascii_lower
from millrace.operators.components import connected_components
from millrace.operators.skew import salted_join
from millrace.storage.scratch import materialize

# Prefixes prevent collisions between emails and phone numbers while letting the two phone columns match each other.
CONTACT_PREFIXES = {"email": "e:", "phone1": "p:", "phone2": "p:"}


def cluster_leads(leads: DataFrame) -> DataFrame:
    """Return each distinct set of contact details with its ``cluster_id`` and ``cluster_size`` in rows.

    Records that share a contact key, directly or transitively, form a cluster whose ID is its smallest
    key. To avoid pairwise comparison, the graph only connects the contact keys within each record,
    so a switchboard number shared by a million records is one node with two million edges.
    """
    contact_keys = array_sort(
        array_compact(array(*map(_build_contact_key, CONTACT_PREFIXES)))
    )
    contacts = (
        leads.groupBy(*CONTACT_PREFIXES).count().withColumn("contacts", contact_keys)
    )
    contacts = materialize(contacts.withColumn("node", get("contacts", 0)))

    edges = contacts.select("node", explode("contacts").alias("other")).filter(
        "node != other"
    )
    labeled_contacts = salted_join(
        contacts.drop("contacts"), connected_components(edges), ["node"], "left"
    )
    labeled_contacts = materialize(
        labeled_contacts.withColumn("component", coalesce("component", "node"))
    )

    clusters = (
        labeled_contacts.filter("node IS NOT NULL")
        .groupBy("component")
        .agg(F.min("node").alias("cluster_id"), F.sum("count").alias("total"))
    )
    return salted_join(labeled_contacts, clusters, ["component"], "left").selectExpr(
        *CONTACT_PREFIXES, "cluster_id", "coalesce(total, count) AS cluster_size"
    )


def _build_contact_key(column: str) -> Column:
    return concat(
        lit(CONTACT_PREFIXES[column]), ascii_lower(expr(f"nullif(trim({column}), '')"))
    )
