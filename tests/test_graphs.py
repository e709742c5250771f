"""Tests for connected components and random walks against brute-force reference implementations."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from millrace.operators import walks
from millrace.operators.components import connected_components
from millrace.plans.leads.queries import lead_conversion_chance, lead_identity_clusters
from millrace.plans.logs.queries import page_visit_rank
from millrace.plans.logs.sql import PAGE_LINKS
from tests import brute_force
from tests.comparing import assert_rows, run_sql


def test_connected_components_handles_chain_star_and_random_edges(table, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rng = Random(3)
    edges = [*pairwise(range(1000)), *((2000, 2000 + spoke) for spoke in range(300))]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)
    ]
    rng.shuffle(edges)
    actual = dict(
        connected_components(table("a int, b int", *edges, (None, 5000))).collect()
    )
    expected = brute_force.components(edges)
    assert actual.keys() == expected.keys()
    assert all(
        actual[node] in members and actual[node] == actual[min(members)]
        for node, members in expected.items()
    )


def test_lead_identity_clusters_match_reference(spark, data_dir):
    leads = brute_force.read_rows(data_dir, "customer_leads")
    lead_counts = Counter(
        (lead["email"], lead["phone1"], lead["phone2"]) for lead in leads
    )
    normalized = {
        text: text.strip(" ").encode().lower().decode()
        for key in lead_counts
        for text in key
    }
    contacts = {
        key: [
            f"{kind}:{normalized[text]}"
            for kind, text in zip("epp", key)
            if normalized[text]
        ]
        for key in lead_counts
    }
    components = brute_force.components(contacts.values())
    cluster_ids = {
        key: min(components[nodes[0]]) for key, nodes in contacts.items() if nodes
    }
    cluster_sizes = Counter(cluster_ids.get(key, key) for key in lead_counts.elements())
    expected = [
        (*key, cluster_ids.get(key), cluster_sizes[cluster_ids.get(key, key)])
        for key in lead_counts
    ]
    assert_rows(lead_identity_clusters(spark, data_dir), expected)


def test_page_rank_matches_reference(spark, data_dir):
    links = run_sql(PAGE_LINKS, data_dir).fetchall()
    links_in, links_out = Counter(), Counter()
    for source, target, weight in links:
        links_out[source] += weight
        links_in[target] += weight
    expected = [
        (page, links_in[page], links_out[page], score)
        for page, score in brute_force.page_rank(links).items()
    ]
    assert_rows(page_visit_rank(spark, data_dir), expected)


def test_hitting_probabilities_raise_if_not_converged_within_max_steps(table):
    chain_df = table(
        "source int, target int, weight int",
        *((node, node + 1, 1) for node in range(50)),
    )
    with pytest.raises(RuntimeError, match="within 10 steps"):
        walks.compute_hitting_probabilities(
            chain_df, goal=50, dead_end=-1, max_steps=10
        )


def test_lead_conversion_probabilities_match_reference(spark, data_dir):
    rows = brute_force.read_rows(data_dir, "lead_reports")
    snapshots = [
        {
            row["lead_id"]: row["status"]
            for row in rows
            if row["pulled_at"] == pulled_at and row["status"] is not None
        }
        for pulled_at in sorted({row["pulled_at"] for row in rows})
    ]
    transitions = [
        (old[lead], new[lead], 1)
        for old, new in pairwise(snapshots)
        for lead in old.keys() & new.keys()
    ]
    statuses = list({status for snapshot in snapshots for status in snapshot.values()})
    probabilities = brute_force.hitting_chances(
        statuses, transitions, "Converted", "Lost"
    )
    expected = [
        (status, sum(edge[0] == status for edge in transitions), probabilities[status])
        for status in statuses
    ]
    assert_rows(lead_conversion_chance(spark, data_dir), expected)
