"""Single-node reference implementations for results that cannot be expressed in SQL."""

import csv
import email
import email.policy
import io
import re
from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from millrace.plans.claims.schema import CLAIM_SCHEMA

CLAIM_TYPES = {field.name: field.dataType.simpleString() for field in CLAIM_SCHEMA}


@dataclass
class ClaimFile:
    """A claim CSV attachment. Each record maps column names to non-empty string values."""

    mail_id: int
    received_at: datetime
    file_no: int
    name: str
    header: list[str]
    records: list[dict[str, str]]


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a Parquet table."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def parse_csv(text: str) -> tuple[list[str], list[dict[str, str]]]:
    """Parse CSV text into a header and a list of records."""
    header, *records = [
        fields
        for fields in csv.reader(io.StringIO(text.lstrip("\ufeff"), newline=""))
        if fields
    ]
    return header, [
        {name: value for name, value in zip(header, fields) if value}
        for fields in records
    ]


def parse_value(text: str | None, data_type: str) -> object:
    """Parse a CSV field as the given type, returning None if it is invalid."""
    if text is None or data_type == "string":
        return text
    text = text.strip(" ")
    if data_type == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    if data_type == "bigint":
        return (
            int(text)
            if re.fullmatch(r"-?[0-9]+", text) and -(2**63) <= int(text) < 2**63
            else None
        )
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def conform_record(
    record: dict[str, str], column_types: dict[str, str] = CLAIM_TYPES
) -> dict:
    """Project a record onto the given columns and cast each value to its type."""
    return {
        name: parse_value(record.get(name), data_type)
        for name, data_type in column_types.items()
    }


def filter_unread_mails(mails: list[dict], run_date: date) -> list[dict]:
    """Return unread emails received within the 200-day lookback window ending on the run date."""
    return [
        m
        for m in mails
        if not m["seen"]
        and run_date - timedelta(200) <= m["received_at"].date() <= run_date
    ]


def extract_claim_files(mails: list[dict]) -> Iterator[ClaimFile]:
    """Yield the claim attachments from the emails in arrival order."""
    for mail in sorted(mails, key=lambda mail: (mail["received_at"], mail["mail_id"])):
        message = email.message_from_bytes(
            mail["raw_message"], policy=email.policy.default
        )
        attachments = [
            part
            for part in message.walk()
            if message.is_multipart() and part.is_attachment()
        ]
        claim_parts = [
            part
            for part in attachments
            if re.fullmatch(r"TPA_Claim_Data.*\.csv", part.get_filename(""))
        ]
        for file_no, part in enumerate(claim_parts, 1):
            header, records = parse_csv(part.get_payload(decode=True).decode())
            yield ClaimFile(
                mail["mail_id"],
                mail["received_at"],
                file_no,
                part.get_filename(),
                header,
                records,
            )


def deduplicate_claims(
    mails: list[dict], get_load_date: Callable[[ClaimFile], date]
) -> list[dict]:
    """Keep the first record for each load date, policy number and claim reference."""
    first_by_key = {}
    for file in extract_claim_files(mails):
        for record in file.records:
            row = {**conform_record(record), "date_loaded": get_load_date(file)}
            first_by_key.setdefault(
                (row["date_loaded"], row["policy_number"], row["claim_reference"]), row
            )
    return list(first_by_key.values())


def build_warehouse_claims(data_dir: str, run_dates: list[date]) -> Iterator[tuple]:
    """Ingest emails on each run date, then yield enriched claims with open, recent and high-value flags."""
    claims = [
        {name: row[name] for name in row if name != "row_id"}
        for row in read_rows(data_dir, "claim_history")
    ]
    pending_mails, policies = read_rows(data_dir, "claim_mails"), read_rows(
        data_dir, "policy_dim"
    )
    for run_date in run_dates:
        batch = filter_unread_mails(pending_mails, run_date)
        pending_mails = [mail for mail in pending_mails if mail not in batch]
        claims += deduplicate_claims(batch, lambda file, load_date=run_date: load_date)
    for claim in (row for row in claims if row["claim_reference"] is not None):
        matches = [
            policy
            for policy in policies
            if policy["policy_number"] == claim["policy_number"] is not None
        ]
        for policy in matches or [{}]:
            row = {
                **claim,
                **{name: value for name, value in policy.items() if value is not None},
            }
            row["has_claims"] = (
                None if row["has_claims"] is None else bool(row["has_claims"])
            )
            is_recent = (
                _try_parse_date(row["date_reported"]) or date.min
            ) >= run_dates[-1] - timedelta(90)
            yield *row.values(), row["claim_status"] == "Open", is_recent, (
                row["paid_amount"] or 0
            ) > 10_000


def visitors(data_dir: str) -> Iterator[tuple]:
    """Yield the expected published records for all visitor sheet exports."""
    column_types = dict.fromkeys(
        "visited_at full_name email company team_size wants_demo comments".split(),
        "string",
    )
    column_types.update(team_size="bigint", wants_demo="boolean")
    for sheet in read_rows(data_dir, "sheet_exports"):
        for record in parse_csv(sheet["csv_text"])[1]:
            yield sheet["export_id"], *conform_record(record, column_types).values()


def _try_parse_date(text: str | None) -> date | None:
    with suppress(ValueError):
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    return None


def components(groups: Iterable[Iterable[Hashable]]) -> dict[Hashable, set]:
    """Map each node to its connected component, treating all nodes in a group as connected."""
    component_by_node = {}
    for group in groups:
        merged = set().union(*(component_by_node.get(node, {node}) for node in group))
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def build_transition_matrix(nodes: list, edges: Iterable[tuple]) -> np.ndarray:
    """Build a row-normalized transition matrix. Nodes with no outgoing edges get an all-zero row."""
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    return weights / np.maximum(weights.sum(axis=1, keepdims=True), 1e-300)


def page_rank(edges: list[tuple]) -> dict:
    """Compute PageRank with 300 power iterations."""
    nodes = list({node for edge in edges for node in edge[:2]})
    damped_matrix = 0.85 * build_transition_matrix(nodes, edges)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        scores = scores @ damped_matrix
        scores += (1 - scores.sum()) / len(nodes)
    return dict(zip(nodes, scores.tolist()))


def hitting_chances(nodes: list, edges: Iterable[tuple], target, sink) -> dict:
    """Compute each node's probability of reaching ``target`` before ``sink`` from a high transition matrix power."""
    matrix = build_transition_matrix(
        nodes,
        [
            (target, target, 1),
            *(edge for edge in edges if edge[0] not in (target, sink)),
        ],
    )
    return dict(
        zip(
            nodes,
            np.linalg.matrix_power(matrix, 2**20)[:, nodes.index(target)].tolist(),
        )
    )


def compute_roc_auc(labels: list[bool], scores: list[float]) -> float:
    """Compute ROC AUC as the probability that a positive outscores a negative, with ties counting as half."""
    num_positives = sum(labels)
    rank_sum = pd.Series(scores).rank()[labels].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )
