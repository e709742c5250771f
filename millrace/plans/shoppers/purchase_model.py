"""Predict whether a session will include a purchase from its first few actions.

The model is the purchase rate among earlier sessions with the same prefix. A prefix encodes up to
three actions, one character each, so there are fewer than a hundred prefixes and training is a single
aggregation. Estimates for rare prefixes are smoothed toward the prefix that is one action shorter.
"""

from collections import Counter
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, row_number, substring_index

from millrace.frames import create_literal_df
from millrace.functions.times import timestamp_literal
from millrace.operators.sessions import (
    SessionRule,
    activity_slots,
    count_of,
    link_slots,
    with_slot,
)
from millrace.operators.skew import salted_join
from millrace.plans.shoppers.sessions import IS_PURCHASE, SESSION_KEY, SHOPPING
from millrace.storage.scratch import materialize

PREFIX_LENGTH = 3
ACTION_CODES = {"web": "w", "cart_add": "a", "cart_remove": "r"}
OTHER_LETTER, PURCHASE_LETTER = "o", "p"
# Weight of the prior from the shorter prefix, as a pseudocount of sessions.
PRIOR_SESSIONS = 2


def extract_session_prefixes(
    events: DataFrame, rule: SessionRule = SHOPPING
) -> DataFrame:
    """Return each session's ``purchased`` label and action prefix (``opening``), truncated before any purchase."""
    session_window = Window.partitionBy(*SESSION_KEY)
    measures = {"events": count_of(), "purchases": count_of(IS_PURCHASE)}
    slots = link_slots(activity_slots(events, rule, measures), rule).select(
        *rule.slot_key,
        F.min("first_event.at").over(session_window).alias("session_start"),
        (F.sum("purchases").over(session_window) > 0).alias("purchased"),
        (F.sum("events").over(session_window.orderBy("slot")) - col("events")).alias(
            "events_before"
        ),
    )
    candidates = salted_join(
        with_slot(events, rule),
        slots.filter(f"events_before < {PREFIX_LENGTH}"),
        rule.slot_key,
    )
    # Spark also applies this rank limit before the shuffle, so long sessions shuffle few rows.
    row_num = row_number().over(
        Window.partitionBy("user_id", "session_start").orderBy(
            rule.time, *rule.tie_break
        )
    )
    prefix_events = candidates.withColumn("place", row_num).filter(
        f"place <= {PREFIX_LENGTH}"
    )

    when_clauses = " ".join(
        f"WHEN user_action = '{action}' THEN '{code}'"
        for action, code in ACTION_CODES.items()
    )
    code_sql = f"CASE WHEN {IS_PURCHASE} THEN '{PURCHASE_LETTER}' {when_clauses} ELSE '{OTHER_LETTER}' END"
    action_sequence = expr(
        f"array_join(sort_array(collect_list(struct(place, {code_sql} AS letter))).letter, '')"
    )
    by_session = prefix_events.groupBy("user_id", "session_start", "purchased")
    return by_session.agg(
        substring_index(action_sequence, PURCHASE_LETTER, 1).alias("opening")
    )


def estimate_purchase_probabilities(session_prefixes: DataFrame) -> dict[str, float]:
    """Estimate the purchase probability for every possible prefix from labeled sessions."""
    session_counts = Counter()
    purchase_counts = Counter()
    for prefix, purchased, count in (
        session_prefixes.groupBy("opening", "purchased").count().collect()
    ):
        session_counts[prefix] += count
        purchase_counts[prefix] += count * purchased

    def estimate_probability(prefix: str) -> float:
        related_prefixes = [
            other for other in session_counts if other.startswith(prefix[:-1])
        ]
        prior = (sum(map(purchase_counts.get, related_prefixes)) + 0.5) / (
            sum(map(session_counts.get, related_prefixes)) + 1
        )
        return (purchase_counts[prefix] + PRIOR_SESSIONS * prior) / (
            session_counts[prefix] + PRIOR_SESSIONS
        )

    alphabet = [*ACTION_CODES.values(), OTHER_LETTER]
    prefixes = (
        "".join(codes)
        for length in range(PREFIX_LENGTH + 1)
        for codes in product(alphabet, repeat=length)
    )
    return {prefix: estimate_probability(prefix) for prefix in prefixes}


def score_sessions(
    events: DataFrame, train_before: datetime, rule: SessionRule = SHOPPING
) -> DataFrame:
    """Train on sessions that start before ``train_before`` and predict ``purchase_chance`` for the rest."""
    sessions = materialize(extract_session_prefixes(events, rule))
    is_training = col("session_start") < timestamp_literal(train_before)
    probabilities = estimate_purchase_probabilities(sessions.filter(is_training))
    model = create_literal_df(
        events.sparkSession,
        probabilities.items(),
        "opening string, purchase_chance double",
    )
    return (
        sessions.filter(~is_training).join(broadcast(model), "opening").drop("opening")
    )
