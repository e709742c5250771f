"""Mix sources to target weights by Pareto order sampling (Rosen, "On sampling with probability
proportional to size", 1997).

Each source's target word count is first filled with as many whole copies of the source as fit.
The remainder is a fixed-size sample. A document's inclusion probability is proportional to its word
count, and a document whose probability reaches 1 is always included. Documents are ranked by random
odds divided by their inclusion odds, and selected in that order. Texts are never truncated: one that
does not fit is skipped, and ``mix_gaps`` continues down the ranking until the target is met.

The sampling plan has one row per source, which holds its ranking cutoff, so the texts are read twice
but never sorted. Everything uses native Spark expressions, and no source, however large, is ranked in
a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from millrace.frames import create_literal_df
from millrace.functions.names import as_column
from millrace.llm.mix_gaps import FILLED, plan_gap_adjustments, copy_adjustment
from millrace.llm.rows import row_key, deterministic_uniform
from millrace.operators.ordering import running_total
from millrace.operators.skew import salted_join
from millrace.storage.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``size`` in words, ``source_size``, ``target`` and ``copies``.

    ``weights`` maps source names to weights, and unlisted sources get 0. A list of weights is instead
    assigned round-robin to the sources in name order. ``share`` is the fraction of the total word count
    to allocate by weight. Each target is capped at ``max_copies`` times the source size, and the excess
    is redistributed to the other sources by weight. Each source ends within 1 percent of its target, or
    else within half a percent of the closest total achievable with whole documents.

    A null source is treated as its own source and sorts last. A text that is null or has no words has size 0
    and gets only its source's whole copies. Very long texts are included in full or skipped. Ranking ties
    are broken by a hash of id, source and text. Rows that match on all three are sampled together,
    and null ids are allowed. Other columns pass through regardless of their names. The result is
    deterministic, and empty input produces empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0 or max_copies < 1:
        raise ValueError(
            "Weights and the share must not be negative, and there must be a weight and a copy"
        )
    text = as_column(text_col)
    source_key = _source_key(as_column(source_col))
    keyed_df = docs.select(
        struct("*").alias("row"),
        source_key.alias("source"),
        row_key(id_col, source_key, text).alias("key"),
        regexp_count(coalesce(text, lit("")), lit(WORD)).cast("bigint").alias("size"),
    )
    units_df = materialize(
        keyed_df.groupBy("source", "key", "size")
        .count()
        .withColumn("words", expr("size * count"))
    )
    sources_df = units_df.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        expr("double(sum(CAST(words AS DECIMAL(19)) * size))").alias("mass"),
    )
    targets_df = _with_targets(
        materialize(_with_weights(sources_df, weights)), share, max_copies
    )
    rank_key = _place(seed)
    plan_df = _with_sampling_plan(
        units_df, materialize(_with_whole_copies(targets_df)), rank_key, max_copies
    )
    copies = (
        col("whole") + _is_sampled(rank_key).cast("int") + copy_adjustment(rank_key)
    ).alias("copies")
    return salted_join(keyed_df, plan_df, ["source"], "left").select(
        "row", "size", "source_size", "target", copies
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the mixed dataset, repeating each full row by the copy count from ``plan_mix``."""
    return plan_mix(docs, weights, **options).select(
        inline(array_repeat("row", col("copies")))
    )


def _source_key(source: Column) -> Column:
    """Build a null-safe string join key that sorts by source name, with nulls last."""
    return coalesce(concat(lit("="), source.cast("string")), lit("null"))


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_literal_df(
            sources_df.sparkSession, weights.items(), "source string, weight double"
        )
        weights_df = weights_df.withColumn("source", _source_key(col("source")))
        return sources_df.join(weights_df, "source", "left").fillna({"weight": 0.0})
    numbered_df = running_total(sources_df, [], ["source"], number=lit(1))
    assigned_weight = get(
        lit([float(weight) for weight in weights]),
        ((col("number") - 1) % len(weights)).cast("int"),
    )
    return numbered_df.withColumn("weight", assigned_weight).drop("number")


def _with_targets(sources_df: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` by water-filling. Sources saturate in order of limit per unit weight. The words
    per unit weight left for the rest rise with each saturated source and fall afterwards, so the maximum is used.
    """
    word_limit = col("source_size") * max_copies
    total_words, total_weight = sources_df.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum("weight"))
    ).first()
    weighted_df = sources_df.filter("weight > 0").withColumn(
        "full_at", word_limit / col("weight")
    )
    cumulative_df = running_total(
        weighted_df, [], ["full_at", "source"], limits=word_limit, weights=col("weight")
    )
    remaining_words = share * total_words - (col("limits") - word_limit)
    remaining_weight = total_weight - (col("weights") - col("weight"))
    (words_per_weight,) = cumulative_df.agg(
        zeroifnull(F.max(try_divide(remaining_words, remaining_weight)))
    ).first()
    return sources_df.withColumn(
        "target", least(word_limit.cast("double"), col("weight") * words_per_weight)
    )


def _with_whole_copies(targets_df: DataFrame) -> DataFrame:
    whole_copies = zeroifnull(floor(try_divide("target", "source_size"))).cast("int")
    return targets_df.withColumns(
        {
            "whole": whole_copies,
            "rest": col("target") - whole_copies * col("source_size"),
        }
    )


def _place(seed: int) -> Column:
    """Return the key that ranks a document within its source, or null if its inclusion probability is zero."""
    probability = try_divide(col("size") * col("rest"), col("mass"))
    uniform = deterministic_uniform(col("key"), seed)
    odds_ratio = (
        uniform
        / (1 - uniform)
        * try_divide(greatest(1 - probability, lit(0.0)), probability)
    )
    return when(probability > 0, struct(odds_ratio.alias("odds"), col("key")))


def _is_sampled(rank_key: Column) -> Column:
    return coalesce(rank_key <= col("last_place"), lit(False))


def _with_sampling_plan(
    units_df: DataFrame, sources_df: DataFrame, rank_key: Column, max_copies: int
) -> DataFrame:
    """Add each source's cutoff (``last_place``), up to which all documents fit, and the gap-closing ``moves``."""

    def build_ranking(source_stats_df: DataFrame) -> DataFrame:
        return (
            salted_join(units_df, source_stats_df, ["source"])
            .withColumn("place", rank_key)
            .filter("place IS NOT NULL")
        )

    ranked_df = build_ranking(sources_df).select("source", "place", "words", "rest")
    sampled_df = running_total(
        ranked_df, ["source"], ["place"], reached=col("words")
    ).filter("reached <= rest")
    cutoffs_df = sampled_df.groupBy("source").agg(
        F.max("place").alias("last_place"), F.max("reached").alias("reached")
    )
    gap = col("rest") - zeroifnull("reached")
    sources_df = materialize(
        sources_df.join(cutoffs_df, "source", "left").withColumn("gap", gap)
    )

    under_target_df = build_ranking(
        sources_df.filter(col("gap") > FILLED * col("target"))
    )
    candidates_df = under_target_df.withColumns(
        {"drawn": _is_sampled(col("place")), "max_copies": lit(max_copies)}
    )
    required_cols = [
        "source",
        "target",
        "gap",
        "whole",
        "max_copies",
        "place",
        "drawn",
        "size",
        "words",
    ]
    return materialize(
        sources_df.join(
            plan_gap_adjustments(candidates_df.select(*required_cols)), "source", "left"
        )
    )
