"""Close the gap to a source's target that remains when the next ranked document does not fit.

A move adds or removes one copy of a lot: a single large document, or a few small ones that are consecutive
in the ranking. A greedy first-fit pass continues down the ranking and skips lots that do not fit. A source
with few, large documents may still miss its target, so a subset-sum search then tries further moves, nearest
to the cutoff first, until some combination meets it. Guaranteed whole copies are removed only as a last resort.

The number of moves is bounded regardless of source size: a sample can use at most twice the target in small
documents, and at most enough large documents of any one size to reach the target.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    expr,
    floor,
    get,
    lit,
    log,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from millrace.operators.ordering import running_total

# Gap tolerances as fractions of the target: first fit stops within FILLED, and the subset-sum search within NEAR.
FILLED, NEAR = 0.001, 0.01
# Sizes or gaps that differ by less than this fraction are treated as interchangeable.
_SIMILAR_SIZE_TOLERANCE = NEAR / 2
_IS_SMALL = f"size <= {NEAR} * target"


def plan_gap_adjustments(ranked_df: DataFrame) -> DataFrame:
    """Return the ``moves`` to apply to each ``source``, given each document's ``place`` and ``drawn`` flag."""
    source_cols = ["source", "target", "gap", "whole", "max_copies"]
    lots = _group_into_lots(ranked_df).groupBy(*source_cols, "drawn", "is_small", "lot")
    lots = lots.agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.sum("words").alias("words"),
    )
    copies_df = lots.withColumn("copy", expr("explode(sequence(1, max_copies))"))
    signed_df = copies_df.withColumn(
        "sign", expr("IF(copy <= whole + int(drawn), -1, 1)")
    )
    priority_expr = "CASE WHEN copy <= whole THEN 2 * max_copies - copy WHEN copy = whole + 1 THEN int(drawn) ELSE copy END"
    move_expr = f"struct({priority_expr} AS urgency, sign * first.odds AS distance, first, last, is_small, sign, words)"
    moves_df = signed_df.groupBy(*source_cols).agg(
        sort_array(collect_list(expr(move_expr))).alias("moves")
    )
    chosen_df = moves_df.withColumn("filled", _first_fit()).withColumn(
        "tried", _best_choice()
    )
    # Keep this outside the lambda, where Spark would re-evaluate the choice for every element.
    indices_expr = (
        "concat(array_except(filled.made, tried), array_except(tried, filled.made))"
    )
    return chosen_df.selectExpr(
        "source", f"transform({indices_expr}, step -> moves[step]) AS moves"
    )


def copy_adjustment(rank_key: Column) -> Column:
    """Return the net change in a document's copy count from its source's ``moves``, or 0 if there are none."""

    def apply_move(acc: Column, move: Column) -> Column:
        is_in_lot = rank_key.between(move["first"], move["last"]) & (
            expr(_IS_SMALL) == move["is_small"]
        )
        return acc + when(is_in_lot, move["sign"]).otherwise(0)

    return zeroifnull(aggregate("moves", lit(0), apply_move))


def _group_into_lots(ranked_df: DataFrame) -> DataFrame:
    ranked_df = ranked_df.withColumn("is_small", expr(_IS_SMALL))
    has_few_words = expr(f"words <= {NEAR} * target")
    # A small document with many duplicates counts as a large one, and no lot may span it.
    sum_exprs = {
        "so_far": when(has_few_words, col("words")).otherwise(0),
        "breaks": (~has_few_words).cast("int"),
    }
    small_df = running_total(
        ranked_df.filter("is_small"), ["source"], ["place"], **sum_exprs
    )
    small_df = small_df.filter(has_few_words).filter("so_far - words <= 2 * target")
    small_df = small_df.withColumn(
        "lot", expr(f"floor((so_far - words) / ({FILLED / 2} * target)) + breaks")
    ).drop(*sum_exprs)
    size_window = Window.partitionBy(
        "source", floor(log(1 + _SIMILAR_SIZE_TOLERANCE, "words"))
    ).orderBy("place")
    # A constant row_number limit lets Spark keep only each task's top rows before the shuffle.
    large_df = (
        ranked_df.filter(~has_few_words)
        .filter("words < 2 * target")
        .withColumn("rival", row_number().over(size_window))
    )
    large_df = large_df.filter(col("rival") <= round(1 / NEAR))
    large_df = (
        large_df.filter("(rival - 1) * words < target")
        .withColumn("lot", col("place.key"))
        .drop("rival")
    )
    return small_df.unionByName(large_df)


def _move_indices() -> Column:
    return sequence(lit(0), size("moves") - 1)


def _make_choice(gap: Column, last_index: Column, applied_indices: Column) -> Column:
    """Build a struct of the remaining ``gap``, the last move index (``step``) and all applied indices (``made``)."""
    return struct(
        gap.alias("gap"), last_index.alias("step"), applied_indices.alias("made")
    )


def _empty_choice(gap_col: str) -> Column:
    return _make_choice(col(gap_col), lit(-1), array().cast("array<int>"))


def _first_fit() -> Column:
    def apply_if_fits(choice: Column, index: Column) -> Column:
        move, gap = col("moves")[index], choice["gap"]
        fits = (
            (move["urgency"] == 0)
            & (move["words"] <= gap)
            & (gap > FILLED * col("target"))
        )
        return when(
            fits,
            _make_choice(
                gap - move["words"], index, array_append(choice["made"], index)
            ),
        ).otherwise(choice)

    return aggregate(_move_indices(), _empty_choice("gap"), apply_if_fits)


def _best_choice() -> Column:
    """Return the indices of the moves to apply or undo after ``filled``, using a pruned subset-sum search."""
    target = col("target")

    def is_within_tolerance(choice: Column) -> Column:
        return F.abs(choice["gap"]) <= NEAR * target

    def expand_choices(choices: Column, index: Column) -> Column:
        move = col("moves")[index]
        word_delta = move["words"] * when(
            array_contains("filled.made", index), -1
        ).otherwise(move["sign"])
        extended = transform(
            choices,
            lambda old: _make_choice(
                old["gap"] - word_delta, index, array_append(old["made"], index)
            ),
        )
        merged = sort_array(
            concat(choices, F.filter(extended, lambda new: new["gap"] > -2 * target))
        )
        return when(
            exists(choices, is_within_tolerance), F.filter(choices, is_within_tolerance)
        ).otherwise(_prune_choices(merged, _SIMILAR_SIZE_TOLERANCE * target))

    def with_absolute_gap(choice: Column) -> Column:
        return _make_choice(F.abs(choice["gap"]), choice["step"], choice["made"])

    return array_min(
        transform(
            aggregate(
                _move_indices(), array(_empty_choice("filled.gap")), expand_choices
            ),
            with_absolute_gap,
        )
    )["made"]


def _prune_choices(choices: Column, bucket_width: Column) -> Column:
    """Bucket sorted choices by gap, and keep the first choice for each bucket's minimum and maximum gap.

    If later moves would bring a dropped choice into a range one bucket wide, they also bring one of these two into it.
    """

    def deduplicate_gaps(candidates: Column) -> Column:
        return F.filter(
            candidates,
            lambda choice, index: ~choice["gap"].eqNullSafe(
                get(candidates, index - 1)["gap"]
            ),
        )

    def keep_bucket_extremes(candidates: Column) -> Column:
        def get_bucket(index: Column) -> Column:
            return floor(get(candidates, index)["gap"] / bucket_width)

        return F.filter(
            candidates,
            lambda _, index: coalesce(
                get_bucket(index - 1) != get_bucket(index + 1), lit(True)
            ),
        )

    # Wrap the list in a single-element array so that it is evaluated once per step rather than on every lookup.
    return transform(transform(array(choices), deduplicate_gaps), keep_bucket_extremes)[
        0
    ]
