"""As-of join: match each row to the latest row of another table at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from millrace.operators.columns import other_columns, union_by_name
from millrace.operators.ordering import with_preceding_max
from millrace.operators.skew import find_skewed_keys
from millrace.storage.scratch import materialize


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its timestamp, or to nulls.

    Timestamp ties go to the right row with the greatest values in its other columns. Null keys and null timestamps
    never match. To avoid generating candidate pairs, both tables are unioned into one timeline per key
    and the latest right row is forward-filled.
    """
    right_row = F.max(
        struct(right_time, *other_columns(right, [*keys, right_time]))
    ).alias("_mark")
    left_row = struct(*other_columns(left, keys)).alias("_row")
    # Right rows are deduplicated per key and timestamp, and their null row number sorts them first.
    # Row numbers let tied left rows be split across tasks.
    timeline = union_by_name(
        right.dropna(subset=[*keys, right_time])
        .groupBy(*keys, col(right_time).alias("_at"))
        .agg(right_row),
        left.select(
            *keys,
            col(left_time).alias("_at"),
            left_row,
            monotonically_increasing_id().alias("_row_no")
        ),
    )
    timeline = materialize(timeline)
    filled_df = with_preceding_max(
        timeline,
        find_skewed_keys(timeline, keys),
        ["_at", "_row_no"],
        "_mark",
        "_latest",
    )
    return (
        filled_df.filter("_row_no IS NOT NULL")
        .select(*keys, "_row.*", "_latest")
        .select(*left.columns, "_latest.*")
    )
