"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

A document contains an item if it has at least a given fraction of the item's word shingles. Fixed-length
signatures cannot detect this: a 10-shingle item rarely includes a minimum hash of a 20,000-shingle
document. Sketch lengths therefore scale with size.

Items are partitioned by size, in powers of two. A partition's upper bound sets the length of its
bottom-k MinHash sketches, which is slightly more than the number of shingles a match may be missing.
Its largest sketched hash is its cutoff. A document's sketch is all of its hashes up to the highest cutoff
among the partitions it is large enough to match. Pairs whose sketches share enough hashes are candidates,
verified by exact shingle comparison. By the pigeonhole principle, there are no false negatives.

An item with fewer words than the shingle width is treated as a single, narrower shingle. Each such width
adds a partition for which documents are also hashed, so even very short items are found in long texts.

Items often share template boilerplate. These common shingles are added to a sketch last, and only
candidates are verified, so a document with a common phrase is not joined to every item that shares it.

Only built-in Spark expressions are used. Texts are scanned twice, but only candidates are tokenized
a second time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.llm.rows import (
    select_keyed_texts,
    prepare_lookup_table,
    broadcast_or_salted_join,
    row_key,
    rows_with,
    rows_without,
)
from millrace.operators.skew import salted_join
from millrace.storage.scratch import materialize

# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and the Han blocks.
UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FA}\x{30FC}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}"
)
# The most common characters come first as a fast path that skips the Unicode range checks.
WORD = rf"[a-z0-9[\p{{L}}\p{{N}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]]+|[{UNSPACED_SCRIPT_RANGES}]"
# Sketch length beyond the shingles a match may be missing, so one common phrase doesn't produce a candidate.
EXTRA_SKETCH_HASHES = 3
# A shingle that appears in more than this many items is considered common.
COMMON_SHINGLE_ITEM_THRESHOLD = 8


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find pairs of document and benchmark item (``item_id``, ``text``) whose ``containment`` meets the threshold.

    The output columns are the document id, its ``row_key`` as ``doc_key``, ``item_id`` and ``containment``.
    Words are lowercased runs of letters and digits, or single characters in scripts without spaces.
    An item shorter than one shingle matches wherever its words appear consecutively, so a
    benchmark should not include standalone answers such as "yes".

    Null and empty texts match nothing, and long texts are never truncated. Tied items are all returned.
    Null ids are treated like any other id, and duplicate rows in either input count once. Other columns are
    ignored regardless of their names. The result is empty if either input is empty.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle must have a word"
        )
    texts = select_keyed_texts(docs, id_col, text_col)
    vocabulary, item_shingles = _build_item_shingles(items, threshold, shingle_words)
    sketches = materialize(_build_sketches(item_shingles, threshold))
    # Safe to collect: one row per power of two, plus one per width below the full shingle width.
    partitions = (
        sketches.groupBy("width", "size_bound")
        .agg(F.min("needed"), F.max("hash"))
        .collect()
    )
    widths = sorted({partition.width for partition in partitions}) or [shingle_words]
    candidates = materialize(_find_candidate_pairs(texts, sketches, partitions, widths))

    candidate_docs = _with_words(
        rows_with(texts, col("doc_key"), candidates.select("doc_key"))
    )
    doc_shingles = candidate_docs.select(
        "id", "doc_key", explode(concat(*map(_shingles, widths))).alias("shingle")
    )
    shared_shingles = (
        salted_join(doc_shingles, vocabulary, ["shingle"])
        .select("id", "doc_key", "number")
        .distinct()
    )
    matched = salted_join(candidates, item_shingles, ["item"]).join(
        shared_shingles, ["doc_key", "number"]
    )
    verified = (
        matched.groupBy("id", "doc_key", "item", "item_id", "size", "needed")
        .count()
        .filter("count >= needed")
    )
    return verified.select(
        col("id").alias(id_col),
        "doc_key",
        "item_id",
        expr("count / size AS containment"),
    )


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **search_options,
) -> DataFrame:
    """Return each row's id, ``contaminated`` flag, matched item count (``n_items``) and maximum ``containment``.

    Clean rows get false, 0 and 0.0. See ``find_contamination`` for the matching rules and search options.
    """
    matches = find_contamination(
        docs, items, id_col=id_col, text_col=text_col, **search_options
    )
    doc_stats = matches.groupBy("doc_key").agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    return (
        select_keyed_texts(docs, id_col, text_col)
        .join(prepare_lookup_table(doc_stats), "doc_key", "left")
        .select(
            col("id").alias(id_col),
            col("n_items").isNotNull().alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            zeroifnull("containment").alias("containment"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **search_options,
) -> DataFrame:
    """Drop rows matched by ``find_contamination``, preserving all columns and duplicates in the rest."""
    matches = find_contamination(
        docs, items, id_col=id_col, text_col=text_col, **search_options
    )
    return rows_without(docs, row_key(id_col, text_col), matches.select("doc_key"))


def _build_item_shingles(
    items: DataFrame, threshold: float, width: int
) -> tuple[DataFrame, DataFrame]:
    """Build a vocabulary mapping each ``shingle`` to a unique ``number``, and a table of (item, number) rows."""
    tokenized = _with_words(items.select("item_id", "text").distinct())
    shingled = tokenized.select(
        row_key("item_id", "text").alias("item"),
        "item_id",
        _shingles(width).alias("shingles"),
    )
    exploded = materialize(
        shingled.selectExpr(
            "item", "item_id", "size(shingles) AS size", "explode(shingles) AS shingle"
        )
    )
    vocabulary = materialize(
        exploded.groupBy("shingle")
        .count()
        .withColumn("number", monotonically_increasing_id())
    )
    item_shingles = salted_join(exploded, vocabulary, ["shingle"]).withColumns(
        {
            "needed": _min_overlap(col("size"), threshold),
            "width": F.size(split("shingle", " ")),
            "size_bound": F.pow(2, ceil(log2("size"))),
            "stock": when(
                col("count") > COMMON_SHINGLE_ITEM_THRESHOLD, col("count")
            ).otherwise(0),
            "hash": _hash(split("shingle", " "), lit(1), width),
        }
    )
    return vocabulary.drop("count"), materialize(item_shingles.drop("shingle", "count"))


def _build_sketches(item_shingles: DataFrame, threshold: float) -> DataFrame:
    """Select the shingles in each item's sketch and add ``least_hits``, the minimum sketch overlap for a match."""
    sketch_size = (
        col("size_bound")
        - _min_overlap(col("size_bound"), threshold)
        + EXTRA_SKETCH_HASHES
    ).cast("int")
    ranked = item_shingles.withColumn(
        "place", row_number().over(Window.partitionBy("item").orderBy("stock", "hash"))
    )
    # A match has at least this many hits, even if all of its missing shingles are in the sketch.
    min_hits = least(sketch_size, "size") - (col("size") - col("needed"))
    return ranked.filter(col("place") <= sketch_size).withColumn("least_hits", min_hits)


def _find_candidate_pairs(
    texts: DataFrame,
    sketches: DataFrame,
    partitions: Sequence[Row],
    widths: Sequence[int],
) -> DataFrame:
    def get_hash_cutoff(width: int) -> Column:
        size = F.size("words") - (width - 1)
        eligible = (
            when(size >= min_size, lit(max_hash))
            for w, _, min_size, max_hash in partitions
            if w == width
        )
        return array_max(array(*eligible).cast("array<bigint>"))

    def hash_with_cutoff(width: int) -> Column:
        return struct(
            _hash(col("words"), col("start"), width).alias("hash"),
            col(f"top{width}").alias("top"),
        )

    cutoffs = {f"top{width}": get_hash_cutoff(width) for width in widths}
    tokenized = _with_words(texts).withColumns(cutoffs)
    # Spark's codegen compiles this into one loop over each text's words, whereas a lambda would be interpreted.
    starts = tokenized.select(
        "doc_key", *cutoffs, "words", explode(_shingle_starts(widths[0])).alias("start")
    )
    hash_expr = (
        explode(array(*map(hash_with_cutoff, widths)))
        if len(widths) > 1
        else hash_with_cutoff(widths[0])
    )
    hashed = (
        starts.select("doc_key", hash_expr.alias("own"))
        .filter("own.hash <= own.top")
        .select("doc_key", "own.hash")
    )
    # Duplicate shingles are counted every time, which can only add candidates.
    hits = broadcast_or_salted_join(
        hashed, sketches.select("item", "least_hits", "hash"), "hash"
    )
    return (
        hits.groupBy("doc_key", "item", "least_hits")
        .count()
        .filter("count >= least_hits")
        .select("doc_key", "item")
    )


def _min_overlap(size: Column, threshold: float) -> Column:
    return ceil(size.cast("bigint") * lit(threshold).cast("decimal(10, 9)")).cast("int")


def _with_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn(
        "words", regexp_extract_all(lower(coalesce("text", lit(""))), lit(WORD), 0)
    )


def _shingle_starts(width: int) -> Column:
    last_start = greatest(F.size("words") - (width - 1), lit(1))
    return when(F.size("words") > 0, sequence(lit(1), last_start)).otherwise(array())


def _hash(words: Column, start: Column, width: int) -> Column:
    return xxhash64(*(get(words, start + (offset - 1)) for offset in range(width)))


def _shingles(width: int) -> Column:
    return array_distinct(
        transform(
            _shingle_starts(width),
            lambda start: concat_ws(" ", F.slice("words", start, width)),
        )
    )
