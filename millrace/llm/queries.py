"""Queries that run the training-data operators with production settings on a directory of tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    length,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from millrace.llm.decontamination import flag_contaminated
from millrace.llm.html_text import extract_main_text
from millrace.llm.licenses import scan_licenses
from millrace.llm.minhash import SimilarityConfig
from millrace.llm.mixing import plan_mix
from millrace.llm.near_duplicates import group_near_duplicates
from millrace.llm.pii import PATTERNS, scan_personal_data, train_tagger
from millrace.llm.pii_examples import generate_training_examples
from millrace.llm.quality import classify_quality
from millrace.llm.search import top_k
from millrace.llm.secret_scan import GENERAL_RULES, scan_secrets
from millrace.llm.sharding import assign_shards
from millrace.llm.spans import count_spans_of_kind, listed
from millrace.llm.token_counts import count_tokens
from millrace.llm.vectors import quantize
from millrace.sources.tables import load_table

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 4096


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of the five-word shingles of any benchmark item."""
    return flag_contaminated(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the validated pattern matches."""
    scanned = scan_personal_data(
        load_table(spark, data_dir, "documents"),
        train_tagger(generate_training_examples(spark)),
    )
    return _build_span_report(
        scanned, F.filter("spans", lambda span: span["checked"]), list(PATTERNS)
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels, license phrase positions and best template match score."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        zeroifnull(array_max("notices.containment")).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a similarity threshold of 0.85."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return group_near_duplicates(load_table(spark, data_dir, "documents"), config).drop(
        "doc_key"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 256 shards."""
    return assign_shards(load_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for every 50th embedding, quantizing to steps of 1/256."""
    vectors = load_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the general rule matches."""
    scanned = scan_secrets(load_table(spark, data_dir, "documents"))
    general_spans = F.filter("spans", lambda span: span["rule"] < len(GENERAL_RULES))
    return _build_span_report(
        scanned, general_spans, [rule.kind for rule in GENERAL_RULES]
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(load_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, using at most three copies."""
    plan = plan_mix(
        load_table(spark, data_dir, "documents").select("doc_id", "source", "text"),
        SOURCE_WEIGHTS,
    )
    return plan.selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled as good, and flag whether resampling keeps it."""
    return classify_quality(
        *(load_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 4096-token context window."""
    counts = count_tokens(load_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def _build_span_report(
    scanned: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    return scanned.select(
        "doc_id",
        *(count_spans_of_kind(base_spans, kind).alias(f"n_{kind}") for kind in kinds),
        sha2(listed(base_spans), 256).alias("base_sha256"),
        listed(col("spans")).alias("spans"),
    )
