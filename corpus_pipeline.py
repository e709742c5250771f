"""Build a training corpus from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the full output of the previous stage and the directory holding the other tables. In
every stage, long texts are never truncated, ids may be null, extra columns pass through regardless of
their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.decontamination import drop_contaminated
from millrace.llm.mixing import mix_sources
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.quality import drop_low_quality
from millrace.llm.queries import SOURCE_WEIGHTS
from millrace.llm.sharding import assign_shards
from millrace.sources.tables import load_table
from millrace.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that resemble the high-quality examples in the ``labels`` table.

    Null and empty texts are dropped. Duplicate rows, and rows tied at the cutoff, are kept or dropped together.
    """
    return drop_low_quality(docs, load_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (0.8 similarity on five-word shingles).

    Null and empty texts match nothing and are kept. Duplicate rows collapse to one, and a hash breaks ties on id.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts and clean duplicates are kept."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source weights at the same total word count.

    Null and empty texts get the integer part of their source's sampling rate, and null counts as a source.
    Duplicate rows are sampled together, and a hash breaks ties.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a ``shard`` column. Rows with the same id share a shard regardless of text, which may be null or empty."""
    return assign_shards(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
