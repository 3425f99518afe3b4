"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from epitally.llm.corpus import read_corpus, stored
from epitally.llm.decontamination import drop_contaminated, find_benchmark_items
from epitally.llm.jaccard_join import jaccard_join, keep_one_per_component
from epitally.llm.packing import pack
from epitally.llm.quality_rules import drop_rejected, evaluate_quality
from epitally.llm.secret_examples import generate_seed_findings
from epitally.llm.secret_scan import MASK, fit_forest, redact


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the per-language quality rules, including empty and null texts."""
    return drop_rejected(
        docs, evaluate_quality(docs, read_corpus(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster and drop duplicate rows."""
    return keep_one_per_component(docs, jaccard_join(docs).components())


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Empty and null texts are kept."""
    return drop_contaminated(
        docs, find_benchmark_items(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` for masked texts. Other rows are unchanged."""
    redacted = redact(docs, fit_forest(generate_seed_findings(spark)), path="source")
    n_chars = when(col("text").contains(MASK), length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and its position in a 2,048-token sequence."""
    return pack(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared directory as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
