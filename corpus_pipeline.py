"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. All stages
but the last only filter rows and preserve the input schema. Null text is treated as empty, nulls in
other columns are passed through, and empty input produces empty output.
No stage truncates long texts; the last stage splits them into chunks that fit a sequence.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from ledgerlake.execution import new_scratch_path
from ledgerlake.llm.decontamination import drop_contaminated
from ledgerlake.llm.exact_dedup import drop_exact_duplicates
from ledgerlake.llm.jobs import TOXICITY_THRESHOLD, table, token_length, toxicity_model
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.simhash import drop_near_duplicates
from ledgerlake.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Duplicate rows get the same result.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    Duplicate rows get the same result.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences, separating chunks from the same source.

    Near duplicates are already removed, so only identical texts (including duplicate rows) form a
    cluster. An empty text becomes one zero-token chunk, and a null source never conflicts.
    """
    cluster_id = xxhash64("text").alias("cluster_id")
    return pack_documents(docs.select("doc_id", "source", cluster_id, token_length()))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packing result.

    Each stage writes Parquet to a new directory named after it under ``output`` (shared scratch
    space by default), which the next stage reads as its input.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
