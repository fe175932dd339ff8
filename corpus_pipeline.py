"""Prepare documents for training: drop poor ones, copies and benchmark leaks, mask secrets, mix sources.

    python -c "import corpus_pipeline; corpus_pipeline.run(spark, '/data').write.parquet('/out')"

Each stage takes the documents that the one before kept. ``run`` writes them as Parquet
between stages, in the folder that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import decontamination, mixing, near_duplicates, quality, secrets
from orderlake.llm.tables import written


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in texts and count the characters anew."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that sources come near their target weights; ``taken`` counts words."""
    return mixing.mixed_documents(docs, F.array("source"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
