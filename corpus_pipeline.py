"""From raw documents to token files: each stage's result is written and read as the next one's input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adsentry.llm.decontaminate import drop_contaminated
from adsentry.llm.mixing import mixed_documents
from adsentry.llm.near_documents import distinct_documents
from adsentry.llm.quality_rules import passing_documents
from adsentry.llm.tables import stored
from adsentry.llm.token_files import tokenized


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return passing_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return distinct_documents(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mix, and an index of them read back."""
    return tokenized(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_distinct),
    ("decontamination", keep_clean),
    ("mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in `data_dir`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline")
    return docs
