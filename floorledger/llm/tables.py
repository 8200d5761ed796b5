"""Readers for the corpus tables, each stored as a Parquet file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from floorledger.sources.datasets import dataset_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents, with the columns in ``DOCUMENT_COLUMNS``."""
    return spark.read.parquet(dataset_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that training data must not contain: ``item_id`` and ``text``."""
    return spark.read.parquet(dataset_path(data_dir, "benchmark"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of the documents: ``doc_id``, ``quality`` and ``toxic``."""
    return spark.read.parquet(dataset_path(data_dir, "labels"))
