"""Predefined corpus queries. Each takes a Spark session and a data directory and returns one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.llm.columns import text_or_empty
from floorledger.llm.decontamination import mark_contamination
from floorledger.llm.exact_dedup import find_exact_duplicates
from floorledger.llm.language_id import fit_language_model, identify_languages
from floorledger.llm.licenses import scan_licenses
from floorledger.llm.line_dedup import drop_repeated_lines
from floorledger.llm.near_dedup import find_near_duplicates
from floorledger.llm.pieces import PieceCodec, encode_and_verify
from floorledger.llm.sharding import assign_shards, link_by_column
from floorledger.llm.tables import read_benchmark, read_documents, read_labels
from floorledger.llm.toxicity import fit_toxicity_model, score_toxicity
from floorledger.sources.scratch import materialize

SHARDS = 24


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by five-word shingle Jaccard similarity of at least 75%, flagging one per cluster to keep."""
    return find_near_duplicates(read_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence declared in each document, if any, and the location of the match."""
    return scan_licenses(read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word 13-gram overlap with the benchmark and a hash of the matched item ids."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return mark_contamination(docs, read_benchmark(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, flagging one per group to keep."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 balanced shards, co-locating identical texts.

    ``law`` is the balancing criterion: row counts, which differ by at most one. ``size`` is the text length in
    bytes plus eight for the id, and ``text_crc32`` lets readers verify a slot's contents. ``grown_shard`` is null
    because link-based assignments are recomputed from scratch when a shard is added.
    """
    text_bytes = text_or_empty().cast("binary")
    doc_metadata = materialize(
        read_documents(spark, data_dir).select(
            "doc_id",
            (F.octet_length(text_bytes).cast("long") + 8).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            F.unhex(F.sha2(text_bytes, 256)).alias("digest"),
        )
    )
    assignments = assign_shards(
        doc_metadata.drop("digest"), link_by_column(doc_metadata, "digest"), SHARDS
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a hash of the remaining text."""
    cleaned = drop_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels in one of five folds (``held_out``) are excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    scores = score_toxicity(
        docs, fit_toxicity_model(docs, read_labels(spark, data_dir).filter(~held_out))
    )
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "threshold_lang"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. One of three folds (``held_out``) is excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "agreement"
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return encode_and_verify(read_documents(spark, data_dir), PieceCodec.load())


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
