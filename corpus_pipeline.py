"""Turn raw documents into training tokens: language ID, line and near deduplication, decontamination, tokenization.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
return the five columns of ``documents`` and drop any others. Empty input produces empty output. Rows with a
null or duplicate ``doc_id`` are processed as independent rows.

Run as a job, ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR`` saves each stage's output and can be resumed.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.llm.decontamination import drop_contaminated
from floorledger.llm.language_id import fit_language_model, filter_by_language
from floorledger.llm.line_dedup import drop_repeated_lines
from floorledger.llm.near_dedup import drop_near_duplicates
from floorledger.llm.pieces import PieceCodec, encode_and_verify
from floorledger.llm.stages import summarize_stages, run_stages
from floorledger.llm.tables import DOCUMENT_COLUMNS, read_benchmark, read_documents
from floorledger.session import get_session
from floorledger.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on ``lang``, and drop documents that match no known language or have no letters.

    Null and empty texts are dropped here. A null ``lang`` alone does not drop a row, and ``lang`` is not modified.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_by_language(docs, fit_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents and update ``n_chars``. Documents left empty are kept."""
    cleaned_df = drop_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return cleaned_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster of exact and near duplicates. Texts without words are all kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap ``benchmark`` by 5% or more. Texts without words are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_benchmark(spark, sf_dir)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ``ids``, verified by a decode round trip. Null text yields null ids."""
    return encode_and_verify(docs, PieceCodec.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each output in the shared directory for the next stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run any incomplete stages and print how much data each stage retained."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it for training."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds the tables documents and benchmark"
    )
    parser.add_argument(
        "out_dir", help="the folder for the stages' results; name it again to resume"
    )
    args = parser.parse_args(argv)
    summarize_stages(
        run_stages(get_session(), STAGES, args.data_dir, args.out_dir)
    ).show(truncate=False)


if __name__ == "__main__":
    main()
