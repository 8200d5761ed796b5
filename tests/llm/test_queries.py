"""Tests for the built-in corpus queries on sample and empty tables."""

import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from floorledger.llm import queries, queries_sql
from floorledger.llm.pieces import PieceCodec
from floorledger.llm.tables import read_documents
from floorledger.llm.token_counts import TokenCounter
from tests.llm.support import run_reference_sql
from tests.llm.test_sharding import assert_balanced_and_contiguous
from tests.support import to_multiset, get_physical_plan

REFERENCE_SQL = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_OVERLAP,
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.repeated_lines: queries_sql.TEXTS_WITHOUT_REPEATED_LINES,
}
JVM_ONLY_QUERIES = {
    queries.balanced_shards,
    queries.license_scan,
    queries.benchmark_contamination,
    queries.repeated_lines,
}
ALL_QUERIES = [
    *REFERENCE_SQL,
    queries.balanced_shards,
    queries.license_scan,
    queries.toxicity_scores,
    queries.document_languages,
    queries.piece_ids,
]


def run_all_queries(spark, data_dir: str) -> dict:
    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df, result_df.collect()

    with ThreadPoolExecutor(5) as pool:
        return dict(zip(ALL_QUERIES, pool.map(run_query, ALL_QUERIES)))


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_all_queries(spark, sample_dir)


@pytest.fixture(scope="module")
def given(sample_dir):
    """Return a function that evaluates a column expression over documents and their labels, keyed by ``doc_id``."""
    sql = "SELECT doc_id, {} FROM documents LEFT JOIN labels USING (doc_id)"
    return lambda column: dict(
        run_reference_sql(sample_dir, sql.format(column)).fetchall()
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, sample_dir, query):
    (result_df, rows), expected = results[query], run_reference_sql(
        sample_dir, REFERENCE_SQL[query]
    )
    assert result_df.columns == [column[0] for column in expected.description]
    assert to_multiset(rows) == to_multiset(expected.fetchall())


@pytest.mark.parametrize("query", ALL_QUERIES, ids=lambda query: query.__name__)
def test_query_returns_one_row_per_document(results, given, query):
    result_df, rows = results[query]
    assert sorted(row.doc_id for row in rows) == sorted(given("lang"))
    assert query not in JVM_ONLY_QUERIES or not re.search(
        "Python|Arrow|Pandas", get_physical_plan(result_df)
    )


def test_empty_tables_produce_empty_results(spark, sample_dir, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert not any(rows for _, rows in run_all_queries(spark, str(tmp_path)).values())
    assert (
        TokenCounter.load().index(read_documents(spark, str(tmp_path))).collect() == []
    )


def test_shards_are_balanced_and_colocate_duplicate_texts(results, given):
    rows = results[queries.balanced_shards][1]
    texts = given("encode(text)")
    assert_balanced_and_contiguous(rows, queries.SHARDS)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )


def test_license_scan_detects_notices_and_ignores_unrelated_documents(results, given):
    has_notice = given(
        r"regexp_matches(text, '(?m)^(All rights reserved|[A-Za-z ]+ed under .{1,50})\.$')"
    )
    has_keyword = given("regexp_matches(text, '(?i)licensed|released|rights')")
    for row in results[queries.license_scan][1]:
        assert (
            has_notice[row.doc_id]
            <= (row.license_id is not None)
            <= has_keyword[row.doc_id]
        )
    assert sum(has_notice.values()) > 10


def test_language_detection_accuracy_on_held_out_documents(results, given):
    languages = given("lang")
    rows = results[queries.document_languages][1]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_sample_dir):
    labels = dict(
        run_reference_sql(
            large_sample_dir, "SELECT doc_id, toxic FROM labels"
        ).fetchall()
    )
    rows = queries.toxicity_scores(spark, large_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion = to_multiset(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion[1, 1] >= 0.88 * (
        confusion[1, 1] + max(confusion[1, 0], confusion[0, 1])
    )


def test_piece_ids_match_sentencepiece(results, given):
    texts = given("text")
    reference_tokenizer = SentencePieceProcessor(
        model_proto=PieceCodec.load().model_file
    )
    assert all(
        row.lossless and row.ids == reference_tokenizer.encode(texts[row.doc_id])
        for row in results[queries.piece_ids][1]
    )
