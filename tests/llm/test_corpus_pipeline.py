"""End-to-end pipeline tests on a synthetic corpus with one case for each stage."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from floorledger.llm.pieces import PieceCodec
from floorledger.llm.tables import DOCUMENT_COLUMNS
from tests.llm.support import CONFLICTING_COLUMNS, generate_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "This footer stands at the end of many of the pages."
QUESTION, *BODIES = (generate_text(random.Random(seed), 100) for seed in range(8))


@pytest.fixture
def data_dir(spark, tmp_path):
    table(spark, "item_id long, text string", [(1, QUESTION)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_tokenized_output_reflects_all_stages(spark, data_dir):
    texts = [f"{body}\n{FOOTER}" for body in BODIES[:5]]
    texts += [
        f"{BODIES[0]} again",
        f"{BODIES[5]} {QUESTION[:200]}",
        "404 - 12.5%",
        None,
        BODIES[6],
    ]
    rows = [
        (doc_id, text, "xx" if doc_id % 2 else None, None, None)
        for doc_id, text in enumerate(texts)
    ]
    table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(f"{data_dir}/documents.parquet")

    tokenizer = SentencePieceProcessor(model_proto=PieceCodec.load().model_file)
    decoded = {
        row.doc_id: tokenizer.decode(row.ids)
        for row in corpus_pipeline.run(spark, data_dir).collect()
    }
    assert decoded == {**dict(enumerate(BODIES[:4])), 4: texts[4], 9: BODIES[6]}


@pytest.mark.parametrize("is_empty", [False, True])
def test_all_stages_handle_edge_cases_and_empty_input(spark, data_dir, is_empty):
    long_doc = (1, generate_text(random.Random(9), 30_000), "xx", "web", 0)
    rows = [
        long_doc,
        long_doc,
        (None, "no id", None, None, None),
        (2, "", None, None, None),
        (3, None, "xx", None, None),
    ]
    docs_df = table(spark, DOCUMENTS_SCHEMA, [] if is_empty else rows)
    docs_df = docs_df.selectExpr(
        "*",
        *[
            f"1 AS `{name}`"
            for name in (*CONFLICTING_COLUMNS, "ids", "n_dropped", "contaminated")
        ],
    )

    def run_stage(stage):
        result_df = stage[1](spark, docs_df, data_dir)
        return tuple(result_df.columns), len(result_df.collect())

    with ThreadPoolExecutor(5) as pool:
        output_columns, row_counts = zip(*pool.map(run_stage, corpus_pipeline.STAGES))
    assert set(output_columns[:-1]) == {DOCUMENT_COLUMNS}
    assert row_counts == ((0,) * 5 if is_empty else (3, 5, 5, 5, 5))
