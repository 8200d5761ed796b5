"""Tests that a pipeline resumes after a failure and never reuses stage output built from a different source."""

import pytest

from floorledger.llm.stages import summarize_stages, run_stages
from floorledger.sources.filesystem import FileSystem
from floorledger.sources.scratch import materialize
from tests.llm.support import table
from tests.support import to_multiset


@pytest.fixture
def folders(spark, tmp_path):
    docs_df = table(
        spark, "doc_id long, text string", [(1, "één"), (2, "two"), (3, None)]
    )
    docs_df.write.parquet(str(tmp_path / "data" / "documents.parquet"))
    return str(tmp_path / "data"), str(tmp_path / "out")


def make_filter_stage(name: str, condition: str, calls: list[str]):
    def stage(spark, docs_df, data_dir):
        calls.append(name)
        return docs_df.filter(condition)

    return name, stage


def test_resumes_from_failed_stage_after_write_failure(spark, folders):
    calls = []
    not_null_stage = make_filter_stage("filled", "text IS NOT NULL", calls)
    failing_stage = make_filter_stage(
        "odd", "IF(doc_id = 1, true, raise_error('made-up failure'))", calls
    )
    with pytest.raises(Exception, match="made-up failure"):
        run_stages(spark, [not_null_stage, failing_stage], *folders)

    stages = [
        not_null_stage,
        make_filter_stage("odd", "doc_id = 1", calls),
        ("ids", lambda spark, docs_df, data_dir: docs_df.drop("text")),
    ]
    for _ in range(2):
        results = run_stages(spark, stages, *folders)
        assert summarize_stages(results).collect() == [
            ("input", 3, 8),
            ("filled", 2, 8),
            ("odd", 1, 5),
            ("ids", 1, None),
        ]
    assert calls == ["filled", "odd", "odd"]


def test_reruns_stage_when_upstream_stages_change(spark, folders):
    calls = []
    first = make_filter_stage("first", "true", calls)
    last = make_filter_stage("last", "true", calls)
    assert run_stages(
        spark, [first, make_filter_stage("none", "false", calls), last], *folders
    )["last"].isEmpty()
    assert to_multiset(
        run_stages(spark, [first, last], *folders)["last"].select("doc_id")
    ) == to_multiset([(1,), (2,), (3,)])
    assert calls == ["first", "none", "last", "last"]


def test_stage_output_is_readable_after_scratch_cleanup(spark, folders):
    scratch_files = []

    def stage(spark, docs_df, data_dir):
        materialized_df = materialize(docs_df)
        scratch_files.extend(materialized_df.inputFiles())
        return materialized_df

    assert run_stages(spark, [("copy", stage)], *folders)["copy"].count() == 3
    assert scratch_files and not any(
        FileSystem(spark, path).exists(path) for path in scratch_files
    )


def test_rejects_duplicate_stage_names(spark, folders):
    with pytest.raises(ValueError, match="name of its own"):
        run_stages(spark, [make_filter_stage("same", "true", [])] * 2, *folders)
