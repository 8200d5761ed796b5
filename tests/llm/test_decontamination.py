"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re

from floorledger.llm.decontamination import (
    ADDED_COLUMNS,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.support import make_documents_df, generate_text, table
from tests.support import to_multiset, get_physical_plan


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def compute_expected_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                matched_positions |= set(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(matched_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def test_ngram_overlap_matches_brute_force_search(shuffling):
    rng = random.Random(9)
    question = generate_text(rng, 30)
    answer = " ".join(f"n{i}" for i in range(13))
    items = [(10, question), (9, question[40:]), (9, answer), (None, "orphan item")]
    items += [(3, "Éclair?"), (4, None), (5, "?!")]
    # A two-word vocabulary produces many partial and overlapping matches.
    items += [
        (20 + length, " ".join(rng.choices("ab", k=length)))
        for length in (4, 5, 6, 12, 13, 14, 40)
    ]
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)]
    texts += [
        question.upper().replace(" ", "_,\n"),
        answer[:-4],
        "An orphan-item.",
        "ÉCLAIR",
        "éclair",
    ]
    below_threshold_text = f"{'x ' * 248} {answer}"
    texts += [
        f"{answer} {'x ' * 247}",
        below_threshold_text,
        f"{'x ' * 40_000} {question}",
        "",
        "...",
        None,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (1, answer), (None, answer)]

    marked_df = mark_contamination(
        make_documents_df(shuffling, rows),
        table(shuffling, "item_id long, text string", items * 2),
    )
    assert marked_df.columns[-5:] == list(ADDED_COLUMNS) and len(
        set(marked_df.columns)
    ) == len(marked_df.columns)
    actual_rows = marked_df.collect()
    assert to_multiset(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in actual_rows
    ) == to_multiset(
        (doc_id, *compute_expected_contamination(text, items)) for doc_id, text in rows
    )
    assert [row.spans for row in actual_rows if row.text == below_threshold_text] == [
        [(248, 13)]
    ]


def test_drop_contaminated_evaluates_rows_independently_and_preserves_columns(
    shuffling,
):
    answer = " ".join(f"n{i}" for i in range(13))
    benchmark_df = table(shuffling, "item_id long, text string", [(1, answer)])
    clean_rows = [
        (1, f"{'x ' * 248} {answer}"),
        *[(2, "its own")] * 2,
        (None, "n0 n1"),
        (3, ""),
        (4, None),
        (None, None),
    ]
    docs_df = make_documents_df(
        shuffling,
        [
            *clean_rows,
            (5, f"{'x ' * 247} {answer}"),
            *[(2, answer)] * 2,
            (None, answer),
        ],
    )

    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(clean_rows)


def test_empty_benchmark_flags_no_documents(spark):
    marked_df = mark_contamination(
        make_documents_df(spark, [(1, "a b")]),
        table(spark, "item_id long, text string", []),
    )
    assert marked_df.select(*ADDED_COLUMNS).collect() == [(2, 0, [], [], False)]


def test_contamination_report_does_not_shuffle_document_text(shuffling, tmp_path):
    make_documents_df(shuffling, [(1, "a b"), (2, "c")]).write.parquet(
        str(tmp_path / "docs")
    )
    docs_df = shuffling.read.parquet(str(tmp_path / "docs"))
    marked_df = mark_contamination(
        docs_df, table(shuffling, "item_id long, text string", [(7, "a b")])
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*",
        get_physical_plan(marked_df.select("doc_id", *ADDED_COLUMNS)),
    )
    assert len(exchange_inputs) == 2 and not re.search(
        r"\b(text|row)#", " ".join(exchange_inputs)
    )
