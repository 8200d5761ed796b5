"""Tests that incrementally updated token counts match a full re-encoding of the edited text."""

import base64
import random

import pytest
import tiktoken

from floorledger.llm.token_counts import TokenCounter, with_edits
from floorledger.llm.token_tree import PRE_TOKEN, TokenTree
from floorledger.sources.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    generate_text,
    table,
)
from tests.support import to_multiset

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "'",
    "s",
    "ll",
    "the",
    "é",
    "語",
    "。",
    "🎲",
    "12",
    ".",
    "!?",
]


@pytest.fixture(scope="module")
def count():
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, TokenCounter.load().rank_file.splitlines())
    }
    encoding = tiktoken.Encoding(
        "afresh", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.mark.parametrize("segment_length", [1, 3, 20])
def test_root_counts_are_exact_after_each_random_edit(count, segment_length):
    rng = random.Random(segment_length)
    for _ in range(60):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(80)))
        tree = TokenTree.of(text, count, segment_length)
        for _ in range(30):
            start = rng.randint(0, len(text))
            end = start + rng.choice([0, 1, 2, 50])
            replacement = "".join(
                rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 2, 30]))
            )
            tree = TokenTree(text, tree.chars, tree.tokens, count, segment_length)
            tree.replace(start, end, replacement)
            text = text[:start] + replacement + text[end:]
            assert (tree.text, tree.chars[1], tree.tokens[1]) == (
                text,
                len(text),
                count(text),
            )


def test_applies_edits_to_materialized_index_incrementally(spark, count):
    long_text = generate_text(random.Random(1), 50_000)
    counter = TokenCounter.load()
    cases = [
        (1, long_text, f"{long_text[:1_000]}ab{long_text[1_005:]}"),
        *[(2, "<|endoftext|>", "<|endoftext|>!")] * 2,
        (3, None, "new"),
        (4, "gone", ""),
        *(
            (doc_id, text, text)
            for doc_id, text in ((5, None), (6, ""), (None, "no id"), (7, "x" * 20_000))
        ),
    ]
    edits = [
        (1, 2, 1_001, 0, "b"),
        (1, 1, 1_000, 5, "a"),
        *[(2, 1, 99, 1, "!")] * 2,
        (3, None, 0, None, "new"),
    ]
    edits += [
        (4, 1, -1, 99, None),
        (5, 1, None, 1, "x"),
        (None, 1, 0, 1, "x"),
        (99, 1, 0, 1, "x"),
    ]
    edits_df = table(
        spark,
        "doc_id long, sequence int, start int, length int, replacement string",
        edits,
    )

    indexed_df = materialize(
        counter.index(make_documents_df(spark, [case[:2] for case in cases]))
    )
    assert to_multiset(indexed_df.select("doc_id", "n_tokens")) == to_multiset(
        (doc_id, count(text)) for doc_id, text, _ in cases
    )
    edited_rows = counter.apply_edits(with_edits(indexed_df, edits_df)).collect()
    assert to_multiset(
        (row.doc_id, row.text, row.n_tokens) for row in edited_rows
    ) == to_multiset((doc_id, text, count(text)) for doc_id, _, text in cases)
    assert (
        max(row.chars_encoded for row in edited_rows) < 2_000
        and set(CONFLICTING_COLUMNS) < edited_rows[0].asDict().keys()
    )


def test_counts_tokens_in_very_long_whitespace_runs(spark, count):
    texts = ["a" + " \n\x1c" * 2 + "\n " * 60_000 + "b", "a" + "\t" * 1_200_000 + "b"]
    actual = (
        TokenCounter.load()
        .index(make_documents_df(spark, enumerate(texts)))
        .select("n_tokens")
        .collect()
    )
    assert actual == [(count(texts[0]),), (1_200_002,)]
