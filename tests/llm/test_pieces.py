"""Tests for streaming Viterbi tokenization against SentencePiece and exhaustive search."""

import random
from functools import cache

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from floorledger.llm import viterbi
from floorledger.llm.memo import PairCache
from floorledger.llm.pieces import PieceCodec, encode_and_verify
from floorledger.llm.viterbi import StreamingViterbi
from tests.llm.support import make_documents_df, generate_text, table

TEXT_FRAGMENTS = [
    "a",
    "s",
    " ",
    "  ",
    "the",
    "ing",
    "tion",
    "\n",
    "\x00",
    "-",
    "=",
    "*",
    ".",
    "'",
    "7",
    "é",
    "語",
    "🎲",
    "<s>",
]


def commits(search: StreamingViterbi, texts: list[str]):
    code_points = np.array([ord(character) for character in "".join(texts)], np.int32)
    return search.commits(code_points, np.cumsum([len(text) for text in texts]))


def find_pieces(search: StreamingViterbi, texts: list[str]) -> list[str]:
    piece_by_end = {
        end: piece
        for positions, pieces in commits(search, texts)
        for end, piece in zip(positions, pieces)
    }
    return [search.texts[piece] for _, piece in sorted(piece_by_end.items())]


@pytest.fixture(params=range(4))
def toy(request, monkeypatch):
    """Return an RNG, a vocabulary of heavily overlapping pieces over a two-letter alphabet, and texts to tokenize."""
    monkeypatch.setattr(viterbi, "STREAMS_AT_ONCE", 64)
    monkeypatch.setattr(viterbi, "LONG_STREAM", 50)
    rng = random.Random(request.param)
    pieces = sorted(
        {
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(30)),
        }
    )
    return (
        rng,
        pieces,
        ["".join(rng.choices("ab", k=rng.randrange(70))) for _ in range(150)],
    )


def test_unigram_search_finds_highest_scoring_path(toy):
    rng, pieces, texts = toy
    scores = {piece: -rng.randint(1, 40) / 8 for piece in pieces}

    @cache
    def find_best_path(text):
        suffixes = [
            piece
            for piece in sorted(pieces, key=len, reverse=True)
            if text.endswith(piece)
        ]
        paths = [
            (total + scores[suffix], (*path, suffix))
            for suffix in suffixes
            for total, path in [find_best_path(text[: -len(suffix)])]
        ]
        return max(paths, key=lambda path: path[0], default=(0, ()))

    assert find_pieces(StreamingViterbi(scores, by_merges=False), texts) == [
        p for text in texts for p in find_best_path(text)[1]
    ]


def test_bpe_search_matches_greedy_merging_with_tied_and_out_of_order_ranks(toy):
    rng, pieces, texts = toy
    scores = {piece: -float(rng.randrange(6)) for piece in pieces}

    def apply_merges(parts):
        while candidates := [
            i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in scores
        ]:
            i = max(candidates, key=lambda i: scores[parts[i] + parts[i + 1]])
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    assert find_pieces(StreamingViterbi(scores, by_merges=True), texts) == [
        p for text in texts for p in apply_merges([*text])
    ]


@pytest.mark.parametrize("repeats", [40, 400])
def test_commits_pieces_before_end_of_stream(repeats):
    search = StreamingViterbi(
        {"a": -2.0, "b": -2.0, "ab": -1.5, "bab": -1.5}, by_merges=False
    )
    commit_order = [
        position
        for positions, _ in commits(search, ["aabab" * repeats])
        for position in positions
    ]
    assert max(np.maximum.accumulate(commit_order) - commit_order) <= 3 * search.longest


def test_pair_cache_returns_correct_values_after_filling_up():
    pair_cache = PairCache(lambda a, b: a - b, slot_bits=6)
    rng = np.random.default_rng(1)
    for left, right in rng.integers(12, size=(50, 2, 20)):
        assert (pair_cache(left, right) == left - right).all()


def test_ids_match_sentencepiece_and_round_trip(spark):
    rng, codec = random.Random(1), PieceCodec.load()
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(50))) for _ in range(1_500)
    ]
    texts += [
        generate_text(rng, 200_000),
        "a" * 100_001,
        " " * 700,
        "",
        None,
        "its own ▁ sign",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    reference_tokenizer = SentencePieceProcessor(model_proto=codec.model_file)

    encoded_rows = encode_and_verify(make_documents_df(spark, rows), codec).collect()
    assert [row.doc_id for row in encoded_rows] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(encoded_rows, rows):
        assert row.ids == (None if text is None else reference_tokenizer.encode(text))
        assert (row.n_tokens, row.lossless) == (
            len(row.ids or ()),
            "▁" not in str(text),
        )


def test_decodes_special_and_invalid_ids(spark):
    # Covers control IDs, the unknown ID, out-of-vocabulary IDs and an incomplete UTF-8 sequence.
    ids_df = table(
        spark,
        "ids array<int>",
        [([1, 272, 2],), ([272, 0, -1, 99_999, None],), ([198],), ([],), (None,)],
    )
    assert [row.decoded for row in PieceCodec.load().decode(ids_df).collect()] == [
        "the",
        "the" + " ⁇ " * 4,
        "�",
        "",
        None,
    ]
