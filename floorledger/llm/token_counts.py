"""Exact incremental token counts, with an update cost that scales with the edits rather than the documents.

``TokenCounter.index`` tokenizes a corpus once and builds a segment tree per document, which can be stored with
its text. ``TokenCounter.apply_edits`` applies edits to indexed rows and returns them ready for further edits.
"""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorledger.llm.columns import BatchFunction, batch_udf, text_or_empty
from floorledger.llm.lookups import materialize_lookup
from floorledger.llm.token_tree import PRE_TOKEN, TokenTree
from floorledger.llm.vocabularies import read_vocabulary

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# tiktoken's regex engine overflows its stack on a million consecutive spaces.
_MAX_ENCODER_SPLIT_LENGTH = 100_000
_TOKEN_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using a byte-level BPE vocabulary. Special token strings are treated as ordinary text."""

    rank_file: bytes
    segment_length: int

    @classmethod
    def load(
        cls, path: str | os.PathLike | None = None, segment_length: int = 256
    ) -> "TokenCounter":
        """Load a BPE rank file. Shorter segments make edits cheaper and trees larger, but do not affect counts."""
        if segment_length < 1:
            raise ValueError("A segment holds at least one character.")
        return cls(read_vocabulary(path, DEFAULT_VOCABULARY), segment_length)

    def index(self, docs: DataFrame) -> DataFrame:
        """Add ``token_tree`` and ``n_tokens`` columns to ``docs``.

        Null or empty text has zero tokens. Rows are counted independently, regardless of ``doc_id``. Existing
        columns with either name are overwritten; other columns are preserved.
        """

        def make_batch_fn() -> BatchFunction:
            count_tokens = self._counting_function()

            def build_trees(texts: pa.Array) -> list[tuple]:
                trees = (
                    TokenTree.of(text, count_tokens, self.segment_length)
                    for text in texts.to_pylist()
                )
                return [(tree.chars, tree.tokens) for tree in trees]

            return build_trees

        return _with_token_count(
            docs.withColumn(
                "token_tree",
                batch_udf(_TOKEN_TREE_SCHEMA, make_batch_fn)(text_or_empty()),
            )
        )

    def apply_edits(self, indexed_docs: DataFrame) -> DataFrame:
        """Apply and drop the ``edits`` column, updating ``text``, ``token_tree`` and ``n_tokens``.

        An edit replaces ``length`` characters at the zero-based ``start`` with ``replacement``. A row's edits apply
        sequentially, each to the previous result. ``chars_encoded`` is the number of characters re-encoded.

        Ranges are clamped to the text. A null length or replacement counts as empty; edits with a null start are
        skipped. Null text is edited as empty and stays null if the result is empty. Other columns are preserved.
        """

        def make_batch_fn() -> BatchFunction:
            count_tokens = self._counting_function()
            return lambda batch: [
                self._edited(row, count_tokens) for row in batch.to_pylist()
            ]

        edit_udf = batch_udf(
            f"text string, token_tree {_TOKEN_TREE_SCHEMA}, chars_encoded long",
            make_batch_fn,
        )
        edited_docs = indexed_docs.withColumn(
            "edits", edit_udf(F.struct("text", "token_tree", "edits"))
        )
        updated_columns = {
            name: F.col("edits")[name]
            for name in ("text", "token_tree", "chars_encoded")
        }
        return _with_token_count(edited_docs.withColumns(updated_columns).drop("edits"))

    def _edited(self, row: dict, count: Callable[[str], int]) -> tuple:
        tree = TokenTree(
            row["text"] or "",
            **row["token_tree"],
            count=count,
            segment_length=self.segment_length,
        )
        for edit in row["edits"] or ():
            if edit and edit["start"] is not None:
                tree.replace(
                    edit["start"],
                    edit["start"] + (edit["length"] or 0),
                    edit["replacement"] or "",
                )
        text = None if row["text"] is None and not tree.chars[1] else tree.text
        return text, (tree.chars, tree.tokens), tree.encoded

    def _counting_function(self) -> Callable[[str], int]:
        pairs = map(bytes.split, self.rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}

        @cache
        def get_encoder(pattern: str) -> Callable[[str], list[int]]:
            return tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            ).encode_ordinary

        def count_tokens(text: str) -> int:
            if len(text) <= _MAX_ENCODER_SPLIT_LENGTH:
                return len(get_encoder(PRE_TOKEN)(text))
            return sum(
                len(get_encoder("(?s).+")(pre_token))
                for pre_token in regex.findall(PRE_TOKEN, text)
            )

        return count_tokens


def with_edits(indexed_docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an ``edits`` array from a table of ``doc_id``, ``sequence``, ``start``, ``length`` and ``replacement``.

    Edits are sorted by ``sequence``, with the other columns as tie-breakers. Identical edits are deduplicated, and
    edits for a null or unknown ``doc_id`` are ignored. Like its text, a document's edits must fit in one row;
    apply a longer history in batches by ``sequence`` range.
    """
    sorted_edits = F.sort_array(
        F.collect_set(F.struct("sequence", "start", "length", "replacement"))
    )
    edits_by_doc = materialize_lookup(
        edits.groupBy("doc_id").agg(sorted_edits.alias("edits"))
    )
    return indexed_docs.drop("edits").join(edits_by_doc, "doc_id", "left")


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tokens", F.col("token_tree.tokens")[1].cast("long"))
