"""Tests for line-level deduplication, using hand-written cases."""

from floorledger.llm.line_dedup import drop_repeated_lines
from tests.llm.support import CONFLICTING_COLUMNS, make_documents_df
from tests.support import to_multiset

FOOTER = "Föoter " + "🎲" * 33
SHORT_LINE = FOOTER[:-1]
LINE_IN_FOUR_DOCS = "a line that only four documents hold, however often"


def test_keeps_repeated_line_only_in_last_document(shuffling):
    long_text = "\n".join([FOOTER, "own"] * 20_000)
    below_threshold_text = f"{LINE_IN_FOUR_DOCS}\n{LINE_IN_FOUR_DOCS}\n{SHORT_LINE}"
    cases = [
        (1, f"a\n{FOOTER}\n\n{SHORT_LINE}\n", f"a\n\n{SHORT_LINE}\n", 1),
        (2, f"\x0b FöOTER{FOOTER[6:]}\r\n{SHORT_LINE}", SHORT_LINE, 1),
        (3, f"{FOOTER}\n{FOOTER}", "", 2),
        (4, long_text, "\n".join(["own"] * 20_000), 20_000),
        (
            9,
            f"{FOOTER}\n{SHORT_LINE}\n{FOOTER}",
            f"{FOOTER}\n{SHORT_LINE}\n{FOOTER}",
            0,
        ),
        (10, f"{FOOTER.upper()}\n{SHORT_LINE}", f"{FOOTER.upper()}\n{SHORT_LINE}", 0),
        *[
            (doc_id, below_threshold_text, below_threshold_text, 0)
            for doc_id in (5, 5, 6, 7, 8)
        ],
        (1, "another text\nof the same id", "another text\nof the same id", 0),
        (None, f"{LINE_IN_FOUR_DOCS}\n{FOOTER}", LINE_IN_FOUR_DOCS, 1),
        (11, "", "", 0),
        (12, None, None, 0),
    ]
    deduped_df = drop_repeated_lines(
        make_documents_df(shuffling, [case[:2] for case in cases]).selectExpr(
            "*", "0 AS n_lines"
        )
    )

    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_lines",
        "n_dropped",
    ]
    assert to_multiset(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped")
    ) == to_multiset(
        (doc_id, expected_text, (text or "").count("\n") + 1, n_dropped)
        for doc_id, text, expected_text, n_dropped in cases
    )
