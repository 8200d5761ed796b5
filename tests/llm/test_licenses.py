"""Tests for the license scan, using hand-written cases and a brute-force Dice coefficient reference."""

import random
import re
from itertools import combinations, pairwise

from floorledger.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_TEXTS,
    default_templates,
)
from floorledger.llm.licenses import scan_licenses
from tests.llm.support import make_documents_df, generate_text
from tests.support import to_multiset, get_physical_plan


def test_identifies_license_from_notices_headers_and_full_texts(spark):
    filler = generate_text(random.Random(1), 30_000)
    comment = "".join(
        f" * {line}\n" for line in LICENSE_TEXTS["Apache-2.0"].splitlines()
    )
    cases = [
        *default_templates(),
        ("CC-BY-NC-4.0", f"{filler}\nLICENCED UNDER CC BY-NC 4.0!\n{filler}"),
        ("Apache-2.0", f"/*\n{comment} */\n\n{filler}"),
        (
            "MIT",
            f"MIT License\n\nCopyright (c) 2020 Made-up Ltd\n{LICENSE_TEXTS['MIT'].replace('AUTHORS', 'MAKERS')}",
        ),
        (ALL_RIGHTS_RESERVED, "Copyright 2020 Made-up Ltd. All rights reserved."),
        (None, "She drove without a license under the bridge."),
        (None, "Licensed under the Apache License, Version 1.1"),
        *((None, text) for text in ("license", "\n\n", "", None)),
    ]
    rows = [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    scanned_df = scan_licenses(
        make_documents_df(spark, [*rows, rows[0], (None, rows[0][1])]).repartition(2)
    )

    expected = [(doc_id, license_id) for doc_id, (license_id, _) in enumerate(cases)]
    assert to_multiset(scanned_df.select("doc_id", "license_id")) == to_multiset(
        [*expected, expected[0], (None, cases[0][0])]
    )


def test_matches_inline_and_standalone_notices_once(spark):
    filler = generate_text(random.Random(3), 200)
    rows = [
        (
            1,
            f"{filler}\n{filler}. Licensed under the Apache License, Version 2.0. {filler}",
        ),
        (2, "Home | Contact | All rights reserved | Made-up Ltd"),
        (3, "Copyright 2020 Made-up Ltd. All rights reserved."),
        (4, f"{filler}. They were released under the bridge. {filler}"),
    ]
    matches_df = scan_licenses(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert to_multiset(
        matches_df.select("doc_id", "license_id", "unit", "ordinal")
    ) == to_multiset(
        [
            (1, "Apache-2.0", "sentence", 1),
            (2, ALL_RIGHTS_RESERVED, "sentence", 0),
            (3, ALL_RIGHTS_RESERVED, "line", 0),
        ]
    )


def test_fuzzy_full_text_match_takes_precedence_over_exact_short_notice(spark):
    terms = LICENSE_TEXTS["BSD-3-Clause"].replace("COPYRIGHT HOLDER", "MAKER")
    text = f"Copyright (c) 2020 Made-up Ltd. All rights reserved.\n{terms}"
    (row,) = scan_licenses(make_documents_df(spark, [(1, text)])).collect()
    assert (row.license_id, row.matches[0].license_id) == (
        "BSD-3-Clause",
        ALL_RIGHTS_RESERVED,
    )
    assert 0.9 < row.dice < 1


def test_matches_full_texts_and_wrapped_notices_once_in_long_documents(spark):
    rng = random.Random(4)
    filler = "\n".join(generate_text(rng, 12) for _ in range(100))
    # A synthetic source file with a license header.
    header = "".join(
        f"# {line}\n" for line in LICENSE_TEXTS["BSD-3-Clause"].splitlines()
    )
    rows = [
        (1, f"{filler}\n{LICENSE_TEXTS['BSD-2-Clause']}\n{filler}"),
        (
            2,
            f"# Copyright (c) 2020 Made-up Ltd. All rights reserved.\n{header}\n{filler}",
        ),
        (3, f"{filler}. Licensed under the Apache\nLicense, Version 2.0. {filler}"),
        (
            4,
            f"{filler}. {' '.join(LICENSE_TEXTS['BSD-3-Clause'].split())} {generate_text(rng, 1_000)}",
        ),
        (
            5,
            f"{filler}\n\nReleased under\nthe MIT License\n\n{filler}. Released under the\nMIT License. {filler}",
        ),
    ]
    scanned_rows = scan_licenses(make_documents_df(spark, rows)).collect()
    assert [row.license_id for row in scanned_rows] == [
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Apache-2.0",
        "BSD-3-Clause",
        "MIT",
    ]
    assert [
        [(match.dice, match.unit, match.ordinal) for match in row.matches]
        for row in scanned_rows
    ] == [
        [(1, "run", 101)],
        [(1, "run", 2), (1, "line", 0)],
        [(1, "run", 99)],
        [(1, "run", 99)],
        [(1, "run", 203), (1, "paragraph", 1)],
    ]


def test_finds_best_match_spanning_any_number_of_lines(spark):
    rng = random.Random(5)

    def get_bigrams(lines):
        return set(pairwise(" ".join(lines).split()))

    def generate_words(limit):
        return " ".join(rng.choices("abcdef", k=rng.randrange(limit)))

    templates = [(f"T{i}", f"a b {generate_words(20)}") for i in range(10)] + [
        ("long", "u v w w x y z")
    ]
    texts = [[generate_words(5) for _ in range(12)] for _ in range(150)] + [
        ["u v", *["w"] * 200, "x y", "z"]
    ]
    template_bigrams = [(name, get_bigrams([template])) for name, template in templates]
    expected = []
    for lines in texts:
        span_bigrams = {
            frozenset(get_bigrams(lines[start:end]))
            for start, end in combinations(range(len(lines) + 1), 2)
        }
        best = max(
            (2 * len(a & b) / (len(a) + len(b)), len(a & b), name)
            for a in span_bigrams
            for name, b in template_bigrams
        )
        expected.append([best] * (best[0] >= 0.6))

    docs_df = make_documents_df(
        spark,
        enumerate(
            "".join(line + rng.choice(("\n", ". ", "\n\n")) for line in t)
            for t in texts
        ),
    )
    scanned_rows = scan_licenses(docs_df, templates, min_dice=0.6).collect()
    assert [
        [match[:3] for match in row.matches[:1]] for row in scanned_rows
    ] == expected
    assert 30 < sum(map(len, expected)) < len(texts)


def test_size_bound_pruning_drops_no_matches(spark):
    rng = random.Random(2)

    def get_bigrams(text):
        return set(pairwise(re.findall(r"\w+", text)))

    def generate_line():
        return " ".join(rng.choices("abcde", k=rng.randrange(12)))

    templates = [(f"T{i}", generate_line()) for i in range(30)]
    texts = ["\n".join(generate_line() for _ in range(3)) for _ in range(200)]
    expected = []
    for doc_id, text in enumerate(texts):
        for ordinal, a in enumerate(map(get_bigrams, text.split("\n"))):
            template_bigrams = [
                (name, get_bigrams(template))
                for name, template in templates
                if get_bigrams(template)
            ]
            best = max(
                (2 * len(a & b) / (len(a) + len(b)), len(a & b), name)
                for name, b in template_bigrams
            )
            expected += [(doc_id, *best, "line", ordinal)] * (best[0] >= 0.5)

    scanned_df = scan_licenses(
        make_documents_df(spark, enumerate(texts)), templates, min_dice=0.5
    )
    assert to_multiset(
        scanned_df.selectExpr("doc_id", "inline(matches)").filter("unit = 'line'")
    ) == to_multiset(expected)
    assert len(expected) > 100 and "Exchange" not in get_physical_plan(scanned_df)


def test_empty_template_list_returns_no_matches(spark):
    assert scan_licenses(
        make_documents_df(spark, [(1, "All rights reserved")]), []
    ).collect() == [(1, None, None, [])]
