"""Tests for grouping game name variants by edit distance. The names are synthetic."""

import random

from floorledger.reports import games
from tests.support import to_multiset, make_input_df, make_staged_row


def test_name_groups_match_brute_force_reference(spark):
    rng, alphabet = random.Random(3), "abcd\U0001f3b2"
    names = {
        "".join(rng.choices(alphabet, k=rng.choice([0, 1, 4, 5, 5, 6])))
        for _ in range(500)
    }
    names |= {"x" * 700 + suffix for suffix in ("", "y", "yz", "ab" * 3)}
    groups = {name: frozenset([name]) for name in names}
    for name in names:
        splits = [
            (name[:pos], name[pos + width :])
            for pos in range(len(name) + 1)
            for width in (0, 1)
        ]
        for variant in names & {
            left + char + right
            for left, right in splits
            for char in ["", *alphabet, *"xyz"]
        }:
            groups |= dict.fromkeys(
                groups[name] | groups[variant], groups[name] | groups[variant]
            )

    result_df = games.group_name_variants(
        make_input_df(
            spark, "egm_staged", [make_staged_row(game=name) for name in names]
        )
    )
    assert to_multiset(result_df) == to_multiset(
        (name, 1, min(group), len(group)) for name, group in groups.items()
    )


def test_long_names_are_grouped_only_within_one_edit_at_any_position(spark):
    rng, groups = random.Random(4), []
    for pos in range(131):
        for char, width in (("#", 0), ("#", 1), ("", 1)):
            name = "".join(rng.choices("abcdefgh", k=130))
            groups += [
                {name, name[:pos] + char + name[pos + width :]},
                {f"{name[:pos]}%%%{name[pos:]}"},
            ]

    result_df = games.group_name_variants(
        make_input_df(
            spark,
            "egm_staged",
            [make_staged_row(game=name) for group in groups for name in group],
        )
    )
    assert to_multiset(result_df) == to_multiset(
        (name, 1, min(group), len(group)) for group in groups for name in group
    )
