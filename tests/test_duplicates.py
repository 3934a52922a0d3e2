"""Likely duplicates against a comparison of every pair of names."""

from __future__ import annotations

import random
from collections import Counter

from sluice.operators.duplicates import digests, likely_duplicates, plain_name

SCHEMA = "id bigint, name string, plain string, group_id string"  # the last two clash with names used inside


def near(a: str, b: str) -> bool:
    if a == b:
        return True
    if min(len(a), len(b)) < 10:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return b[at + 1:] in (a[at + 1:], a[at:]) or a[at + 1:] == b[at:]


def groups(rows):
    """(id, least id of the group, its size) of all rows in groups, found pair by pair."""
    named = [(i, plain_name(name)) for i, name, *_ in rows if i is not None and name is not None and plain_name(name)]
    group = {i: i for i, _ in named}
    changed = True
    while changed:
        changed = False
        for i, a in named:
            for j, b in named:
                if group[i] < group[j] and near(a, b):
                    group[j], changed = group[i], True
    sizes = Counter(group.values())
    return sorted((i, g, sizes[g]) for i, g in group.items() if sizes[g] > 1)


def test_names_are_compared_without_case_accents_and_blanks():
    assert plain_name("  Straße \n ÁNGEL\t") == "strasse angel" == plain_name("STRASSE ángel")
    assert plain_name(" \t́ ") == ""


def test_digests_are_those_of_the_text_without_each_character():
    text = "abba\0\0x"
    assert digests(text)[1:] == [digests(text[:i] + text[i + 1:])[0] for i in range(len(text))]
    assert digests("a") != digests("a\0") and len(digests("")) == 1


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    names = [None, "", " \n", "Ab", "ab", "abc", "Nordwind Ltd", "x" * 20_000, "x" * 20_001]
    for _ in range(60):  # made-up names and slips of the pen
        name = "".join(rng.choice("abcdé ") for _ in range(rng.randrange(8, 14)))
        at = rng.randrange(len(name))
        names += [name, name.upper(), name[:at] + name[at + 1:], name[:at] + "q" + name[at:], name[:at] + "z" + name[at + 1:]]
    names += ["Nordwind  LTD"] * 40
    order = rng.sample(range(1000), len(names))
    rows = [(i, name, "x", None) for i, name in zip(order, names)] + [(None, "Nordwind Ltd", None, "y")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = likely_duplicates(frame, "id", "name").collect()
    assert sorted((r["id"], r["group_id"], r["group_size"]) for r in found) == groups(rows)
    assert {r["id"]: r["name"] for r in found}.items() <= {i: name for i, name, *_ in rows}.items()
    assert likely_duplicates(frame.limit(0), "id", "name").count() == 0
