"""The filter audit against a plain count, on rows made up for the test."""

from __future__ import annotations

import itertools
import random
import re

from sluice.llm.filter_audit import filter_audit, measured

DOCS = "doc_id bigint, text string, source string, good string"
LABELS = "doc_id bigint, quality int, toxic int, part string"
RNG = random.Random(11)


def made_up(words: int, repeats: bool, capitals: bool, symbol: bool) -> str:
    """A text that fails the filters asked for."""
    text = " ".join(("a" if repeats else f"é{i}") + ("B" if capitals else "") for i in range(words))
    return text + (" 5 %" if symbol else "")


def failed(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(name for name, fails in (
        ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
        ("C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)), ("D", re.search("[#$%&*|]", text))) if fails)


def expected(docs: list[tuple], labels: list[tuple]) -> set[tuple]:
    """Applies the filters one after another, for every part and order."""
    judged = {i: (q == 1, t == 1) for i, q, t, _ in labels}
    rows = []
    for doc_id, text, source, _ in docs:
        text = text or ""
        copy = any(i < doc_id and (t or "") == text for i, t, *_ in docs)
        rows.append((source or "", failed(text) + "E" * copy, *judged.get(doc_id, (False, False))))
    steps, shapley = {}, {}
    for part in {r[0] for r in rows}:
        for order in itertools.permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                all_failed = sum(r[0] == part and name in r[1] for r in rows)
                left = [r for r in left if name not in r[1]]
                steps[part, "".join(order), step] = (
                    len(left), len(gone), all_failed - len(gone), sum(r[0] == part and r[1] == name for r in rows),
                    sum(r[2] for r in gone), sum(r[3] for r in gone))
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    return {(*key, *values, shapley[key[0], key[1][key[2] - 1]]) for key, values in steps.items()}


def test_audit_equals_filters_applied_one_by_one(spark):
    kinds = list(itertools.product((3, 250), (False, True), (False, True), (False, True)))
    docs = [(i, made_up(*RNG.choice(kinds)), RNG.choice(["web", "wiki", None, ""]), "x") for i in range(150)]
    docs += [(200, None, "web", "x"), (201, "", "web", None), (202, " \n\t ", None, "x"), (203, "w " * 40_000, "long", "x")]
    RNG.shuffle(docs)
    labels = [(i, RNG.choice([0, 1, None]), RNG.choice([0, 1]), "x") for i in range(0, 204, 2)] + [(999, 1, 1, "x")]
    found = filter_audit(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == 4 * 600 and set(rows) == expected(docs, labels)


def test_repeated_rows_rows_without_id_and_empty_tables(spark):
    labels = spark.createDataFrame([(1, 1, 0, "x"), (1, None, 1, "x"), (None, 1, 1, "x")], LABELS)
    docs = spark.createDataFrame([(None, "one", "a", "x"), (1, "one", "a", "x"), (1, "one", "a", "x")], DOCS)
    row = filter_audit(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (row["kept"], row["removed"], row["good_lost"], row["toxic_lost"]) == (1, 2, 1, 1)
    assert filter_audit(docs.limit(0), labels).count() == 0
    assert filter_audit(docs, labels.limit(0)).count() == 600


def test_measures_of_odd_texts():
    assert measured(b"") == (0, 0, 0, 0, 0)
    assert measured("\x1f É B\xa0B B #".encode()) == (5, 5, 3, 11, 1)
    assert measured(b"a A a\n") == (3, 2, 1, 6, 0)
