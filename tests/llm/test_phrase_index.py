"""Phrases found through the positional index, against a search of every position.  All texts are made up."""

from __future__ import annotations

import random
import re

from sluice.llm.phrase_index import contamination

DOCS = "doc_id bigint, text string, items string, position string"
ITEMS = "item_id bigint, text string, document string"
SIZE, WITHIN = 4, 6


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text: str | None, items: list[tuple]) -> tuple:
    words, hit, exact, near = words_of(text), set(), set(), set()
    for item_id, item, _ in items:
        own = words_of(item)
        for phrase in {tuple(own[i:i + SIZE]) for i in range(max(1, len(own) - SIZE + 1))} - {()}:
            for at in range(len(words)):
                if tuple(words[at:at + len(phrase)]) == phrase:
                    hit.update(range(at, at + len(phrase)))
                    exact.add(item_id)
                if set(phrase) <= set(words[at:at + WITHIN]):
                    near.add(item_id)
    return len(words), len(hit), *(sorted(str(i) for i in ids if i is not None) for ids in (exact, near))


def test_matches_equal_a_search_of_every_position(spark):
    rng = random.Random(13)
    # Few words, one of them in every other place, so that lists are long and phrases repeat.
    common = ["The", "the", "é1", "É1", "x", "y", "z", "rare0", "rare1"]

    def made_up(n: int) -> str:
        return "".join(rng.choice(["the", rng.choice(common)]) + rng.choice([" ", ", ", "\n", "_-"]) for _ in range(n))

    docs = [(i, made_up(rng.randrange(60)), "x", "x") for i in range(80)]
    docs += [(100, None, "x", None), (101, "", None, "x"), (102, " .. ", "x", "x"), (7, made_up(40), "x", "x"),
             (None, "x y z the", "x", "x"), (103, "the " * 20_000 + "x y z the", "x", "x"), (104, "solo", "x", "x")]
    docs += docs[:2]
    items = [(i, made_up(rng.randrange(1, 12)), "x") for i in range(12)]
    items += [(20, "solo", "x"), (21, None, "x"), (22, "?!", "x"), (None, "x y z the", "x"), (23, "absent the the x", "x"),
              (24, "the the the the the", "x"), (24, "the the the the the", "x")]
    found = contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), SIZE, WITHIN).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((d[0], *expected(d[1], items))) for d in docs)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "x", "x")], DOCS), spark.createDataFrame([(1, "a b", "x")], ITEMS)
    assert contamination(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in contamination(docs, items.limit(0)).collect()] == [(1, 2, 0, [], [])]
    assert [tuple(r) for r in contamination(docs, items).collect()] == [(1, 2, 2, ["1"], ["1"])]
