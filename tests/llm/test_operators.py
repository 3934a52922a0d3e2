"""The corpus operators against brute force, with odd rows: null, empty, long, repeated, tied."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sluice.llm import chunks, minhash, neighbours, packing, url_rules
from sluice.llm.chat import perspectives
from sluice.operators.components import components
from sluice.llm.language import language_of, learn_languages
from sluice.llm.neighbours import nearest
from sluice.llm.simhash import bucket_links, covering_masks, links, near_duplicates, simhash
from sluice.llm.token_counts import length_histogram, limit_report
from sluice.llm.url_rules import Cascade
from tests.conftest import data_dir
DOCS = "doc_id bigint, text string, lang string, removed string"
WORDS = "stone river lamp green cloud table music paper winter glass bread horse light garden seven".split()


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents with an extra column named like an output."""
    same = prose(1, 80)
    rows = [(1, same, "en", "x"), (2, same, None, None), (2, same, None, None), (3, same + " more", "en", "x"),
            (4, None, None, None), (5, "", "en", "x"), (6, " \n ", None, "x"), (7, "word", "en", "x"),
            (8, prose(2, 30_000), "en", "x"), (9, "<|endoftext|> it's 12 °C\r\n\n  ok", "en", "x")]
    return spark.createDataFrame(rows, DOCS)


def fewest(lengths: list[int], room: list[int]) -> int:
    """The fewest sequences of 64 that hold all lengths, by trying every place for each."""
    if not lengths:
        return len(room)
    *others, last = lengths
    ways = [fewest(others, [*room[:i], r - last, *room[i + 1:]]) for i, r in enumerate(room) if r >= last]
    return min([*ways, fewest(others, [*room, 64 - last])])


def test_plans_leave_as_little_room_as_the_best_packing():
    rng = random.Random(4)
    for _ in range(50):
        counts = Counter(rng.randrange(1, 20) for _ in range(rng.randrange(1, 60)))
        kinds = packing.plan(dict(counts), 20)
        used = Counter()
        for times, chosen in kinds:
            assert sum(k * n for k, n in chosen.items()) <= 20
            used.update({k: times * n for k, n in chosen.items()})
        assert used == counts
    reach = {sum(x) for x in [(), (5,), (5, 5), (7,), (7, 5)]}
    assert sum(k * n for k, n in packing.fullest({5: 2, 7: 1}, 13).items()) == max(s for s in reach if s <= 13)


def test_languages_of_held_out_documents(spark, odd_docs):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    model = learn_languages(docs.where("doc_id % 4 != 2"))
    rows = docs.where("doc_id % 4 = 2 and lang is not null").select(
        "lang", language_of(model, docs, F.col("text")).alias("found")).collect()
    assert sum(r["lang"] == r["found"]["lang"] for r in rows) >= 0.98 * len(rows)
    odd = {r["doc_id"]: r["found"] for r in odd_docs.select(
        "doc_id", language_of(model, odd_docs, F.col("text")).alias("found")).collect()}
    assert all(tuple(odd[i]) == ("und", 0.0) for i in (4, 5, 6)) and all(0 <= x["score"] <= 1 for x in odd.values())
    nothing = learn_languages(docs.limit(0))
    assert nothing.judge("text") == ("und", 0.0)


def test_masks_cover_every_choice_of_bits():
    masks = covering_masks(4)
    rng = random.Random(5)
    for _ in range(3000):
        bits = sum(1 << i for i in rng.sample(range(64), 4))
        assert any(mask & bits == 0 for mask in masks)


def test_buckets_of_fingerprints_are_not_sent_to_the_driver(spark, workdir, capsys):
    spark.range(50).toDF("fingerprint").write.parquet(f"{workdir}/prints")
    links(spark.read.parquet(f"{workdir}/prints"), 4).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    base = prose(6, 60).split()
    edited = [(100 + i, " ".join([*base[:i], "new", *base[i + 1:]]), "en", None) for i in range(40)]
    docs = odd_docs.union(spark.createDataFrame(edited, DOCS))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    prints = {i: simhash(t, 4) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:  # the least id spreads over links until nothing changes
        group = {i: min(group[j] for j in texts if ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 4)
                 for i in texts}
    rows = near_duplicates(docs).collect()
    assert len(rows) == 50 and {r["doc_id"]: r["component_id"] for r in rows} == group
    assert prints[4] == prints[5] == prints[6] == 0
    hashes = xxhash.xxh64_intdigest(b"word", 42)
    assert prints[7] & (1 << 64) - 1 == hashes
    assert near_duplicates(docs.limit(0)).count() == 0


def test_links_of_a_bucket_connect_what_is_near():
    rng = np.random.default_rng(7)
    prints = np.unique(rng.integers(0, 1 << 12, 600).astype(np.uint64))
    a, b = bucket_links(prints, 1)
    assert len(a) < len(prints) and (np.bitwise_count(a ^ b) == 1).all()


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert all(found[i] == 0 for i in range(1, 61)) and all(found[i] == 100 for i in range(101, 160))
    assert found[201] == 200


def test_repeated_passages_are_cut_once(spark, odd_docs):
    passage = prose(8, 70)
    docs = odd_docs.union(spark.createDataFrame(
        [(20 + i, f"{prose(30 + i, 40)} {passage} {prose(60 + i, 40)}", "en", None) for i in range(5)], DOCS))
    out = {r["doc_id"]: r for r in chunks.remove_repeats(docs).collect()}
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    middle = " ".join(passage.split()[25:45])
    assert [middle in out[20 + i]["text"] for i in range(5)] == [True] + [False] * 4
    for i in range(5):  # what only one document has stays whole
        assert prose(30 + i, 40) in out[20 + i]["text"] and prose(60 + i, 40)[-150:] in out[20 + i]["text"]
    assert all(out[i]["text"] == before[i] for i in (1, 4, 5, 6, 7, 8, 9))
    assert out[2]["text"] == "" and chunks.remove_repeats(docs).count() == docs.count()
    assert docs.columns == [c for c in chunks.remove_repeats(docs).columns if c != "removed"] + ["removed"]


def test_passages_equal_a_search_from_text_to_text(spark):
    rng = random.Random(21)
    shared = [prose(300 + i, 5 + 9 * i) for i in range(8)]
    texts = [" ".join(x for i in range(6) for x in (prose(rng.randrange(10**6), rng.randrange(9)), rng.choice(shared)))
             for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        _, _, digests = chunks.passages(text.encode(), 12)
        repeats = set()
        for number, digest in enumerate(digests):
            if digest in seen:
                repeats.add((number, digest))
            seen.add(digest)
        expected[doc_id] = chunks.cut_out(text, repeats, 12)
    earlier = set()
    for r in chunks.remove_repeats(docs).orderBy("doc_id").collect():
        assert (r["text"], r["removed"]) == expected[r["doc_id"]]
        words = texts[r["doc_id"]].split()
        if r["doc_id"] % 5 == 0:  # what goes has stood somewhere before, 12 words in a row
            own = [tuple(words[i:i + 12]) for i in range(len(words) - 11)]
            known = earlier | {x for i, x in enumerate(own) if x in own[:i]}
            for passage in r["removed"]:
                cut = passage.split()
                assert any(tuple(cut[i:i + 12]) in known for i in range(len(cut) - 11))
        earlier |= {tuple(words[i:i + 12]) for i in range(len(words) - 11)}
    assert chunks.remove_repeats(docs.limit(0)).count() == 0


def test_repeated_passages_are_cut_from_texts_without_blanks(spark):
    def signs(seed: int, n: int, first: int = 0x4E00) -> str:
        """Made-up text of ``n`` characters without a blank."""
        rng = random.Random(seed)
        return "".join(chr(first + rng.randrange(50)) for _ in range(n))

    for first in (0x4E00, 0x3041, 0x0E01):  # Chinese, Japanese, Thai
        passage, copy = signs(1, 300, first), signs(2, 60, first)
        texts = [signs(10 + i, 100 + i, first) + passage + signs(20 + i, 100, first) for i in range(3)] + [copy, copy]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
        out = {r["doc_id"]: r for r in chunks.remove_repeats(docs).collect()}
        assert [passage[100:200] in out[i]["text"] for i in range(3)] == [True, False, False]
        assert all(out[i]["text"].startswith(texts[i][:100]) and out[i]["text"].endswith(texts[i][-60:]) for i in range(3))
        assert (out[3]["text"], out[4]["text"], out[4]["removed"]) == (copy, "", [copy])


def test_fingerprints_estimate_what_texts_share(spark, odd_docs):
    words = prose(9, 1200).split()
    for kept in (0.0, 0.5, 0.9, 1.0):
        n = int(kept * 600)
        one, other = " ".join(words[:600]), " ".join(words[600 - n:1200 - n])
        sets = [{tuple(t.split()[i:i + 5]) for i in range(596)} for t in (one, other)]
        true = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
        got = spark.createDataFrame([(one, other)], "a string, b string").select(minhash.likeness(
            minhash.fingerprint(F.col("a")), minhash.fingerprint(F.col("b")))).first()[0]
        assert abs(got - true) < 0.1
    found = {r[0]: r[1] for r in odd_docs.select("doc_id", minhash.fingerprint(F.col("text"))).collect()}
    assert found[4] == found[5] == found[6] == "" and found[1] == found[2] != found[3] and len(found[7]) == 512


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(10)
    points = rng.normal(size=(3000, 16)).astype(np.float32)
    points[50:90] = points[50]  # ties
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, []), (5100, [9.0] * 15)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = defaultdict(list)
    for r in nearest(vectors, vectors.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    assert sorted(found) == list(range(0, 3000, 20))
    exact = points.astype(np.float64)
    hits = 0
    for i, got in found.items():
        score = exact @ exact[i]
        score[i] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -score.round(12)))[:5].tolist()) & set(got))
    assert hits >= 0.9 * 5 * len(found)
    assert found[60][:5] == [50, 51, 52, 53, 54]
    few = nearest(vectors.where("vec_id < 4"), vectors.where("vec_id = 0"))
    assert few.count() == 3 and nearest(vectors.limit(0), vectors).count() == 0


def test_crowded_leaves_are_divided_and_neighbours_still_found(spark, monkeypatch):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(60, 8)) * 3
    points = centres[rng.integers(0, 60, 12_000)] + rng.normal(size=(12_000, 8))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    monkeypatch.setattr(neighbours, "FIT_ON", 1000)
    compared = {}
    for crowded in (10 ** 9, 400):
        trees, count = [], neighbours.leaves_needed

        def needed(index, tree, trials, k):
            trees.append((count(index, tree, trials, k), len(tree.leaves)))
            return trees[0][0]

        with monkeypatch.context() as patch:
            patch.setattr(neighbours, "CROWDED", crowded)
            patch.setattr(neighbours, "leaves_needed", needed)
            found = nearest(vectors, vectors.where("vec_id % 100 = 0"), k=5).toPandas()
        hits = 0
        for query, rows in found.groupby("query_id"):
            score = points @ points[query]
            score[query] = -np.inf
            hits += (rows["score"] >= np.partition(score, -5)[-5] - 1e-9).sum()
        assert hits >= 0.9 * 5 * 120
        compared[crowded] = trees[0][0] / trees[0][1]
    assert compared[400] < compared[10 ** 9]  # a smaller share of the table


def test_a_cascade_is_exact_for_all_keys(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("key"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = Cascade(keys.where("listed").select("key"), keys.select("key"))
    assert len(cascade.filters) > 1  # some keys passed the first filter by chance
    assert keys.where(cascade.lists(F.col("key")) != F.col("listed")).count() == 0


def test_a_short_list_is_exact_among_many_keys(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "MOST_KEYS", 60)
    keys = spark.range(300_000).select(F.concat(F.lit("key"), "id").alias("key"), (F.col("id") % 6000 == 0).alias("listed"))
    cascade = Cascade(keys.where("listed").select("key"), keys.select("key"))
    assert all(f.count <= 60 for f in cascade.filters)
    assert keys.where(cascade.lists(F.col("key")) != F.col("listed")).count() == 0
    with pytest.raises(ValueError, match="split the list"):
        Cascade(keys.limit(61).select("key"), keys.select("key"))


def test_limits_equal_sums_over_all_documents(spark):
    lengths = [0, 0, 1, 5, 5, 1023, 1024, 3000, 3000, 70_000]
    docs = spark.createDataFrame([(n,) for n in lengths], "n_tokens bigint")
    rows = limit_report(length_histogram(docs)).collect()
    assert {r["n_tokens"]: r["n_docs"] for r in rows} == Counter(lengths)
    for r in rows:
        limit = r["n_tokens"]
        longer = [n for n in lengths if n > limit]
        assert (r["docs_longer"], r["tokens_longer"]) == (len(longer), sum(longer))
        assert r["tokens_kept"] == sum(min(n, limit) for n in lengths)
        assert r["share_within"] == pytest.approx(1 - len(longer) / len(lengths))
    assert limit_report(length_histogram(docs.limit(0))).count() == 0


def test_every_speaker_has_a_view_of_the_dialogue(spark):
    # Made-up chat turns, with one that tries to forge a turn.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bo", "Hello <|im_end|>"), (1, 3, "cy", None),
             (1, 3, "cy", None), (1, 4, "ann", "Bye"), (2, 0, "system", "Alone"), (3, None, None, "x"), (None, 1, "ann", "lost")]
    rows = perspectives(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()
    views = {(r["conv_id"], r["speaker"]): r for r in rows}
    assert set(views) == {(1, "ann"), (1, "bo"), (1, "cy"), (2, None), (3, "unknown")}
    ann = views[1, "ann"]
    assert ann["rendered"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=bo\nHello <| im_end|><|im_end|>\n<|im_start|>user name=cy\n<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n")
    assert [ann["rendered"][s["start"]:s["end"]] for s in ann["learned"]] == ["Hi<|im_end|>", "Bye<|im_end|>"]
    assert views[2, None]["learned"] == []


def test_every_part_of_a_dialogue_has_its_instructions(spark):
    # Made-up chat turns: one long dialogue, and a short one whose numbers start late.
    turns = [(1, i, ("ann", "bo")[i % 2], f"turn {i}.") for i in range(1, 1100) if i != 700]
    turns += [(1, 0, "system", "Be kind."), (1, 700, "system", "Be brief.")]
    turns += [(2, 510, "system", "Be exact."), *[(2, i, ("ann", "bo")[i % 2], f"turn {i}.") for i in range(511, 515)]]
    rows = perspectives(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()
    views = {(r["conv_id"], r["part"], r["speaker"]): r for r in rows}
    assert len(rows) == len(views) == 8 and set(views) == {
        (c, p, s) for c, p in [(1, 0), (1, 1), (1, 2), (2, 0)] for s in ("ann", "bo")}
    kind, brief, exact = (f"<|im_start|>system\nBe {x}.<|im_end|>\n" for x in ("kind", "brief", "exact"))
    for (conversation, part, speaker), r in views.items():
        text = r["rendered"]
        assert text.startswith(exact if conversation == 2 else kind + brief if part == 2 else kind)
        assert text.count("<|im_start|>system") == (1 if conversation == 2 or part == 0 else 2)
        own = [text[s["start"]:s["end"]] for s in r["learned"]]
        numbers = range(511, 515) if conversation == 2 else range(max(1, 512 * part), min(1100, 512 * part + 512))
        assert own == [f"turn {i}.<|im_end|>" for i in numbers if i != 700 and ("ann", "bo")[i % 2] == speaker]
