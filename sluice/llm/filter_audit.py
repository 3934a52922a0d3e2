"""How quality filters overlap, and what each one removes in every order of application.

A table-driven transducer reads the UTF-8 bytes of each text once.  It counts
words, capitals, code points and symbols, and reports where words start and end;
those spans go into a hash table that compares the words' bytes where hashes are
equal.  The filters then decide on the counts, and on whether a text is a copy.
"""

from __future__ import annotations

import itertools
import json
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.sinks.intermediate import written

#: States of the transducer: after a blank (also at the start) and within a word.
BLANK, WORD = 0, 1
#: What it reports for a byte, as bits.
STARTS, ENDS, CAPITAL, CODE_POINT, SYMBOL = 1, 2, 4, 8, 16
BLANKS, SYMBOLS = b" \t\n\x0b\x0c\r", b"#$%&*|"
#: The filters' names; each one's place is its bit in a set of failed filters.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")


def transducer() -> tuple[np.ndarray, np.ndarray]:
    """The next state for each byte, and the report for each state and byte.

    Whatever the state, a byte leads to the same next one, so all states of a text
    are looked up at once.
    """
    after, report = np.full(256, WORD, np.uint8), np.zeros((2, 256), np.uint8)
    after[list(BLANKS)] = BLANK
    for state, byte in itertools.product((BLANK, WORD), range(256)):
        report[state, byte] = ((STARTS if state < after[byte] else 0) | (ENDS if state > after[byte] else 0)
                               | (CAPITAL if ord("A") <= byte <= ord("Z") else 0)
                               | (CODE_POINT if byte & 0xC0 != 0x80 else 0) | (SYMBOL if byte in SYMBOLS else 0))
    return after, report


AFTER, REPORT = transducer()


def measured(data: bytes) -> tuple[int, int, int, int, int]:
    """Words, different words, capitals, code points and symbols of a UTF-8 text."""
    part = np.frombuffer(data, np.uint8)
    state = np.zeros(len(part) + 1, np.uint8)
    np.take(AFTER, part, out=state[1:])
    reported = REPORT[state[:-1], part]
    counts = np.bincount(reported, minlength=32)
    starts = np.flatnonzero(reported & STARTS).tolist()
    ends = np.flatnonzero(reported & ENDS).tolist()
    if len(ends) < len(starts):
        ends.append(len(data))
    different = {data[a:b] for a, b in zip(starts, ends)}
    bits = np.arange(len(counts))
    return (len(starts), len(different), *(int(counts[bits & x > 0].sum()) for x in (CAPITAL, CODE_POINT, SYMBOL)))


def measures(text: Column) -> Column:
    """``words``, ``distinct``, ``capitals``, ``code_points`` and ``symbols`` of each whole text (null: empty)."""
    names = ("words", "distinct", "capitals", "code_points", "symbols")

    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measured(t or b"") for t in texts], columns=names, dtype="int64")

    return F.pandas_udf(counted, ", ".join(f"{n} bigint" for n in names))(text.cast("binary"))


def failed_by_text(found: Column) -> Column:
    """The filters that a text fails by its ``measures``, as bits.

    A: under 200 words.  B: under half of its words are different.  C: over 2 % of
    its characters are capitals.  D: it holds a symbol.
    """
    fails = (found["words"] < 200, 100 * found["distinct"] < 50 * found["words"],
             100 * found["capitals"] > 2 * found["code_points"], found["symbols"] > 0)
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs``, ``good`` and ``toxic``: documents for each ``part`` and set of ``failed`` filters.

    Filter E fails a text that a smaller ``doc_id`` also has.  Of each text only the
    first row passes, so one partial aggregate finds the rows that do, and all others
    are what is left: no group of copies meets in one task.
    """
    found = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"), measures(F.col("text")).alias("found"))
    judged = labels.groupBy(F.col("doc_id").alias("of")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kind = ["part", "failed", "good", "toxic"]
    rows = written(
        found.withColumn("failed", failed_by_text(F.col("found"))).drop("found")
        .join(judged, F.col("doc_id") == F.col("of"), "left").drop("of").fillna(0, ["good", "toxic"]), "filter-results")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *kind))
    firsts = rows.groupBy("digest").agg(first.alias("first")).select("first.*").groupBy(*kind).agg(F.count("*").alias("n"))
    copied = F.col("failed").bitwiseOR(F.lit(COPY)).alias("failed")
    every = rows.groupBy(*kind).agg(F.count("*").alias("n")).select("part", copied, "good", "toxic", "n")
    less = firsts.select("part", copied, "good", "toxic", -F.col("n"))
    return every.union(less).union(firsts).groupBy("part", "failed").agg(
        F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def places(names: str) -> list[dict]:
    """Each filter after each set of earlier ones, and all orders in which it stands there."""
    orders = defaultdict(list)
    for order in itertools.permutations(range(len(names))):
        for step, own in enumerate(order):
            orders[own, sum(1 << i for i in order[:step]), step + 1].append("".join(names[i] for i in order))
    return [{"own": 1 << own, "earlier": earlier, "step": step, "orders": found}
            for (own, earlier, step), found in orders.items()]


def order_report(counts: DataFrame, names: str = FILTERS) -> DataFrame:
    """What each filter removes at each step of every order, from ``failure_counts``.

    A filter's work depends on which ones came before, not on their order, so each
    such set is summed up once and then listed under all its orders.
    """
    cases = F.from_json(F.lit(json.dumps(places(names))),
                        "array<struct<own:int,earlier:int,step:int,orders:array<string>>>")
    rows = counts.withColumn("case", F.explode(cases)).select("*", "case.*")
    fails, gone = (F.col("failed").bitwiseAND(F.col(c)) != 0 for c in ("own", "earlier"))
    alone = F.lit(len(names)) * np.prod(range(1, len(names))).item() / F.bit_count("failed")

    def total(condition: Column, what: str | Column = "docs") -> Column:
        return F.sum(F.when(condition, F.col(what) if isinstance(what, str) else what).otherwise(0)).cast("bigint")

    return (rows.groupBy("part", "own", "earlier", "step", "orders").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"), total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost"),
        total(fails, F.col("docs") * alone).alias("shapley"))
        .withColumn("filter_order", F.explode("orders"))
        .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                "good_lost", "toxic_lost", "shapley"))


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step`` for the filters A to E.

    ``docs`` has ``doc_id``, ``text`` and ``source`` (the part; null: ""), ``labels``
    has ``doc_id``, ``quality`` and ``toxic``; other columns are ignored.  Counted are
    the documents kept after the step, removed by it, failing its filter but removed
    before (``redundant``), failing no other filter (``unique_fails``), and lost
    though labelled good or toxic.  ``shapley`` sums what the filter removes over all
    orders.

    A null text is empty.  Rows without an id count as the last copies of their text.
    Where one id has a text in several rows, all but one of them are copies.  Several
    labels of one document count as one that is good or toxic if any is.  Without
    documents there are no rows.
    """
    return order_report(failure_counts(docs, labels))
