"""The period lookup against a comparison of every instant with every period, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from sluice.operators.periods import SIZES, _blocks, latest_covering
from tests.conftest import data_dir

PERIODS = "owner bigint, id bigint, start timestamp_ntz, end timestamp_ntz, plan bigint"


def test_lookup_equals_comparing_all_pairs(spark):
    rng = random.Random(8)

    def instant() -> dt.datetime:
        at = dt.datetime(2023, 12, 25) + dt.timedelta(seconds=rng.randrange(40 * 86_400))
        return rng.choice([at, at.replace(hour=0, minute=0, second=0), at.replace(microsecond=1)])

    # Owner 1 has most of the rows; some periods end before they begin or share their start.
    periods = [(rng.choice([1, 1, 1, 2, None]), i, rng.choice([instant(), None, dt.datetime(2024, 1, 1)]),
                rng.choice([instant(), None, dt.datetime(2024, 1, 1)]), rng.choice([10, 20, None])) for i in range(120)]
    periods.append((3, 500, dt.datetime(1969, 7, 1, 12), None, 30))
    points = [(rng.choice([1, 1, 2, 3, None]), instant()) for _ in range(400)] + [(1, None), (9, dt.datetime(2024, 1, 1))]
    expected = set()
    for owner, at in points:
        held = [(s, i, plan) for o, i, s, e, plan in periods
                if None not in (o, s, at) and o == owner and s <= at and (e is None or e > at)]
        if held:
            expected.add((owner, at, max(held, key=lambda x: x[:2])[2]))
    found = latest_covering(spark.createDataFrame(points, "owner bigint, at timestamp_ntz"),
                            spark.createDataFrame(periods, PERIODS), "owner", "at", "start", "end", "id", ["plan"])
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_blocks_and_periods_are_not_sent_to_the_driver(spark, capsys):
    changes, periods = (spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
                        for name in ("content_changes", "accounts_subscription"))
    latest_covering(changes, periods, "account_id", "updated_at", "start_date", "end_date",
                    "account_subscription_id", ["subscription_id"]).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_period_takes_few_blocks_however_long_it_is(spark):
    days = spark.createDataFrame([(0, 2_932_897), (19_001, 19_002), (5, 5), (7, 3), (-20, 20_000)], "a int, b int")
    for r in days.select("a", "b", _blocks(F.col("a"), F.col("b")).alias("blocks")).collect():
        covered = sorted(day for b in r["blocks"] for day in range(b["number"] << b["size"], (b["number"] + 1) << b["size"]))
        assert covered == list(range(r["a"], r["b"])) and len(r["blocks"]) <= 2 * len(SIZES)
