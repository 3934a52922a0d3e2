"""Laws of incremental merging, checked on generated change logs.

With no late arrivals (each change arrives when it is made), merging the log
in any split into runs gives the source table as of the last run, and
replaying a run changes nothing.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sluice.operators import loads
from sluice.operators.latest import snapshot_as_of
from sluice.sinks.store import Dataset

SCHEMA = ("change_seq bigint, content_id bigint, title string, updated_at timestamp_ntz, "
          "arrived_at timestamp")
BASE = dt.datetime(2024, 1, 1)

changes = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 40), st.sampled_from(["a", "b", None])),
                   min_size=1, max_size=25)
splits = st.lists(st.integers(0, 41), min_size=1, max_size=4)


def _log(spark, rows):
    data = []
    for seq, (key, minute, title) in enumerate(rows):
        at = BASE + dt.timedelta(minutes=minute)
        data.append((seq, key, title, at, at.replace(tzinfo=dt.timezone.utc)))
    return spark.createDataFrame(data, SCHEMA)


def _run(target, log, instant):
    source = snapshot_as_of(log, instant, ["content_id"], "updated_at", "change_seq")
    batch = loads.cursor_batch(source, "updated_at", target.mark())
    loads.merge_load(target, batch, ["content_id"], "updated_at", "change_seq")


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=changes, cuts=splits)
def test_any_split_into_runs_equals_the_source(spark, workdir, rows, cuts):
    log = _log(spark, rows)
    last = BASE + dt.timedelta(minutes=42)
    instants = sorted({BASE + dt.timedelta(minutes=m) for m in cuts}) + [last]
    target = Dataset(spark, workdir, "laws").table(f"t{abs(hash((tuple(rows), tuple(cuts))))}")
    for instant in instants:
        _run(target, log, instant)
    expected = snapshot_as_of(log, last, ["content_id"], "updated_at", "change_seq")
    assert sorted(target.read().collect()) == sorted(expected.collect())
    version, mark = target.current().version, target.mark()
    before = sorted(target.read().collect())
    _run(target, log, last)
    assert sorted(target.read().collect()) == before and target.mark() == mark
    assert target.current().version >= version
