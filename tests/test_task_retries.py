"""Loads give exact results when tasks fail and are retried.

A separate Spark process allows task retries (``local[2,3]``); its source
fails the first attempt of every task, as a lost executor would.
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent("""
    import datetime as dt, json, sys, tempfile
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F
    from sluice.operators import loads
    from sluice.sinks.store import Dataset

    spark = (SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")

    # Test-only failure injection: every task's first attempt fails.
    @F.udf("bigint")
    def flaky(value):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated lost executor")
        return value

    base = dt.datetime(2024, 1, 1)
    rows = [(i % 50, f"v{i}", base + dt.timedelta(minutes=i), i) for i in range(400)]
    df = spark.createDataFrame(rows, "id bigint, v string, ts timestamp_ntz, seq bigint") \\
        .repartition(4).withColumn("id", flaky("id"))
    target = Dataset(spark, tempfile.mkdtemp(), "retries").table("t")
    first = loads.merge_load(target, df, ["id"], "ts", "seq", buckets=3)
    second = loads.append_load(Dataset(spark, tempfile.mkdtemp(), "r").table("a"), df)
    print(json.dumps({"read": first.rows_read, "written": first.rows_written,
                      "in_target": first.rows_in_target, "mark": str(first.cursor_mark),
                      "stored": target.read().count(), "appended": second.rows_in_target}))
""")


def test_counts_and_marks_are_exact_under_task_retries(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-c", SCRIPT], capture_output=True, text=True,
                          env=env, cwd=str(tmp_path), timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    got = json.loads(done.stdout.strip().splitlines()[-1])
    assert got == {"read": 400, "written": 50, "in_target": 50, "mark": "2024-01-01 06:39:00",
                   "stored": 50, "appended": 400}
