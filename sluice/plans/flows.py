"""Sessions of network flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.operators.history import over_days, with_days, within_day

PAIR = ["srcip", "dstip"]


def flow_sessions(flows: DataFrame, silence: int = 86_400) -> DataFrame:
    """Flows from one host to another, in sessions that end after ``silence`` seconds without any.

    Repeated rows count once.  The silence is measured from the latest end of all earlier
    flows, so a long flow bridges that of others.  Each day of a pair is put in order by
    itself, so a busy pair is shared out over its days.
    """
    instants = flows.distinct().groupBy(*PAIR, "stime").agg(
        F.max(F.greatest("stime", "ltime")).alias("end"), F.count("*").alias("flows"),
        F.count_if(F.col("label") == 1).alias("attack_flows"),
        F.sum(F.coalesce("sbytes", F.lit(0)) + F.coalesce("dbytes", F.lit(0))).alias("total_bytes"),
    ).withColumn("at", F.timestamp_seconds("stime"))
    days, in_day = over_days(PAIR), within_day(PAIR, "at")
    before = Window.unboundedPreceding, -1

    ends = with_days(instants, PAIR, "at", [F.max("end").alias("last")],
                     [F.max("last").over(days.rowsBetween(*before)).alias("earlier")])
    reach = F.greatest("earlier", F.max("end").over(in_day.rowsBetween(*before)))
    begins = F.when(reach.isNull() | (F.col("stime") > reach + silence), F.col("stime"))
    started = ends.withColumn("begins", begins).select(*instants.columns, "begins")

    named = with_days(started, PAIR, "at", [F.max("begins").alias("last")],
                      [F.max("last").over(days.rowsBetween(*before)).alias("earlier")])
    session = F.coalesce(F.max("begins").over(in_day), "earlier")
    return named.withColumn("session_start", session).groupBy(*PAIR, "session_start").agg(
        F.max("end").alias("session_end"), *[F.sum(c).alias(c) for c in ("flows", "attack_flows", "total_bytes")])
