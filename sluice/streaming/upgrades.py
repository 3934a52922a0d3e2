"""The first-upgrade report kept current while plan history arrives as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.days import fractional_day_diff, inclusive_day_count
from sluice.operators.loads import merge_load
from sluice.plans.report import DEFAULT_PLAN, plan_ids
from sluice.sinks.store import StoredTable
from sluice.streaming.changelog import run_stream

UPGRADE_COLUMNS = ("account_id bigint, account_name string, created_at timestamp_ntz, "
                   "first_upgrade timestamp_ntz, days_to_upgrade bigint")


def upgrade_stream(history: DataFrame, accounts: DataFrame, plans: DataFrame, target: StoredTable,
                   checkpoint: str, plan: str = DEFAULT_PLAN, buckets: int | None = None) -> StoredTable:
    """Keep each account's first start on ``plan`` in ``target``, one row per account.

    Spark's state store holds the earliest start of each account, so no history is read
    again.  Each micro-batch hands on the accounts it had rows of, and their report rows
    replace the stored ones.  An earliest start can only move back, whatever the order of
    arrival, and a batch that is applied again after a restart gives the same rows.
    Periods without a start count: such an account has a null first start.

    The state lies in as many parts as ``spark.sql.shuffle.partitions`` names at the first
    start.  Where it outgrows the executors' memory, choose Spark's RocksDB state store.
    """
    firsts = (history.join(plan_ids(plans, plan), "subscription_id", "left_semi")
              .groupBy("account_id").agg(F.min("start_date").alias("first_upgrade")))

    def apply(changed: DataFrame, epoch_id: int) -> None:
        rows = accounts.select("account_id", "account_name", "created_at").join(changed, "account_id").select(
            "account_id", "account_name", "created_at", "first_upgrade",
            inclusive_day_count(fractional_day_diff("created_at", "first_upgrade")).alias("days_to_upgrade"))
        merge_load(target, rows, ["account_id"], cursor=None, buckets=buckets)

    run_stream(firsts, checkpoint, apply, output_mode="update")
    return target
