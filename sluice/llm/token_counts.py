"""Token totals for every context limit, from one exact histogram of lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Lengths that are summed up together before blocks of lengths are.
BLOCK = 1024


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """How many documents have each encoded length: ``n_tokens``, ``n_docs``."""
    return lengths.groupBy(F.col(length).alias("n_tokens")).agg(F.count("*").alias("n_docs"))


def limit_report(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, with one row per length that occurs.

    For the limit ``n_tokens``: ``n_docs`` of exactly that length, ``docs_longer``
    and ``tokens_longer`` (documents beyond it and all their tokens),
    ``tokens_kept`` (all documents, the longer ones cut at the limit) and
    ``share_within``, the share of documents that fit, so that the quantile q is
    the first length whose share reaches q.  A limit between two rows keeps what
    the row below keeps, and one more token of each longer document for each
    token above it.  An empty histogram gives no rows.

    Sums run over blocks of lengths and then within each block, so no task holds
    all lengths.
    """
    block = F.floor(F.col("n_tokens") / BLOCK)
    rows = histogram.withColumn("block", block).withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("tokens"))
    later_blocks = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    later = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)

    def suffix(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    beyond = blocks.select("block", suffix("docs", later_blocks).alias("docs_beyond"),
                           suffix("tokens", later_blocks).alias("tokens_beyond"),
                           F.sum("docs").over(everything).alias("all_docs"),
                           F.sum("tokens").over(everything).alias("all_tokens"))
    return (rows.join(beyond, "block")
            .withColumn("docs_longer", F.col("docs_beyond") + suffix("n_docs", later))
            .withColumn("tokens_longer", F.col("tokens_beyond") + suffix("tokens", later))
            .select("n_tokens", "n_docs", "docs_longer", "tokens_longer",
                    (F.col("all_tokens") - F.col("tokens_longer") + F.col("n_tokens") * F.col("docs_longer"))
                    .alias("tokens_kept"),
                    (1 - F.col("docs_longer") / F.col("all_docs")).alias("share_within")))
