"""Approximate nearest neighbours by inner product, with a tree of k-means.

Vectors get one more component so that all have the same length; the largest
inner product is then the smallest distance, and k-means can group them.  Each
vector lies in one leaf of a tree of centres; leaves that hold too many vectors are
divided further, so the tree grows with the table.  A query opens the nearest branch
first, from a priority queue over the whole tree, until it has seen as many
leaves as a trial against all vectors found necessary.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.sinks.intermediate import written

#: Vectors that the tree, and each division of a leaf, is fitted on, and queries of the trial, at most about.
FIT_ON, TRIALS = 20_000, 200
#: Vectors of a leaf beyond which it is divided further.
CROWDED = 1024
#: Branches of a node, and fitted vectors that a leaf holds at most.
BRANCHES, LEAF = 8, 256
#: Share of the true neighbours that the trial must find.
RECALL = 0.95
#: Vectors and queries that meet in one task, at most about.
BLOCK = 20_000
#: Pairs of a query and a vector whose scores are held at a time.
PAIRS = 2_000_000


def kmeans(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` centres of ``points``."""
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        nearest = nearest_centre(points, centres)
        centres = np.stack([points[nearest == i].mean(axis=0) for i in np.unique(nearest)])
    return centres


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)


class Tree:
    """Centres of nested groups; node 0 is the root, a node without children is a leaf."""

    def __init__(self, points: np.ndarray, rng: np.random.Generator):
        self.centre: list[np.ndarray] = [points.mean(axis=0)]
        self.children: list[np.ndarray] = []
        waiting = [points]
        while waiting:
            own, centres = waiting.pop(0), []
            if len(own) > LEAF:
                centres = kmeans(own, BRANCHES, rng)
                nearest = nearest_centre(own, centres)
                if np.bincount(nearest).max() == len(own):
                    centres = []  # all alike
            self.children.append(np.arange(len(centres)) + len(self.centre))
            self.centre.extend(centres)
            waiting.extend(own[nearest == i] for i in range(len(centres)))
        self.centre = np.stack(self.centre)
        self.leaves = np.array([i for i, c in enumerate(self.children) if not len(c)])

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        at = np.zeros(len(points), np.int64)
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, own = waiting.pop()
            children = self.children[node]
            if len(children) and len(own):
                nearest = nearest_centre(points[own], self.centre[children])
                waiting.extend((child, own[nearest == i]) for i, child in enumerate(children.tolist()))
            at[own] = node
        return at

    def grow(self, divided: dict[int, "Tree"]) -> None:
        """Put a tree in the place of each of these leaves."""
        centres, size = [self.centre], len(self.centre)
        for leaf, tree in divided.items():
            moved = [children + size - 1 for children in tree.children]  # its root is the leaf
            self.children[leaf] = moved[0]
            self.children.extend(moved[1:])
            centres.append(tree.centre[1:])
            size += len(tree.centre) - 1
        self.centre = np.concatenate(centres)
        self.leaves = np.array([i for i, c in enumerate(self.children) if not len(c)])

    def visits(self, query: np.ndarray, leaves: int, sizes: dict[int, int], least: int) -> list[int]:
        """The leaves that the search opens, the best branch first.

        There are ``leaves`` of them, or more where these hold fewer than ``least`` vectors.
        """
        waiting, seen, vectors = [(0.0, 0)], [], 0
        while waiting and (len(seen) < leaves or vectors < least):
            _, node = heapq.heappop(waiting)
            children = self.children[node]
            if not len(children):
                seen.append(node)
                vectors += sizes.get(node, 0)
                continue
            centres = self.centre[children]
            away = (centres ** 2).sum(axis=1) - 2 * centres @ query
            for distance, child in zip(away.tolist(), children.tolist()):
                heapq.heappush(waiting, (distance, child))
        return seen


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def lengthened(points: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more component that brings each to the length ``longest``."""
    return np.c_[points, np.sqrt(np.maximum(longest ** 2 - (points ** 2).sum(axis=1), 0))]


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, and not zeros only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def best(rows: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among the ``k`` best of their row; of equals those with the smaller id."""
    order = np.lexsort((ids, -score, rows))
    first = np.r_[True, np.diff(rows[order]) != 0] if len(order) else np.zeros(0, bool)
    place = np.arange(len(order))
    return order[place - place[first][np.cumsum(first) - 1] < k]


def closest(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best rows of ``vectors`` among those that reach its ``floor``."""
    ids, points = vectors["vec_id"].to_numpy(), matrix(vectors["vector"])
    query_ids, asked, floor = queries["query_id"].to_numpy(), matrix(queries["vector"]), queries["floor"].to_numpy()
    floor = floor - 1e-9 * np.abs(np.where(np.isfinite(floor), floor, 0))  # the rough product may fall short
    found = []
    step = max(1, PAIRS // len(ids))
    for at in range(0, len(asked), step):
        rough = asked[at:at + step] @ points.T
        rows, columns = np.nonzero((rough >= floor[at:at + step, None]) & (query_ids[at:at + step, None] != ids))
        rows += at
        # Summed pair by pair, equal vectors have equal scores, unlike in the product above.
        score = np.concatenate([np.zeros(0), *[
            (asked[rows[i:i + 50_000]] * points[columns[i:i + 50_000]]).sum(axis=1) for i in range(0, len(rows), 50_000)]])
        kept = best(rows, ids[columns], score, k)
        found.append((query_ids[rows[kept]], ids[columns[kept]], score[kept]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def indexed(rows: DataFrame, tree: Tree, longest: float) -> tuple[DataFrame, dict[int, int]]:
    """The vectors with their leaves, and how many each leaf holds."""
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def leaf(batch: pd.Series) -> pd.Series:
        return pd.Series(shared.value.leaf_of(lengthened(matrix(batch), longest)) if len(batch) else [], dtype="int32")

    index = written(rows.withColumn("leaf", F.pandas_udf(leaf, "int")("vector")), "vector-index")
    return index, {r["leaf"]: r["count"] for r in index.groupBy("leaf").count().collect()}


def divisions(index: DataFrame, crowded: dict[int, int], longest: float) -> dict[int, Tree]:
    """A tree for each crowded leaf, fitted on at most about ``FIT_ON`` of its vectors."""
    shares = F.broadcast(index.sparkSession.createDataFrame(  # one row per leaf of the tree
        [(leaf, min(1.0, FIT_ON / size)) for leaf, size in crowded.items()], "leaf int, share double"))
    chosen = index.join(shares, "leaf").where(
        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def fitted(own: pd.DataFrame) -> pd.DataFrame:
        points = lengthened(matrix(own.sort_values("vec_id")["vector"]), longest)
        tree = Tree(points, np.random.default_rng(0))
        return pd.DataFrame({"leaf": own["leaf"].iloc[:1], "tree": [pickle.dumps(tree)]})

    found = chosen.select("leaf", "vec_id", "vector").groupBy("leaf").applyInPandas(fitted, "leaf int, tree binary")
    return {r["leaf"]: pickle.loads(r["tree"]) for r in found.orderBy("leaf").collect()}


def leaves_needed(index: DataFrame, tree: Tree, trials: pd.DataFrame, k: int) -> int:
    """How many leaves hold ``RECALL`` of the ``k`` nearest of the trial queries among all vectors."""
    asked = trials.rename(columns={"vec_id": "query_id"}).assign(floor=-np.inf)

    def compared(batches):
        for batch in batches:
            if len(batch):
                found = closest(asked, batch, k)
                yield found.merge(batch[["vec_id", "leaf"]].drop_duplicates("vec_id"), on="vec_id")

    near = index.mapInPandas(compared, "query_id bigint, vec_id bigint, score double, leaf int")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    homes = near.withColumn("rank", rank).where(F.col("rank") <= k).groupBy("query_id").agg(
        F.collect_list("leaf").alias("leaves"))
    vectors, needed = dict(zip(asked["query_id"], matrix(asked["vector"]))), []
    for query_id, leaves in homes.collect():
        seen = tree.visits(np.r_[vectors[query_id], 0], len(tree.leaves), {}, 0)
        turn = {leaf: n for n, leaf in enumerate(seen, 1)}
        needed.extend(turn[leaf] for leaf in leaves)
    return int(np.quantile(needed, RECALL, method="higher")) if needed else 1


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product with each query.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; of equals the smaller ``vec_id`` comes first.
    ``queries`` has the columns of ``vectors``; rows of the query's own id are no
    neighbours of it.  Vectors that are null or zero, or hold null or non-finite
    components, take no part, nor do rows without an id.  Where lengths differ, only vectors
    of the most frequent length do, the greater of equally frequent ones.

    The tree is fitted on a sample of about ``FIT_ON`` vectors, and then indexes all.  Leaves
    of more than ``CROWDED`` vectors are divided by trees of their own, each fitted in its own
    task on as many vectors of the leaf, so up to some hundred million vectors a query meets
    leaves of much the same size.  Leaves and their queries meet in blocks of bounded size, so that a leaf may hold
    any share of the vectors.
    """
    spark = vectors.sparkSession
    used = usable(F.col(vector)) & F.col(vec_id).isNotNull()
    rows = vectors.where(used).select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    asked = (queries.where(used).select(F.col(vec_id).alias("query_id"), F.col(vector).alias("vector"))
             .dropDuplicates(["query_id"]))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") ** 2)
    result = "query_id bigint, vec_id bigint, score double"
    usual = (rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("count"), F.sqrt(F.max(square)))
             .orderBy(F.desc("count"), F.desc("length")).first())
    if usual is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    length, count, longest = usual
    rows, asked = rows.where(F.size("vector") == length), asked.where(F.size("vector") == length)

    share = min(1.0, FIT_ON / count)
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share * 1_000_000).toPandas()
    sample = sample if len(sample) else rows.limit(1).toPandas()
    rng = np.random.default_rng(0)
    points = lengthened(matrix(sample.sort_values("vec_id")["vector"]), longest)
    tree = Tree(points, rng)
    index, sizes = indexed(rows, tree, longest)
    crowded = {leaf: size for leaf, size in sizes.items() if size > CROWDED}
    if crowded:
        tree.grow(divisions(index, crowded, longest))
        index, sizes = indexed(rows, tree, longest)
    leaves = leaves_needed(index, tree, sample.sample(min(TRIALS, len(sample)), random_state=0), k)
    shared = spark.sparkContext.broadcast(tree)

    fitted = spark.sparkContext.broadcast((sample.sort_values("vec_id")["vec_id"].to_numpy(), points[:, :-1]))

    def opened(ids: pd.Series, batch: pd.Series) -> pd.DataFrame:
        """The leaves to search, and a score that ``k`` of the vectors there reach for certain."""
        tree, (known_ids, known), rows = shared.value, fitted.value, []
        home = tree.leaf_of(lengthened(known, longest)) if len(batch) else None
        for query_id, vector in zip(ids.tolist(), batch):
            query = vector.astype(np.float64)
            leaves_seen = tree.visits(np.r_[query, 0], leaves, sizes, k + 1)
            there = np.zeros(len(tree.centre), bool)
            there[leaves_seen] = True
            score = (known @ query)[there[home] & (known_ids != query_id)]
            rows.append((leaves_seen, np.partition(score, -k)[-k] if len(score) >= k else -np.inf))
        return pd.DataFrame(rows, columns=["leaves", "floor"])

    visits = written(
        asked.withColumn("open", F.pandas_udf(opened, "leaves array<int>, floor double")("query_id", "vector"))
        .select("query_id", "vector", "open.floor", F.explode("open.leaves").alias("leaf")), "visits")
    asking = {r["leaf"]: r["count"] for r in visits.groupBy("leaf").count().collect()}
    blocks = F.broadcast(spark.createDataFrame(  # one row per leaf of the tree
        [(i, -(-sizes.get(i, 0) // BLOCK) or 1, -(-asking.get(i, 0) // BLOCK) or 1) for i in tree.leaves.tolist()],
        "leaf int, vector_blocks int, query_blocks int"))

    def dealt(frame: DataFrame, id_column: str, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for each block of the other side."""
        numbers = F.explode(F.sequence(F.lit(0), F.col(other + "s") - 1))
        return (frame.join(blocks, "leaf")
                .withColumn(own, F.pmod(F.xxhash64(id_column), F.col(own + "s")).cast("int"))
                .withColumn(other, numbers).drop("vector_blocks", "query_blocks"))

    key = ["leaf", "vector_block", "query_block"]

    def met(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return closest(queries, vectors, k)

    found = (dealt(visits, "query_id", "query_block", "vector_block").groupBy(*key)
             .cogroup(dealt(index, "vec_id", "vector_block", "query_block").groupBy(*key)).applyInPandas(met, result))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
