"""Exact top-k search by inner product, with branch and bound over columns.

Vectors are laid out vertically, one array per dimension. A query adds up its
scores a block of dimensions at a time; after each block the mass that is left
in both vectors bounds what the rest can still add (Cauchy-Schwarz), and only
candidates that can reach the k-th best lower bound stay in the columns.

The query set is spread over groups of candidates: a row of either side goes to
every cell it belongs to on a grid of query groups and candidate groups, so a
cell holds a bounded number of both, and best lists are merged per query.

Defined results: vectors that are null, empty, or hold a null or a component
that is not finite take no part; vectors are compared with those of equal
length; equal scores rank by the smaller id; rows repeated under one id count as
rows of their own, and a query never meets its own id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 16  # dimensions added at a time
QUERY_GROUP = 1024
COMPONENTS_PER_GROUP = 1 << 21  # candidates of a cell: 16 MB as 64-bit numbers
EXACT = 2.0**53  # whole numbers that a double holds exactly
LONG = 2**63 - 1


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        keep = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        keep = np.arange(len(scores))
    return keep[np.lexsort((ids[keep], -scores[keep]))[:k]]


def search_cell(queries: np.ndarray, query_ids: np.ndarray, columns: np.ndarray, ids: np.ndarray, k: int):
    """Yield (query id, ids, scores) of the k best columns for every query.

    ``queries`` is (n, dimensions), ``columns`` (dimensions, candidates); both
    hold whole numbers.
    """
    norm = np.sqrt(np.square(queries).sum(1).max(initial=0) * np.square(columns).sum(0).max(initial=0))
    if not norm < EXACT / 4:  # beyond a double's whole numbers: Python's own, capped to a long
        whole_q, whole_c = queries.astype(object).tolist(), columns.T.astype(object).tolist()
        for query, own in zip(whole_q, query_ids):
            found = ((min(LONG, max(-LONG, sum(int(a) * int(b) for a, b in zip(query, c)))), i) for c, i in zip(whole_c, ids) if i != own)
            best = sorted(found, key=lambda x: (-x[0], x[1]))[:k]
            yield own, [i for _, i in best], [s for s, _ in best]
        return
    starts = range(0, len(columns), BLOCK)
    left_c = [np.sqrt(np.square(columns[at + BLOCK :]).sum(0)) for at in starts]
    first = queries[:, :BLOCK] @ columns[:BLOCK]
    for query, own, partial in zip(queries, query_ids, first):
        alive = np.flatnonzero(ids != own)
        partial = partial[alive]
        for step, at in enumerate(starts):
            if step:
                partial = partial + query[at : at + BLOCK] @ columns[at : at + BLOCK, alive]
            if len(alive) > k and at + BLOCK < len(columns):
                # One unit of slack covers the rounding of the roots.
                rest = np.sqrt(np.square(query[at + BLOCK :]).sum()) * left_c[step][alive] + 1
                reach = np.partition(partial - rest, -k)[-k]
                stay = partial + rest >= reach
                alive, partial = alive[stay], partial[stay]
        best = _top(partial, ids[alive], k)
        yield own, ids[alive[best]], partial[best]


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return query_id, rank (from 1), vec_id and score of each query's k best rows.

    Components are taken as ``floor(scale * x)``, so scores are exact integers.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("_v"), F.size(vector_col).alias("dims"), is_query.alias("is_query")
    )
    n, n_queries, dims = rows.agg(F.count("*"), F.count_if("is_query"), F.max("dims")).first()
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    groups = max(2 * tasks, -(-n * (dims or 1) // COMPONENTS_PER_GROUP))
    query_groups = max(1, -(-n_queries // QUERY_GROUP))
    rows = rows.withColumn("v", F.transform("_v", lambda x: F.floor(x.cast("double") * scale).cast("double"))).drop("_v")

    def spread(df: DataFrame, own: str, own_groups: int, other: str, other_groups: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.lit(own_groups)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(other_groups - 1)))
        return df.select("id", "v", "dims", mine.alias(own), every.alias(other))

    queries = spread(rows.filter("is_query"), "query_group", query_groups, "group", groups)
    candidates = spread(rows, "group", groups, "query_group", query_groups)

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(held):
            answers = search_cell(np.stack(asked["v"]), asked["id"].to_numpy(), np.stack(held["v"]).T.copy(), held["id"].to_numpy(), k)
            for own, ids, scores in answers:
                found["query_id"] += [own] * len(ids)
                found["vec_id"] += list(ids)
                found["score"] += [int(s) for s in scores]
        return pd.DataFrame(found, dtype="int64")

    cell = ["query_group", "group", "dims"]
    best = queries.groupBy(cell).cogroup(candidates.groupBy(cell)).applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
