"""Exact top-k search by inner product, term at a time.

Rows are sparse vectors: (term, weight) postings, where an array column is read as one
weight per position and zeros are left out.  Candidates and queries are dealt into blocks;
each pair of blocks is one task group that scatters every query term's weighted postings
into a dense score array, selects the block's best k by partition, and hands at most k rows
per query to the final merge.  Nothing is pruned, so the result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidate rows and query rows that meet in one task group.
BLOCK_ROWS = 16_384
QUERY_ROWS = 1_024

_HIT = "query_id long, vec_id long, score long"


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component as longs; null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _postings(vectors: pd.Series) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """term -> (row numbers, weights) of the rows whose weight is not zero."""
    lengths = np.fromiter(map(len, vectors), np.int64, len(vectors))
    if not lengths.sum():
        return {}
    weights = np.concatenate(list(vectors)).astype(np.int64)
    rows = np.repeat(np.arange(len(vectors)), lengths)
    terms = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    kept = np.flatnonzero(weights)
    kept = kept[np.argsort(terms[kept], kind="stable")]
    found, starts = np.unique(terms[kept], return_index=True)
    return {int(t): (rows[part], weights[part]) for t, part in zip(found, np.split(kept, starts[1:]))}


def _best(scores: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores outside ``own``, ties to the lower position."""
    open_ = np.delete(np.arange(len(scores)), own) if len(own) else np.arange(len(scores))
    if len(open_) <= k:
        return open_
    left = scores[open_]
    edge = np.partition(left, len(left) - k)[len(left) - k]
    above = open_[left > edge]
    return np.concatenate([above, open_[left == edge][: k - len(above)]])


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 10,
                block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: each query's k best candidates.

    Both inputs carry ``vec_id`` long and ``vector`` array<long>; other columns are ignored.
    Ties go to the smaller vec_id.  A candidate with the query's own id takes no part.  Rows
    with a null id or vector are left out; an id repeated among the queries counts once (its
    smallest vector), repeated candidates each count.  Vectors may differ in length: missing
    positions weigh zero.  No candidates or no queries give no rows.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    asked = queries.where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    held = candidates.where(usable).select("vec_id", "vector")
    n_held = max(1, math.ceil(held.count() / block_rows))
    n_asked = max(1, math.ceil(asked.count() / query_rows))

    def blocks(own: str, other: str, n_own: int, n_other: int, df: DataFrame) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    def search(asked_rows: pd.DataFrame, held_rows: pd.DataFrame) -> pd.DataFrame:
        held_rows = held_rows.sort_values("vec_id", kind="stable")
        ids = held_rows["vec_id"].to_numpy(np.int64)
        postings = _postings(held_rows["vector"])
        hits = []
        for query, vector in zip(asked_rows["vec_id"], asked_rows["vector"]):
            scores = np.zeros(len(ids), np.int64)
            for term in np.flatnonzero(vector):
                if int(term) in postings:
                    rows, weights = postings[int(term)]
                    scores[rows] += int(vector[term]) * weights
            own = np.arange(np.searchsorted(ids, query, "left"), np.searchsorted(ids, query, "right"))
            best = _best(scores, own, k)
            hits.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores[best]}))
        return pd.concat(hits) if hits else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")

    pairs = blocks("asked_block", "held_block", n_asked, n_held, asked).groupBy("held_block", "asked_block").cogroup(
        blocks("held_block", "asked_block", n_held, n_asked, held).groupBy("held_block", "asked_block"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.applyInPandas(search, _HIT)
        .withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
