"""Mixing document sources to target weights by Sainte-Lague apportionment.

The mix is as large as the collection.  Each source has a target in words; the targets are
filled with equal blocks of words, given out by highest quotients, first to the sources and
then to the shards of each source.  Within a shard, documents lie end to end in a seeded
order, and the shard's quota takes its blocks from the front, starting over at the end.
Everything is built-in Spark SQL; no text is needed once the sizes are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Relative weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: A source, and each of its documents, is taken at most this many times over.
MOST_REPEATS = 3
BLOCK_WORDS = 16
SHARD_ROWS = 4_096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """source, source_size, rows, place, target for rows of (source, size).

    Targets share the total size by weight.  Where one would exceed ``repeats`` times its
    source's size it stops there and the excess is shared again by weight, until none is above.
    A null source is a source of its own and comes last.  One row per source is sorted here.
    """
    found = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    found = found.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1)
    found = found.withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * F.lit(float(repeats)))
    # Sources reach their limit in the order of limit per weight.  Sharing what the earlier ones
    # leave among the others rises until the first source that stays below its limit.
    fills = Window.orderBy(F.col("most") / F.col("weight"), "place")
    earlier, everyone = fills.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    found = found.withColumn("level", left / open_weight)
    level = F.max("level").over(everyone)
    return found.withColumn("target", F.least("most", F.col("weight") * level)).select(
        "source", "source_size", "rows", "place", "target")


def apportioned(rows: DataFrame, votes: str, seats: str, order: str, by: list[str]) -> DataFrame:
    """Adds ``won``: the row's share of its group's ``seats`` by highest quotients votes / (2k + 1).

    A row can miss its exact share by no more than half a seat for each row of the group, so
    only the quotients within that range are compared: a few per row, however many seats there
    are.  Ties go to the lower ``order``.
    """
    group = Window.partitionBy(*by)
    n, total = F.count("*").over(group), F.nullif(F.sum(votes).over(group).cast("double"), F.lit(0.0))
    share = lambda slack: F.col(votes) * (F.col(seats) + slack * n / 2) / total
    bounded = (
        rows.withColumn("low", F.greatest(F.lit(0), F.coalesce(F.floor(share(-1) - 0.5), F.lit(0))))
        .withColumn("high", F.coalesce(F.floor(share(1) + 1.5), F.lit(0)))
        .withColumn("open", F.col(seats) - F.sum("low").over(group))
    )
    ranked = Window.partitionBy(*by).orderBy(F.desc("quotient"), order)
    won = (
        bounded.select(*by, order, "open", votes, F.explode(F.sequence("low", "high")).alias("k"))
        .withColumn("quotient", F.col(votes) / (2 * F.col("k") + 1))
        .withColumn("nth", F.row_number().over(ranked))
        .where((F.col("nth") <= F.col("open")) & (F.col("quotient") > 0))
        .groupBy(*by, order).agg(F.count("*").alias("more"))
    )
    return bounded.join(won, [*by, order], "left").withColumn(
        "won", F.col("low") + F.coalesce("more", F.lit(0))).drop("low", "high", "open", "more")


def mixed(docs: DataFrame, size: Column, source: str = "source", doc_id: str = "doc_id",
          weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS,
          block_words: int = BLOCK_WORDS, seed: int = 42) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` is how many words of the document the mix takes, repeats counted, at most
    ``repeats`` times its size; a source's taken words differ from its target by at most a
    block.  A null size counts as 0.  Columns of the same names are replaced, all others pass.
    The same rows and seed give the same mix; of exactly repeated rows any may be the one cut.
    """
    added = ("size", "source_size", "target", "taken")
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c not in added]).alias("doc"), F.col(source).alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"), F.xxhash64(F.lit(seed), doc_id).alias("lot"))
    targets = source_targets(rows, weights, repeats)
    placed = rows.join(targets.withColumnRenamed("source", "its"), F.col("source").eqNullSafe(F.col("its"))).drop("its")
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("lot"), F.ceil(F.col("rows") / SHARD_ROWS)))

    blocks = targets.withColumn("blocks", F.round(F.sum("source_size").over(Window.partitionBy()) / block_words))
    blocks = apportioned(blocks.withColumn("all", F.lit(1)), "target", "blocks", "place", ["all"])
    shards = placed.groupBy("place", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = apportioned(shards.join(blocks.select("place", F.col("won").alias("seats")), "place"),
                         "shard_size", "seats", "shard", ["place"])
    words = F.least(F.col("won") * block_words, F.col("shard_size") * repeats)
    quotas = quotas.select("place", "shard", F.nullif("shard_size", F.lit(0)).alias("shard_size"), words.alias("words"))

    line = Window.partitionBy("place", "shard").orderBy("lot", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("before", F.coalesce(F.sum("size").over(line), F.lit(0))).join(quotas, ["place", "shard"])
    rest = F.col("words") % F.col("shard_size") - F.col("before")
    taken = F.floor(F.col("words") / F.col("shard_size")) * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select("doc.*", "size", "source_size", "target",
                         F.when(F.col("size") > 0, taken).otherwise(0).cast("long").alias("taken"))
