"""Near-duplicate groups by SimHash fingerprints, found by ball hashing.

Two fingerprints within d bits share at least one value that lies within d/2 bits of both.
So every fingerprint emits its variants within half the radius, a shuffle on the variants
brings near ones together, and colliding pairs are verified.  Emitting the whole 64-bit ball
(2,081 variants for d = 4) is affordable only for few rows, hence two steps:

* Of two fingerprints within d bits, one half differs in at most d/2 bits.  Each half emits
  its own variants within half of that (33 per half for d = 4) and collisions are verified
  on all 64 bits.
* Where more than ``CROWD`` fingerprints meet in one variant, verifying pairs would grow with
  the square of the crowd.  Its members emit the whole 64-bit ball instead: everything that
  meets there is within d bits, so linking each to the smallest needs no pairs at all.

Both steps are exact, so no link is lost.

Joins on variants are merge joins by name: Spark judges a table by its size before the variants
are made, would take it for small and send all of them through its driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from floorwatch.llm.components import connected_components
from floorwatch.llm.text import words
from floorwatch.session import pin

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Distinct fingerprints of one variant that are still verified against each other.
CROWD = 1_000
#: Variants that one task makes at most, about.
TASK_VARIANTS = 1 << 20

_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash: bit i is set if it is set in over half of the shingles' hashes."""
    tokens = words(text, lower=True)
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(tokens) - shingle_words + 1)
    stops = ends[min(shingle_words, len(tokens)) - 1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, last, _CHUNK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at:min(last, at + _CHUNK)].tolist(),
                                                                  stops[at:at + _CHUNK].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS,
                     name: str = "simhash") -> DataFrame:
    """Adds the SimHash of a text column as a long; 0 for a null or wordless text."""

    @F.pandas_udf(LongType())
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, hashed(F.coalesce(F.col(text), F.lit(""))))


def _ball(bits: int, radius: int) -> str:
    """SQL array of the masks with at most ``radius`` of the low ``bits`` bits set."""
    masks = "array(0L)"
    step = f"array_append(transform(sequence(0, {bits - 1}), i -> shiftleft(1L, i)), 0L)"
    for _ in range(radius):
        masks = f"array_distinct(flatten(transform({masks}, m -> transform({step}, s -> m ^ s))))"
    return masks


def _spread(prints: DataFrame, variants: int) -> DataFrame:
    """Fingerprints dealt out by how many variants each will make, not by their own size."""
    rows = pin(prints, "prints")
    return rows.repartition(rows.count() * variants // TASK_VARIANTS + 1, "simhash")


def _star_links(crowds: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links that span each crowd's groups of fingerprints within ``max_bits``: one fewer than members."""
    for batch in crowds:
        left, right = [], []
        for members in batch["members"]:
            rest = np.unique(members)
            while len(rest):
                queue, rest = [rest[0]], rest[1:]
                while queue and len(rest):
                    near = np.bitwise_count((rest ^ queue[-1]).view(np.uint64)) <= max_bits
                    found = rest[near]
                    left += [queue.pop()] * len(found)
                    right += found.tolist()
                    queue += found.tolist()
                    rest = rest[~near]
        yield pd.DataFrame({"a": np.array(left, np.int64), "b": np.array(right, np.int64)})


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links a, b that join all fingerprints (column ``simhash``, distinct) within ``max_bits`` bits.

    Not every near pair is listed, but every near pair is connected by the links.
    """
    if max_bits % 2 or not 0 < max_bits < 32:
        raise ValueError("max_bits must be even and from 2 to 30")
    half_radius = -(-(max_bits // 2) // 2)
    low, high = F.expr("simhash & 4294967295L"), F.expr("shiftrightunsigned(simhash, 32)")

    def variants(half: Column, mark: int) -> Column:
        return F.transform(F.expr(_ball(32, half_radius)), lambda m: half.bitwiseXOR(m) + F.lit(mark << 32))

    near = _spread(prints.select("simhash"), 66).select("simhash", F.explode(F.concat(variants(low, 0), variants(high, 1))).alias("variant"))
    sizes = near.groupBy("variant").agg(F.count("simhash").alias("size")).where("size > 1")
    met = pin(near.join(sizes.hint("merge"), "variant"), "met")
    small = met.where(F.col("size") <= crowd).groupBy("variant").agg(F.collect_list("simhash").alias("members"))
    verified = small.select("members").distinct().mapInPandas(lambda x: _star_links(x, max_bits), "a long, b long")
    ball = F.transform(F.expr(_ball(64, max_bits // 2)), lambda m: F.col("simhash").bitwiseXOR(m))
    crowded = _spread(met.where(F.col("size") > crowd).select("simhash").distinct(), 2_081).select(
        F.col("simhash").alias("b"), F.explode(ball).alias("variant"))
    centres = crowded.groupBy("variant").agg(F.min("b").alias("a"))
    return verified.unionByName(crowded.join(centres.hint("merge"), "variant").select("a", "b").where("a <> b")).distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's id, fingerprint (``simhash`` long) and ``component_id``.

    A component holds all documents reachable over fingerprints that differ in at most
    ``max_bits`` bits; its id is the smallest document id in it, itself included.  Equal
    fingerprints are folded into one before linking, so large groups of copies cost no more
    than one document.  Texts without words have fingerprint zero and are linked like any
    other.  Rows with a null id take part and keep it; repeated rows are all returned.
    """
    hashed = pin(with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text",
                                  shingle_words).select("doc_id", "simhash"), "simhash")
    prints = hashed.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(prints.select("simhash"), max_bits))
    members = prints.join(roots.hint("merge"), prints["simhash"] == roots["node"], "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root"))
    firsts = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = members.join(firsts.hint("merge"), "root").select("simhash", "component_id")
    return hashed.join(groups.hint("merge"), "simhash").select("doc_id", "simhash", "component_id")
