"""How document filters interact: what each removes, alone and after the others.

The word statistics come from a sparse document-term matrix.  Documents are cut into shards of
bounded size, each held as one row in compressed form: row starts, term numbers and counts.
Terms are first numbered within the shard.  The dictionary that gives all shards the same
numbers is built in parts: a shard sends each part its words as one text and gets their
numbers back as one array.  So a term crosses the network once a shard rather than once a
document, however common it is, and without a row of its own.  Row sums of the matrix are
word counts, its entries per row are distinct words.

Copies of a text are judged per text, not per row: rows are counted by text first, so a text
with very many copies stays small.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import permutations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.session import pin

#: Text bytes after which a shard of the matrix ends.  A longer document is a shard of its own.
SHARD_BYTES = 8 << 20

#: Text bytes for each part of the dictionary, so that parts stay small however many documents there are.
PART_BYTES = 32 << 20

#: Each filter's letter and what makes a document fail it.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "has_symbols",
    "E": "is_copy",
}

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"

#: What a shard holds of each document beside its terms, in row order.
_FACTS = {"doc_id": pa.int64(), "lang": pa.string(), "digest": pa.binary(), "n_chars": pa.int64(), "n_capitals": pa.int64(),
          "has_symbols": pa.bool_()}
_MATRIX = {"starts": pa.int32(), "terms": pa.int32(), "counts": pa.int32()}
_SHARD = pa.schema([("shard", pa.int64())] + [
    (n, pa.list_(t)) for n, t in ({"parts": pa.int32(), "words": pa.binary()} | _MATRIX | _FACTS).items()])
_MATRIX_DDL = ("shard long, starts array<int>, terms array<{terms}>, counts array<int>, doc_id array<long>, lang array<string>,"
               " digest array<binary>, n_chars array<long>, n_capitals array<long>, has_symbols array<boolean>")
_SHARD_DDL = _MATRIX_DDL.format(terms="int").replace("shard long,", "shard long, parts array<int>, words array<binary>,")


def _cut(shard_bytes: int, n_parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as shards of the matrix, their terms numbered within the shard, part after part.

    ``parts`` are the parts of the dictionary that the shard needs, ``words`` its words in each.
    """
    task, made = TaskContext.get().partitionId(), 0

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(name).to_pylist() for name in ("doc_id", "lang", "text", "n_chars")))

    def packed() -> pa.RecordBatch:
        found = list(numbers)
        part = np.fromiter((crc32(word) % n_parts for word in found), np.int32, len(found))
        order = np.argsort(part, kind="stable")
        place = np.empty(len(found), np.int32)
        place[order] = np.arange(len(found), dtype=np.int32)
        parts, first = np.unique(part[order], return_index=True)
        words = [b" ".join([found[i] for i in some.tolist()]) for some in np.split(order, first[1:])] if found else []
        columns = [parts, words, starts, place[np.frombuffer(terms, np.int32)], np.frombuffer(counts, np.int32), *zip(*facts)]
        lists = [pa.ListArray.from_arrays([0, len(c)], pa.array(c, f.type.value_type)) for c, f in zip(columns, list(_SHARD)[1:])]
        return pa.RecordBatch.from_arrays([pa.array([task << 32 | made]), *lists], schema=_SHARD)

    numbers: dict[bytes, int] = {}
    starts, terms, counts, facts, size = [0], array("i"), array("i"), [], 0
    for doc_id, lang, text, n_chars in rows():
        found = Counter(text.split())
        terms.extend(numbers.setdefault(word, len(numbers)) for word in found)
        counts.extend(found.values())
        starts.append(len(terms))
        facts.append((doc_id, lang, sha256(text).digest(), n_chars, len(text) - len(text.translate(None, _CAPITALS)),
                      len(text) > len(text.translate(None, _SYMBOLS))))
        size += len(text)
        if size >= shard_bytes:
            yield packed()
            made += 1
            numbers, starts, terms, counts, facts, size = {}, [0], array("i"), array("i"), [], 0
    if facts:
        yield packed()


def _dictionary(uses: pa.Table) -> pa.Table:
    """Numbers of one part's words, for each shard in the order in which it named them."""
    named = [words.split(b" ") for words in uses["words"].to_pylist()]
    number = {word: i for i, word in enumerate(sorted(set().union(*named)))}
    numbers = [np.fromiter(map(number.__getitem__, words), np.int32, len(words)).tobytes() for words in named]
    return pa.table({"shard": uses["shard"], "part": uses["part"], "numbers": pa.array(numbers, pa.binary())})


def _renumbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards with their terms numbered by the dictionary instead of their own numbers."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            uses = (row.column("uses")[0].as_py() or [])
            numbers = np.concatenate([np.empty(0, np.int64)] + [
                np.frombuffer(use["numbers"], np.int32) + (np.int64(use["part"]) << 32) for use in uses])
            terms = numbers[row.column("terms").flatten().to_numpy(zero_copy_only=False)] if uses else numbers
            names = ["shard", *_MATRIX, *_FACTS]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, len(terms)], pa.array(terms)) if n == "terms" else row.column(n) for n in names], names)


def term_matrix(docs: DataFrame, shard_bytes: int = SHARD_BYTES, part_bytes: int = PART_BYTES) -> DataFrame:
    """The document-term matrix of ``docs`` (doc_id, lang, text), one shard a row.

    ``starts``, ``terms`` and ``counts`` are a shard's compressed rows, ``terms`` numbered by one
    dictionary for all shards; the other arrays hold facts about its documents in the same order.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "lang", text.cast("binary").alias("text"), F.length(text).cast("long").alias("n_chars"))
    n_parts = max(1, math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / part_bytes))
    shards = pin(rows.mapInArrow(partial(_cut, shard_bytes, n_parts), _SHARD_DDL), "shards", rows_per_file=2)
    uses = shards.select("shard", F.explode(F.arrays_zip("parts", "words")).alias("use")).select("shard", "use.parts", "use.words")
    numbers = uses.withColumnRenamed("parts", "part").groupBy("part").applyInArrow(_dictionary, "shard long, part int, numbers binary")
    # As many partitions as shards: a task holds a batch of its shards in memory, and Spark would merge partitions that look small.
    n_shards = max(1, shards.count())
    of_shard = numbers.repartition(n_shards, "shard").groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("part", "numbers"))).alias("uses"))
    return shards.drop("parts", "words").repartition(n_shards, "shard").join(of_shard.hint("merge"), "shard", "left").mapInArrow(_renumbered, _MATRIX_DDL.format(terms="long"))


def word_statistics(matrix: DataFrame) -> DataFrame:
    """doc_id, lang and facts of every document with ``n_words`` and ``n_distinct``, read off the matrix."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name).slice(i, 1).flatten() for name in batch.schema.names if name != "shard"}
                starts = row["starts"].to_numpy()
                sums = np.concatenate([[0], np.cumsum(row["counts"].to_numpy(zero_copy_only=False).astype(np.int64))])
                yield pa.RecordBatch.from_arrays([*(row[n] for n in _FACTS), pa.array(np.diff(sums[starts])), pa.array(np.diff(starts).astype(np.int64))],
                                                 [*_FACTS, "n_words", "n_distinct"])

    return matrix.mapInArrow(rows, "doc_id long, lang string, digest binary, n_chars long, n_capitals long, has_symbols boolean,"
                                   " n_words long, n_distinct long")


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failed, good, toxic, docs: documents counted by what they fail and how they are labelled.

    ``failed`` holds the letters of the failed filters.  Of the rows of one text, that with the
    smallest id is the original and the others are copies; rows without an id come last, and of
    several with the smallest id one is the original.  A null language is the part ''.  Documents
    without a label, or with a null one, are neither good nor toxic; of several labels of an id
    the higher one counts.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = word_statistics(term_matrix(docs)).join(marks, "doc_id", "left")
    mark = lambda name: F.coalesce(name, F.lit(False)).alias(name)
    same = [c for c in known.columns if c not in ("doc_id", "lang", "good", "toxic")]
    part = F.coalesce("lang", F.lit("")).alias("part")
    groups = known.groupBy(*same, part, mark("good"), mark("toxic")).agg(
        F.count(F.lit(1)).alias("docs"), F.struct(F.min("doc_id").isNull().alias("none"), F.min("doc_id").alias("id")).alias("least"))
    # A text's groups differ in language and labels only; the least of them holds the original.
    first = groups.groupBy("digest").agg(F.min(F.struct("least", "part", "good", "toxic")).alias("first"))
    original = F.struct("least", "part", "good", "toxic") == F.col("first")
    copies = groups.join(first, "digest").withColumn("row", F.explode(F.array(
        F.struct(F.lit(False).alias("is_copy"), original.cast("long").alias("n")),
        F.struct(F.lit(True).alias("is_copy"), (F.col("docs") - original.cast("long")).alias("n"))))).select("*", "row.*")
    letters = F.concat(*[F.when(F.expr(fails), letter).otherwise("") for letter, fails in FILTERS.items()])
    return copies.where("n > 0").groupBy("part", letters.alias("failed"), "good", "toxic").agg(F.sum("n").alias("docs"))


def filter_orders(counts: DataFrame) -> DataFrame:
    """What every filter removes at each step of every order of the filters, per part.

    ``counts`` comes from :func:`failed_filters`.  ``shapley`` is what a filter removes summed
    over all orders; divided by their number it is the filter's fair share of all removals.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = counts.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders)))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    letter = F.expr("substring(filter_order, step, 1)")
    fails = F.contains("failed", letter)
    gone = F.expr("translate(failed, substring(filter_order, 1, step - 1), '') <> failed")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("docs"))), F.lit(0)).cast("long")
    removed = fails & ~gone
    shares = F.when(fails, F.col("docs") * F.expr(f"{len(orders)} div greatest(length(failed), 1)")).otherwise(0)
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(removed).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == letter).alias("unique_fails"),
        total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"),
        F.sum(shares).cast("long").alias("shapley"),
    )
