"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is written as Parquet and
read back as the next stage's documents.  All but the last return the columns of ``documents``,
which travel packed in one column, so that a stage's own columns can't clash with theirs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.llm import byte_bpe, mixture, passages, quality, simhash
from floorwatch.llm.labels import labelled_texts
from floorwatch.llm.queries import THRESHOLD
from floorwatch.llm.text import word_count
from floorwatch.session import pin


def _packed(docs: DataFrame) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")


def _with_text(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents in ``doc`` with the texts in ``text`` and their lengths."""
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return rows.select(*[changed.get(c, F.col(f"doc.`{c}`")) for c in columns])


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    labelled = labelled_texts(docs, labels, "quality", F.lit(True))
    return quality.with_quality(docs.select(_packed(docs)), labelled, "doc.text").where(F.col("score") >= THRESHOLD).select("doc.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies: that with the smallest id.

    Ids may be missing or repeat, so rows are told apart by a key of their own.  A row without
    an id is kept only if its whole group has none.
    """
    rows = pin(docs.select(_packed(docs), F.monotonically_increasing_id().alias("row")), "rows")
    rank = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("id"), "row")
    groups = simhash.near_duplicate_groups(rows.withColumn("rank", rank), "rank", "doc.text")
    copies = groups.where("doc_id.row <> component_id.row").select("doc_id.row")
    return rows.join(copies.hint("merge"), "row", "left_anti").select("doc.*")


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that recur across the collection; documents of which nothing is left go."""
    rows = docs.select("doc_id", "text", _packed(docs.drop("text")))
    cut = passages.without_recurring_passages(rows).where("n_removed = 0 or n_removed < n_words")
    return _with_text(cut, docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats, keeps or drops documents so that the sources come to their target sizes.

    A document that the mix takes 2.4 times over gives two whole rows and one with the first
    0.4 of its words.  Documents without words aren't words to mix and leave the corpus.
    """
    packed = docs.select(_packed(docs))
    taken = mixture.mixed(packed, word_count(F.col("doc.text")), "doc.source", "doc.doc_id").where("taken > 0")
    whole, part = F.floor(F.col("taken") / F.col("size")), F.col("taken") % F.col("size")
    sizes = F.concat(F.array_repeat(F.col("size"), whole.cast("int")), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<bigint>")))
    rows = taken.select("doc", "size", F.explode(sizes).alias("words"))
    first = F.array_join(F.slice(F.split(F.trim(F.regexp_replace("doc.text", r"[\x20\x09-\x0D]+", " ")), " "), F.lit(1), F.col("words").cast("int")), " ")
    return _with_text(rows.select("doc", F.when(F.col("words") < F.col("size"), first).otherwise(F.col("doc.text")).alias("text")), docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds each document's byte-level BPE ids and their number."""
    bpe = byte_bpe.ByteBPE(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.encode(docs).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", distinct_documents),
    ("substring dedup", without_repeats),
    ("source mixing", mixed_sources),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table, each written and read back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = pin(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
