"""Ready-to-run training-data jobs over a folder of tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.llm import (
    byte_bpe, clustering, filter_audit, mixture, passages, private_data, quality, simhash, topk, toxicity,
)
from floorwatch.llm.labels import labelled_texts
from floorwatch.llm.text import fold_of, word_count
from floorwatch.session import pin


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 highest inner products of every hundredth embedding with all others, in 1/1024 steps."""
    rows = _table(spark, tables_dir, "embeddings").select("vec_id", topk.quantised(F.col("embedding"), 1024).alias("vector"))
    return topk.exact_top_k(rows.where("vec_id % 100 = 0"), rows, k=10)


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    bpe = byte_bpe.ByteBPE(spark, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    coded = bpe.decode(bpe.encode(_table(spark, tables_dir, "documents").select("doc_id", "text")))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        byte_bpe.ids_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources to their target weights takes."""
    docs = _table(spark, tables_dir, "documents")
    sizes = pin(docs.select("doc_id", "source", word_count(F.col("text")).alias("n_words")), "sizes")
    return mixture.mixed(sizes, F.col("n_words")).select("doc_id", "size", "source_size", "target", "taken")


#: Score from which a document counts as toxic, or as good enough.
THRESHOLD = 0.3


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of one fold in four are held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    labelled = labelled_texts(docs, _table(spark, tables_dir, "labels"), "toxic", ~held_out, rows=4_000)
    return toxicity.with_toxicity(docs, labelled).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; labels of one fold in five are held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    labelled = labelled_texts(docs, _table(spark, tables_dir, "labels"), "quality", ~held_out)
    return quality.with_quality(docs, labelled).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def recurring_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words that occur elsewhere."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return passages.without_recurring_passages(docs).select(
        "doc_id", "n_words", "n_removed", passages.words_digest("text").alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the embeddings with 64 components, in 1/1024 steps, after ten rounds."""
    rows = _table(spark, tables_dir, "embeddings").where(F.size("embedding") == 64)
    vectors = rows.select("vec_id", topk.quantised(F.col("embedding"), 1024).alias("vector"))
    found = clustering.clustered(vectors, k=8, rounds=10, seed=3)
    clusters = found.groupBy("cluster", "centroid").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = clusters.agg(F.sum("cluster_inertia").alias("inertia"))
    digest = F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","), 256)
    known = clusters.crossJoin(F.broadcast(inertia)).select("cluster", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
    return found.select("vec_id", "cluster", "distance").join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data; counts and digest cover the kinds of fixed form."""
    docs = private_data.with_private_spans(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    fixed = private_data.KINDS[:4]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in fixed]
    return docs.select(
        "doc_id", *counts,
        F.sha2(listed(of(*fixed)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove per language, at each step of every order of them."""
    docs, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return filter_audit.filter_orders(filter_audit.failed_filters(docs, labels))
