"""Labelled rows for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on, at most.
SAMPLE_ROWS = 8_000


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int = SAMPLE_ROWS) -> pd.DataFrame:
    """``text`` and ``label`` (0/1) of at most ``rows`` labelled documents with distinct texts.

    Documents are drawn by a hash of their id, so the same tables give the same sample however
    they are partitioned.  ``usable`` is a condition on ``doc_id``; null ids and labels are left
    out, a null text is empty, and an id labelled twice counts with its higher label.
    """
    drawn = (
        labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id").toPandas()
    return texts.sort_values(["doc_id", "text"]).drop_duplicates("text")[["text", "label"]].reset_index(drop=True)
