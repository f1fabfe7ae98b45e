"""Document quality by nearest-neighbour voting in a latent-semantic space.

A text's terms are the shapes of its words (letters by case, digits, and the marks around
them, runs collapsed) and how often a word repeats the one before: what sets prose apart from
lists, shouting, symbol noise and stuttering in any language.  A truncated SVD of labelled
documents gives the latent space.  Their vectors are broadcast, every document is compared with
all of them in blocks of exact cosine products, and its nearest neighbours vote by similarity.
"""

from __future__ import annotations

import operator
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from floorwatch.llm.text import words

TERMS = 2_000
DIMENSIONS = 32
NEIGHBOURS = 15
#: Documents compared at once, which bounds the memory of a task.
_BLOCK = 512

_SHAPES = bytes.maketrans(bytes(range(256)), bytes(
    ord("a") if chr(b) in "abcdefghijklmnopqrstuvwxyz" or b > 127 else
    ord("A") if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else
    ord("0") if chr(b) in "0123456789" else b for b in range(256)))
_runs = re.compile(rb"(.)\1+", re.DOTALL)
_AGAIN, _ANY = b" again", b" any"


def terms(text: str | None) -> Counter[bytes]:
    """Counts of word shapes, of repeats of the word before, and one mark that every text has."""
    tokens = words(text)
    found: Counter[bytes] = Counter({_ANY: 1})
    for word, n in Counter(b" ".join(tokens).translate(_SHAPES).split()).items():
        found[_runs.sub(rb"\1", word)] += n
    found[_AGAIN] = 4 * sum(map(operator.eq, tokens, tokens[1:]))
    return found


@dataclass
class Neighbours:
    """Labelled latent vectors and the projection that new documents go through."""

    places: dict[bytes, int]
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fitted(cls, texts: pd.Series, labels: pd.Series) -> Neighbours:
        counts = [terms(t) for t in texts]
        common = Counter(term for found in counts for term in found).most_common()
        places = {term: i for i, (term, _) in enumerate(sorted(common, key=lambda x: (-x[1], x[0]))[:TERMS])}
        model = cls(places, np.eye(len(places), dtype=np.float32), np.empty(0), labels.to_numpy(np.float32))
        weights = model._weights(counts)
        # The right singular vectors, from the terms' own products: at most TERMS squared numbers.
        _, vectors = np.linalg.eigh(weights.T @ weights)
        model.basis = np.ascontiguousarray(vectors[:, ::-1][:, :DIMENSIONS], np.float32)
        model.vectors = model._latent(weights)
        return model

    def _weights(self, counts: list[Counter[bytes]]) -> np.ndarray:
        weights = np.zeros((len(counts), len(self.places)), np.float32)
        for row, found in enumerate(counts):
            for term, n in found.items():
                if (place := self.places.get(term)) is not None:
                    weights[row, place] = n ** 0.5
        return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)

    def _latent(self, weights: np.ndarray) -> np.ndarray:
        latent = weights @ self.basis
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: pd.Series) -> np.ndarray:
        """Share of the neighbours' votes for label 1; 0.5 without any labelled vector."""
        found = np.full(len(texts), 0.5)
        near = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(texts) if near else 0, _BLOCK):
            latent = self._latent(self._weights([terms(t) for t in texts[at:at + _BLOCK]]))
            cosines = latent @ self.vectors.T
            nearest = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
            votes = np.exp(20 * (np.take_along_axis(cosines, nearest, 1) - 1)).astype(np.float64)
            found[at:at + _BLOCK] = (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)
        return found


def with_quality(docs: DataFrame, labelled: pd.DataFrame, text: str = "text", name: str = "score") -> DataFrame:
    """Adds the quality score (0 to 1, higher is better) of a text column.

    ``labelled`` has ``text`` and ``label`` columns and a bounded number of rows (see
    ``labels.labelled_texts``); it is the only input besides the text itself.  Null and empty
    texts are scored like any other.  A column of the added name is replaced.
    """
    if len(labelled):
        model = Neighbours.fitted(labelled["text"], labelled["label"])
    else:
        model = Neighbours({}, np.empty((0, 0)), np.empty((0, 0)), np.empty(0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))

    return docs.withColumn(name, scored(F.coalesce(F.col(text), F.lit(""))))
