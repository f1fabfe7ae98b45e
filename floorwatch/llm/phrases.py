"""Compression-like fingerprints: the phrases of a Lempel-Ziv parse, as a min-hash signature.

A text is parsed from the left into the shortest phrases not seen before, as a dictionary
compressor does.  Texts that would compress each other well share phrases, and the share of
equal positions in two signatures estimates how much their phrase sets overlap.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

#: Positions of a signature, each an unsigned 32-bit minimum.
SIGNATURE_SIZE = 128

_CHUNK = 1 << 11
_STEPS = np.random.default_rng(42).integers(1, 1 << 32, (2, SIGNATURE_SIZE), np.uint32) | np.uint32(1)


def phrases(text: str) -> set[str]:
    """The dictionary phrases of a text: each is a known phrase and one more character."""
    known: set[str] = set()
    phrase, learn = "", known.add
    for character in text:
        phrase += character
        if phrase not in known:
            learn(phrase)
            phrase = ""
    return known


def signature(text: str | None) -> bytes:
    """Min-hash signature of a text's phrases; all ones for a null or empty text."""
    digest = xxhash.xxh32_intdigest
    hashes = np.array([digest(p.encode("utf-8", "surrogatepass")) for p in phrases(text or "")], np.uint32)
    least = np.full(SIGNATURE_SIZE, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(hashes), _CHUNK):
        least = np.minimum(least, (hashes[at:at + _CHUNK, None] * _STEPS[0] + _STEPS[1]).min(axis=0))
    return least.astype("<u4").tobytes()


@F.pandas_udf(BinaryType())
def _signatures(texts: pd.Series) -> pd.Series:
    return texts.map(signature)


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Estimated overlap (0 to 1) of two texts' phrase sets from their signatures."""
    stacked = [np.frombuffer(b"".join(side), "<u4").reshape(len(side), -1) for side in (left, right)]
    return pd.Series((stacked[0] == stacked[1]).mean(axis=1))


def fingerprint(text: Column) -> Column:
    """Signature of a text column; null and empty texts share one."""
    return _signatures(F.coalesce(text, F.lit("")))


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Adds the signature of a text column; equal texts have equal signatures."""
    return docs.withColumn(name, fingerprint(F.col(text)))
