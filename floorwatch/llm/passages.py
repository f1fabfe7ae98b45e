"""Removal of passages that recur anywhere in a collection.

A window is a run of ``window_words`` consecutive words of one document.  Every word covered by
a window whose word sequence also starts anywhere else is removed, every occurrence alike.

Windows are too many to shuffle, so each names a short phrase of itself, the one with the least
hash.  Equal windows name equal phrases, hence only windows whose phrase recurs can recur.

1. Documents are dealt into blocks once, for all steps.  Phrases are counted over the whole
   collection.  Neighbouring windows mostly share their phrase; the words they span are its stretch.
2. If a phrase has the same stretch wherever it names windows, all of them recur.  Only for other
   phrases do the blocks list single windows; counting those confirms the recurring ones.
3. Each block compiles an Aho-Corasick automaton of its own recurring phrases and streams its
   documents through it.  What it finds tells where a phrase's stretch may lie, which its hash
   confirms, and which phrase names each window; that phrase and the window's words make up the
   128 bits by which a window is recognised as a confirmed one.

Automata are sharded by block and hold only what occurs there, so their total size follows the
recurring text, and no phrase or window is held by all tasks.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from floorwatch.llm.text import words

WINDOW_WORDS = 35
PHRASE_WORDS = 8
#: Text bytes of one block of documents; a Python worker needs many times that for its automaton.
BLOCK_BYTES = 8 << 20

_BASE = 0x9E3779B97F4A7C17
_SECOND_BASE = 0xD6E8FEB86659FD93
#: Powers are kept for texts of up to so many words; longer texts compute their own.
_MOST_WORDS = 1 << 14
_NO_PHRASE = np.uint64(0xFFFFFFFFFFFFFFFF)
_EDGE = np.array([0xA0761D6478BD642F], np.uint64)
_spans = re.compile(r"[^\x20\x09-\x0D]+").finditer


def word_hashes(text: str | None) -> np.ndarray:
    tokens = words(text)
    return np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


@lru_cache
def _powers_of_most_texts(base: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, _MOST_WORDS), _powers(pow(base, -1, 1 << 64), _MOST_WORDS)


def _sums(hashes: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of a polynomial modulo 2^64, and the inverse powers that shift a part of it to the start."""
    n = len(hashes)
    steps, back = _powers_of_most_texts(base) if n < _MOST_WORDS else (_powers(base, n + 1), _powers(pow(base, -1, 1 << 64), n + 1))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * steps[:n], out=sums[1:])
    return sums, back


def _mixed(runs: np.ndarray) -> np.ndarray:
    runs = (runs ^ (runs >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return runs ^ (runs >> np.uint64(29))


def run_hashes(hashes: np.ndarray, length: int, base: int = _BASE) -> np.ndarray:
    """Hash of each run of ``length`` words."""
    n = len(hashes)
    if n < length:
        return np.empty(0, np.uint64)
    sums, back = _sums(hashes, base)
    return _mixed((sums[length:] - sums[:-length]) * back[: n - length + 1])


def stretch_hashes(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash of the words of each stretch, which may differ in size."""
    sums, back = _sums(hashes, _SECOND_BASE)
    return _mixed((sums[starts + sizes] - sums[starts]) * back[starts] + sizes.astype(np.uint64))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _letters(hashes: np.ndarray) -> np.ndarray:
    """Each word as four letters of six bits: the automaton is fast only over a small alphabet."""
    return (hashes[:, None] >> np.array([40, 46, 52, 58], np.uint64)).astype(np.uint8) & 63


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def window_keys(hashes: np.ndarray, window_words: int, phrase: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits for each window, of its words and the phrase that names it."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    first = (run_hashes(hashes, window_words) ^ phrase) * np.uint64(_BASE)
    return first ^ (first >> np.uint64(32)), run_hashes(mixed ^ (mixed >> np.uint64(29)), window_words, _SECOND_BASE)


class Names:
    """The phrases that name a text's windows.

    ``windows`` holds the name of each window.  ``phrases`` are the names, sorted, with the place
    where each first stands and how often it does.  One that stands once has a stretch: the words
    of all windows that it names, from ``starts`` on.  The hash is 0 for the others.
    """

    def __init__(self, hashes: np.ndarray, window_words: int):
        runs = run_hashes(hashes, PHRASE_WORDS)
        self.windows = _least(runs, window_words - PHRASE_WORDS + 1)
        edges = np.flatnonzero(np.concatenate([[True], self.windows[1:] != self.windows[:-1], [True]]))
        self.phrases, first = np.unique(self.windows[edges[:-1]], return_index=True)
        slots = np.minimum(np.searchsorted(self.phrases, runs), len(self.phrases) - 1)
        found = np.flatnonzero(self.phrases[slots] == runs)[::-1]
        self.times = np.bincount(slots[found], minlength=len(self.phrases))
        self.places = np.empty(len(self.phrases), np.int64)
        self.places[slots[found]] = found
        self.starts, self.sizes = edges[first], edges[first + 1] - edges[first] + window_words - 1
        self.stretches = np.where(self.times == 1, stretch_hashes(hashes, self.starts, self.sizes), np.uint64(0))


def covered_words(hashes: np.ndarray, window_words: int, at: np.ndarray, phrases: np.ndarray,
                  confirmed: tuple[np.ndarray, np.ndarray], stretches: tuple[np.ndarray, ...] = ()) -> np.ndarray:
    """Which words lie in a confirmed stretch or window, given where an automaton found which phrases.

    A window is named by its least phrase.  ``confirmed`` holds the windows' keys, sorted.
    ``stretches`` tells for each find how many words before it its phrase's stretch begins, the
    stretch's size (0: none is confirmed) and its hash.
    """
    gone = np.zeros(len(hashes) + 1, np.int64)
    if not len(at) or len(hashes) < window_words:
        return gone[:-1] > 0
    if stretches:
        before, sizes, expected = stretches
        starts = at - before
        inside = (sizes > 0) & (starts >= 0) & (starts + sizes <= len(hashes))
        starts, sizes = starts[inside], sizes[inside]
        same = stretch_hashes(hashes, starts, sizes) == expected[inside]
        np.add.at(gone, starts[same], 1)
        np.add.at(gone, (starts + sizes)[same], -1)
    if len(confirmed[0]):
        found = np.full(len(hashes) - PHRASE_WORDS + 1, _NO_PHRASE)
        found[at] = phrases
        name = _least(found, window_words - PHRASE_WORDS + 1)
        first, second = window_keys(hashes, window_words, name)
        named = np.flatnonzero(name != _NO_PHRASE)
        place = np.minimum(np.searchsorted(confirmed[0], first[named]), len(confirmed[0]) - 1)
        hit = named[(confirmed[0][place] == first[named]) & (confirmed[1][place] == second[named])]
        gone[hit] += 1
        gone[hit + window_words] -= 1
    return np.cumsum(gone[:-1]) > 0


def without_recurring_passages(docs: DataFrame, text: str = "text", window_words: int = WINDOW_WORDS,
                               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents with ``text`` cleared of recurring passages, ``n_words`` and ``n_removed``.

    What is left of a cut text keeps its white space, its pieces joined by one blank; an uncut
    text stays as it is, null included.  Texts shorter than a window are never cut.  Repeated
    rows recur and are cut alike.  Other columns pass through; added names are replaced.
    """
    rest = [c for c in docs.columns if c not in (text, "n_words", "n_removed")]
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    block = F.pmod(F.xxhash64(*rest[:1], F.xxhash64(text)), F.lit(blocks)).cast("int")
    dealt = docs.select(block.alias("block"), F.col(text).alias("text"), F.struct(F.lit(0).alias("_"), *rest).alias("row"))

    def named_phrases(shard: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64))]
        for t in shard["text"]:
            hashes = word_hashes(t.as_py())
            if len(hashes) >= window_words:
                names = Names(hashes, window_words)
                found.append((names.phrases, names.stretches, names.times))
        phrases, stretches, times = map(np.concatenate, zip(*found))
        order = np.argsort(phrases)
        phrases, stretches, times = phrases[order], stretches[order], times[order]
        starts = np.flatnonzero(np.concatenate([[True], phrases[1:] != phrases[:-1]])[:len(phrases)])
        if len(starts):
            least = np.minimum.reduceat(stretches, starts)
            stretches = np.where(least == np.maximum.reduceat(stretches, starts), least, np.uint64(0))
            times = np.add.reduceat(times, starts)
        return pa.table({"block": pa.array(np.full(len(starts), shard["block"][0].as_py(), np.int32)), "phrase": phrases[starts].view(np.int64),
                         "stretch": stretches.view(np.int64), "n": times})

    def listed_windows(shard: pa.Table, known: pa.Table) -> pa.Table:
        phrases, alike = known["phrase"].to_numpy().view(np.uint64), known["alike"].to_numpy()
        phrases, apart = np.sort(phrases), np.sort(phrases[~alike])
        first, second, texts = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], {}
        for t in shard["text"] if len(phrases) else ():
            hashes = word_hashes(t.as_py())
            if len(hashes) < window_words:
                continue
            names = Names(hashes, window_words)
            wanted = _among(names.windows, apart)
            if wanted.any():
                for keys, found in zip((first, second), window_keys(hashes, window_words, names.windows)):
                    keys.append(found[wanted])
            letters = _letters(hashes)
            for i in np.flatnonzero(_among(names.phrases, phrases)).tolist():
                if names.phrases[i] not in texts:
                    at = names.places[i]
                    texts[names.phrases[i]] = (letters[at:at + PHRASE_WORDS].tobytes(), names.stretches[i], at - names.starts[i], names.sizes[i])
        first, second = np.concatenate(first), np.concatenate(second)
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        starts = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])[:len(first)])
        named = np.array(list(texts), np.uint64)
        spelled, stretches, before, sizes = zip(*texts.values()) if texts else ((), (), (), ())
        sizes = np.where(_among(named, apart), 0, np.array(sizes, np.int32))
        n, none = len(starts), np.zeros(len(starts), np.int32)
        return pa.table({
            "block": pa.array(np.full(n + len(named), shard["block"][0].as_py() if len(shard) else -1, np.int32)),
            "key": np.concatenate([first[starts], named]).view(np.int64),
            "check": np.concatenate([second[starts], np.array(stretches, np.uint64)]).view(np.int64),
            "n": np.concatenate([np.diff(np.append(starts, len(first))), np.zeros(len(named), np.int64)]),
            "words": pa.array([None] * n + list(spelled), pa.binary()),
            "before": np.concatenate([none, np.array(before, np.int32)]),
            "size": np.concatenate([none, sizes.astype(np.int32)])})

    def cut(shard: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        is_phrase = known["words"].notna().to_numpy()
        key, check = (known[c].to_numpy(np.int64).view(np.uint64) for c in ("key", "check"))
        phrases, order = key[is_phrase], np.argsort(key[~is_phrase])
        stretches = *(known[c].to_numpy(np.int64)[is_phrase] for c in ("before", "size")), check[is_phrase]
        confirmed = key[~is_phrase][order], check[~is_phrase][order]
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, phrase in enumerate(known["words"][is_phrase] if len(order) or stretches[1].any() else ()):
            automaton.add_word(bytes(phrase).decode("ascii"), i)
        automaton.make_automaton()
        # The texts are read as one line of words, each followed by an edge that no phrase, window or stretch holds.
        split = [word_hashes(t) for t in shard["text"]]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        edges = np.cumsum(sizes + 1) - 1
        line = np.concatenate([np.empty(0, np.uint64), *chain.from_iterable((hashes, _EDGE) for hashes in split)])
        gone = np.zeros(len(line), bool)
        if len(automaton):
            letters = _letters(line)
            letters[edges] = 64
            found = np.fromiter(chain.from_iterable(automaton.iter(letters.tobytes().decode("ascii"))), np.int64).reshape(-1, 2)
            ends, which = found[found[:, 0] % 4 == 3].T
            gone = covered_words(line, window_words, ends // 4 + 1 - PHRASE_WORDS, phrases[which], confirmed, tuple(s[which] for s in stretches))
        kept, removed = [], []
        for t, end, size in zip(shard["text"], edges.tolist(), sizes.tolist()):
            cut_words = gone[end - size:end]
            removed.append(int(np.count_nonzero(cut_words)))
            kept.append(t if not removed[-1] else _pieces(t, cut_words) if removed[-1] < size else "")
        return pd.DataFrame({"row": shard["row"], "text": kept, "n_words": sizes, "n_removed": removed})

    # All three steps read the same columns of the blocks, so that Spark shuffles the texts only once.
    # A block lists a phrase or window once, so even the most common one has no more rows than there are blocks.
    named = dealt.groupBy("block").applyInArrow(named_phrases, "block int, phrase long, stretch long, n long")
    same = Window.partitionBy("phrase")
    least, most = F.min("stretch").over(same), F.max("stretch").over(same)
    phrases = named.select("block", "phrase", ((least == most) & (least != 0)).alias("alike"), F.sum("n").over(same).alias("total")).where(
        "total > 1").select("block", "phrase", "alike")
    listed = dealt.groupBy("block").cogroup(phrases.groupBy("block")).applyInArrow(
        listed_windows, "block int, key long, check long, n long, words binary, before int, size int")
    # Phrases come along uncounted, so that one reading of the blocks lists both.
    total = F.sum("n").over(Window.partitionBy("key", "check"))
    known = listed.withColumn("total", total).where("total > 1 or words is not null").select("block", "key", "check", "words", "before", "size")
    schema = StructType([StructField("row", dealt.schema["row"].dataType), StructField("text", StringType()),
                         StructField("n_words", LongType()), StructField("n_removed", LongType())])
    cleared = dealt.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(cut, schema)
    order = [F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c in (*rest, text)]
    return cleared.where("row is not null").select(*order, "n_words", "n_removed")


def _pieces(text: str, gone: np.ndarray) -> str:
    """The text's runs of kept words."""
    spans = [m.span() for m in _spans(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
    return " ".join(text[spans[a][0]:spans[b - 1][1]] for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()))


def words_digest(text: Column | str) -> Column:
    """SHA-256 of a text's words joined by one blank."""
    joined = F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))
    return F.sha2(F.coalesce(joined, F.lit("")), 256)
