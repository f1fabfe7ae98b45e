"""Toxicity by weak supervision.

Many voters look at a text: words of a lexicon, word stems, and patterns of style.  The lexicon
is a short list of common insults, extended by the words and stems that best explain a bounded
sample of labelled texts.  A generative model then estimates from the votes alone how accurate
each voter is and how far voters repeat each other, and gives every sample text a posterior
label.  A linear classifier trained on those posteriors scores all documents.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Common English insults that vote without having been seen in labelled texts.
INSULTS = ("bastard", "clown", "disgusting", "dumb", "fool", "idiot", "imbecile", "jerk", "loser", "moron",
           "pathetic", "retard", "scum", "stupid", "trash", "ugly", "vermin", "worthless")
STEM_LENGTHS = (4, 5, 6, 7)
#: A stem also votes by being shared by so many different words of a text.
STEM_WORDS = (1, 2, 3)
MOST_VOTERS = 200
#: Toxic texts that a further word or stem must explain, and the share of its texts that must be toxic.
LEAST_GAIN, LEAST_PRECISION = 3, 0.8

_letters = re.compile(r"[^\W\d_]+").findall


def word_set(text: str | None) -> set[str]:
    return set(_letters((text or "").lower()))


def _stems(found: set[str], lengths: tuple[int, ...]) -> set[str]:
    """Stems as "stem*n": n different words or more continue the stem."""
    counts = Counter(word[:n] for n in lengths for word in found if len(word) > n)
    return {f"{stem}*{n}" for stem, seen in counts.items() for n in STEM_WORDS if seen >= n}


def mined_terms(texts: list[set[str]], toxic: np.ndarray) -> list[str]:
    """Words and stems that explain the toxic texts, most telling first.

    Each choice is the precise term found in most toxic texts not yet explained.  Terms that
    merely come along with a copied text explain nothing new and are passed over.
    """
    inside, outside = defaultdict(set), defaultdict(int)
    for row in np.flatnonzero(toxic):
        for term in texts[row] | _stems(texts[row], STEM_LENGTHS):
            inside[term].add(row)
    inside = {term: rows for term, rows in inside.items() if len(rows) >= LEAST_GAIN}
    for row in np.flatnonzero(~toxic):
        for term in (texts[row] | _stems(texts[row], STEM_LENGTHS)) & inside.keys():
            outside[term] += 1
    precise = {t: rows for t, rows in inside.items() if len(rows) >= LEAST_PRECISION * (len(rows) + outside[t])}
    chosen: list[str] = []
    while precise and len(chosen) < MOST_VOTERS:
        best = min(precise, key=lambda t: (outside[t] - len(precise[t]), -len(t), t))
        explained = precise[best]
        if len(explained) < LEAST_GAIN:
            break
        chosen.append(best)
        precise = {t: left for t, rows in precise.items() if len(left := rows - explained) >= LEAST_GAIN}
    return chosen


def posterior(votes: np.ndarray, precision: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each row is positive, by a generative model of the voters' 0/1 votes.

    A vote says "toxic"; a voter that stays silent abstains, which says nothing.  The model
    alternates between the rows' probabilities and each voter's accuracy, starting from the
    given ones, and learns the accuracies from how voters agree.  A voter that tends to vote
    together with others among the same kind of rows counts for less, by the sum of those
    correlations.
    """
    logit = lambda p: np.log(p / (1 - p))
    accuracy, silent = np.clip(precision, 0.02, 0.98), 0.02
    share = np.ones(votes.shape[1])
    belief = np.full(len(votes), silent)
    for _ in range(rounds):
        evidence = votes * (logit(accuracy) - logit(silent))
        # The strongest vote counts whole, the others by what they add to it.
        strongest = evidence.max(axis=1, initial=0)
        added = np.clip(evidence @ share - strongest * (share.min(initial=1)), 0, None)
        odds = logit(silent) + strongest + added
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - belief).max(initial=0) < 1e-6:
            break
        belief = new
        accuracy = np.clip((belief @ votes + 2 * precision) / (votes.sum(axis=0) + 2), 0.02, 0.98)
        hit, false = belief @ votes / belief.sum(), (1 - belief) @ votes / (1 - belief).sum()
        apart = votes - np.outer(belief, hit) - np.outer(1 - belief, false)
        spread = apart.std(axis=0) + 1e-6
        together = apart.T @ apart / len(votes) / np.outer(spread, spread)
        np.fill_diagonal(together, 0)
        share = 1 / (1 + np.clip(together, 0, 1).sum(axis=1))
    return belief


@dataclass
class Classifier:
    """A linear classifier over the voters' votes."""

    terms: list[str]
    weights: np.ndarray

    @classmethod
    def fitted(cls, texts: pd.Series, labels: pd.Series) -> Classifier:
        found = [word_set(t) for t in texts]
        mined = mined_terms(found, labels.to_numpy() == 1) if len(found) else []
        model = cls(list(dict.fromkeys([*mined, *INSULTS])), np.empty(0))
        if not len(found):
            model.weights = np.array([*[4.0] * len(model.terms), 0.0, 0.0, -3.0])
            return model
        votes = model._votes(texts)
        hits = votes[:, :-1]
        # Accuracies start from the labelled share of each voter's texts, an unseen term's from 0.9.
        listed = np.arange(hits.shape[1]) < len(model.terms)
        precision = (labels.to_numpy() @ hits + 0.9 * listed) / (hits.sum(axis=0) + 1)
        target = posterior(hits, precision)
        model.weights = np.zeros(votes.shape[1])
        penalty = np.full(votes.shape[1], 0.05)
        for _ in range(25):  # Newton's method on the penalised logistic loss
            guess = 1 / (1 + np.exp(-votes @ model.weights))
            slope = votes.T @ (guess - target) + penalty * model.weights
            curve = (votes * (guess * (1 - guess))[:, None]).T @ votes + np.diag(penalty)
            model.weights -= np.clip(np.linalg.solve(curve, slope), -4, 4)
        # A listed insult that the sample never shows votes like the typical term that it does.
        silent = ~votes.any(axis=0)
        if (~silent[:len(model.terms)]).any():
            model.weights[silent] = np.median(model.weights[:len(model.terms)][~silent[:len(model.terms)]])
        model.weights[-3:-1][silent[-3:-1]] = 0
        return model

    def _votes(self, texts: pd.Series) -> np.ndarray:
        """One column per term, two for style (mostly capitals, many exclamation marks), one constant."""
        places = {term: i for i, term in enumerate(self.terms)}
        stems = defaultdict(set)
        for term in self.terms:
            if "*" in term:
                stems[term.index("*")].add(term[:term.index("*")])
        votes = np.zeros((len(texts), len(self.terms) + 3))
        votes[:, -1] = 1
        for row, text in enumerate(texts):
            found = word_set(text)
            for term in found & places.keys():
                votes[row, places[term]] = 1
            for n, wanted in stems.items():
                heads = [word[:n] for word in found if len(word) > n]
                for stem in wanted.intersection(heads):
                    for least in STEM_WORDS[:heads.count(stem)]:
                        if (place := places.get(f"{stem}*{least}")) is not None:
                            votes[row, place] = 1
            size = max(1, len(text))
            votes[row, -3] = text.count("!") * 50 > size
            votes[row, -2] = sum(map(text.count, "AEIOU")) > sum(map(text.count, "aeiou"))
        return votes

    def scores(self, texts: pd.Series) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._votes(texts) @ self.weights, -30, 30)))


def with_toxicity(docs: DataFrame, labelled: pd.DataFrame, text: str = "text", name: str = "score") -> DataFrame:
    """Adds the toxicity score (0 to 1, higher is more toxic) of a text column.

    ``labelled`` has ``text`` and ``label`` columns and a bounded number of rows (see
    ``labels.labelled_texts``); without rows only the listed insults vote.  Null and empty texts
    are scored like any other.  A column of the added name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Classifier.fitted(labelled["text"], labelled["label"]))

    @F.pandas_udf(DoubleType())
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))

    return docs.withColumn(name, scored(F.coalesce(F.col(text), F.lit(""))))
