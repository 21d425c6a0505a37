"""Toxic documents and the sentences that make them so, learned from labels of whole documents."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.labelled import labelled_sample, logistic

#: A word (letters only, lower-cased) or the end of a sentence.
_TOKEN = re.compile(r"[^\W\d_]+|[.!?\n]")
_ENDS = frozenset(".!?\n")

#: Letters of the word beginnings that count as words of their own, so inflected forms are known.
BEGINNINGS = (4, 5, 6, 7)

#: Words that the model weighs, at most, and how surely one must be commoner in toxic documents:
#: a log-likelihood ratio that chance reaches in one of a hundred thousand words.
MODEL_WORDS, SURE = 2_000, 19.0


def _forms(word: str) -> list[str]:
    """A word and its beginnings, which are marked by a dash."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n)]


class _WordWeights(dict):
    """Summed weights of the forms of words met so far; emptied when large."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self._weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > 200_000:
            self.clear()
        found = self[word] = sum(self._weights.get(f, 0.0) for f in _forms(word))
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words and word beginnings, and the intercept of a sentence's logit.

    Sentences without a weighed word say nothing, so a clean text stays clean at any length. A model
    without weights gives every document the chance of its intercept."""

    weights: dict[str, float]
    intercept: float

    @cached_property
    def _words(self) -> _WordWeights:
        return _WordWeights(self.weights)

    def sentences(self, text: str) -> np.ndarray:
        """The chance that each sentence of a text is toxic; texts have one sentence at least.

        Sentences end at full stops, exclamation and question marks and line breaks."""
        tokens = _TOKEN.findall(text.lower())
        found = np.array([*map(self._words.__getitem__, tokens), 0.0])
        ends = np.array([t in _ENDS for t in tokens] + [True])
        starts = np.flatnonzero(np.concatenate([[True], ends[:-1]]))
        chances = logistic(np.add.reduceat(found, starts) + self.intercept)
        return np.where(np.logical_or.reduceat(found != 0, starts), chances, 0.0) if self.weights else chances

    def chance(self, text: str) -> tuple[float, list[int]]:
        """A document's chance by noisy-or, and the numbers of its sentences likelier toxic than not."""
        each = self.sentences(text)
        if not self.weights:
            return float(each[0]), np.flatnonzero(each >= 0.5).tolist()
        return float(0.0 - np.expm1(np.log1p(-np.minimum(each, 1 - 1e-12)).sum())), np.flatnonzero(each >= 0.5).tolist()


def _sentence_words(text: str) -> list[list[str]]:
    out: list[list[str]] = [[]]
    for token in _TOKEN.findall(text.lower()):
        if token in _ENDS:
            out.append([])
        else:
            out[-1].append(token)
    return out


def _likelihood_ratio(n: int, of: int, m: int, out_of: int) -> float:
    """Twice the log-likelihood gained by two shares, n of ``of`` and m of ``out_of``, over one."""
    def fit(k: int, total: int, share: float) -> float:
        return (k * math.log(share) if k else 0.0) + ((total - k) * math.log(1 - share) if k < total else 0.0)

    both = (n + m) / (of + out_of)
    return 2 * (fit(n, of, n / of) + fit(m, out_of, m / out_of) - fit(n, of, both) - fit(m, out_of, both))


def fit_noisy_or(texts: list[str], labels: np.ndarray, steps: int = 400, ridge: float = 1e-5) -> ToxicityModel:
    """Learn sentence weights so that a document is toxic if any of its sentences is.

    With z the logits of a document's sentences, S is the sum of log(1 + exp(z)) and the document's
    chance is 1 - exp(-S). Sentences without a weighed word are left out of S. Its log-likelihood is
    climbed by Adam steps. Only words commoner in toxic documents than in others are weighed, the most
    telling first.
    """
    split = [_sentence_words(t) for t in texts]
    seen = (Counter(), Counter())
    for sentences, label in zip(split, labels):
        seen[label].update({f for s in sentences for w in s for f in _forms(w)})
    toxic, clean = int(labels.sum()), int((1 - labels).sum())
    if not toxic or not clean:
        return ToxicityModel({}, 8.0 if toxic else -8.0)
    sure = {w: _likelihood_ratio(n, toxic, seen[0][w], clean) for w, n in seen[1].items() if n * clean > seen[0][w] * toxic}
    words = sorted((w for w, ratio in sure.items() if ratio >= SURE), key=lambda w: (-sure[w], w))[:MODEL_WORDS]
    number = {w: i for i, w in enumerate(words)}
    doc_of, sentence_of, word_of, count = [], [], [], 0
    for doc, sentences in enumerate(split):
        for s in sentences:
            hits = [number[f] for w in s for f in _forms(w) if f in number]
            if not hits:
                continue
            doc_of.append(doc)
            word_of += hits
            sentence_of += [count] * len(hits)
            count += 1
    doc_of, sentence_of, word_of = (np.array(x, dtype=np.int64) for x in (doc_of, sentence_of, word_of))

    # All telling words start with some weight: once one word explains a document, no step adds to others.
    w = np.array([min(3.0, math.log((seen[1][t] + 0.5) / toxic * clean / (seen[0][t] + 0.5))) for t in words])
    b = -6.0
    first, second = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, steps + 1):
        z = np.bincount(sentence_of, w[word_of], minlength=count) + b
        total = np.maximum(np.bincount(doc_of, np.logaddexp(0, z), minlength=len(split)), 1e-9)
        pull = np.where(labels == 1, -1 / np.expm1(np.minimum(total, 50)), 1.0)
        slope = pull[doc_of] * logistic(z) / len(split)
        slopes = np.append(np.bincount(word_of, slope[sentence_of], minlength=len(words)) + ridge * w, slope.sum())
        first, second = 0.9 * first + 0.1 * slopes, 0.99 * second + 0.01 * slopes ** 2
        move = 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
        w, b = w - move[:-1], b - move[-1]
    return ToxicityModel({t: float(x) for t, x in zip(words, w) if abs(x) > 1e-3}, float(b))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                 text_col: str = "text", **sample) -> ToxicityModel:
    """Learn from labelled documents (1 is toxic), at most a bounded sample of them. Without
    examples of both labels, all documents score near the label there is (0 if none)."""
    known = labelled_sample(docs, labels, label_col, id_col, text_col, **sample)
    return fit_noisy_or(known.text.tolist(), known.label.to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The id column, ``score`` (the chance from 0 to 1 that a document is toxic) and
    ``toxic_sentences`` (numbers from 0 of the offending ones). Whole texts count; null is empty.
    Repeated rows give repeated results."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.chance(t or "") for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"].array, "score": [f[0] for f in found],
                                "toxic_sentences": [f[1] for f in found]})

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(run, f"id {id_type}, score double, toxic_sentences array<int>").withColumnRenamed("id", id_col))
