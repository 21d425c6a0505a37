"""Text quality from how well dictionaries of good and of bad text compress a document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.labelled import fit_curve, labelled_sample

#: Bytes of each dictionary, and of the pieces in which texts are compressed: a dictionary helps
#: most at the start of a piece, so long texts are judged by all their parts alike.
DICTIONARY_BYTES, PIECE_BYTES = 65_536, 500


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries of bad and good text, and the curve from the size difference to a chance."""

    bad: bytes
    good: bytes
    differences: list[float]
    chances: list[float]

    def scorer(self) -> Scorer:
        return Scorer(self)


class Scorer:
    """Compressors of one model, for use in one process."""

    def __init__(self, model: CompressionModel):
        self._model = model
        self._sides = [zstandard.ZstdCompressor(
            level=1, dict_data=zstandard.ZstdCompressionDict(data) if data else None,
            write_content_size=False, write_dict_id=False) for data in (model.bad, model.good)]

    def difference(self, text: str) -> float:
        """Bytes that the dictionary of good text saves over that of bad text, per byte of text."""
        data = text.encode()
        pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        bad, good = (sum([len(side.compress(p)) for p in pieces]) for side in self._sides)
        return (bad - good) / max(len(data), 60)

    def chance(self, texts: list[str]) -> np.ndarray:
        found = np.array([self.difference(t) for t in texts], dtype=float)
        return np.interp(found, self._model.differences, self._model.chances)


def _dictionary(texts: list[str]) -> bytes:
    pieces = [data[i:i + PIECE_BYTES] for data in map(str.encode, texts) for i in range(0, len(data), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves
        return b"".join(pieces)[:DICTIONARY_BYTES]


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                text_col: str = "text", **sample) -> CompressionModel:
    """Learn a model from labelled documents (1 is good), at most a bounded sample of them.

    Three of four documents go into the dictionaries and the fourth into the curve. Where a label
    is missing from the sample, scores are near the other one's.
    """
    known = labelled_sample(docs, labels, label_col, id_col, text_col, **sample)
    kept_back = np.arange(len(known)) % 4 == 3
    bad, good = (_dictionary(known.text[~kept_back & (known.label == side)].tolist()) for side in (0, 1))
    scorer = CompressionModel(bad, good, [0.0], [0.5]).scorer()
    rest = known[kept_back] if kept_back.any() else known
    found = np.array([scorer.difference(t) for t in rest.text], dtype=float)
    return CompressionModel(bad, good, *fit_curve(found, rest.label.to_numpy()))


def score_quality(docs: DataFrame, model: CompressionModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The id column and ``score``, the chance from 0 to 1 that a document is good; whole texts
    count, and a null text is empty. Repeated rows give repeated results."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = model.scorer()
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"].array, "score": scorer.chance([t or "" for t in batch["text"]])})

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(run, f"id {id_type}, score double").withColumnRenamed("id", id_col))
