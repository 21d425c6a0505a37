"""Align two tokenizers on the same texts: which tokens end at the same byte.

All documents of a batch are merged in lockstep. One vector holds each document's place in both token
sequences; every step moves the place of whichever token ends first, and both where they end together,
which makes a link and cuts the text there. Long documents take several places.

Of two tokens that end together one is the end of the other, so how many different pairs there are is
bounded by the vocabularies, however large the corpus. Their counts are shared with all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tokens import steps, word_encoder
from touchline.sources.workspace import run_dir

#: Tokens of a document that one place in the state vector moves through.
LANE_TOKENS = 256

#: Characters aligned at a time.
STEP_CHARS = 2_000_000

_SPACE = "▁"  # how sentencepiece writes a space


class PieceEncoder:
    """Ids of a sentencepiece model, and the bytes that each id stands for."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        self.bytes = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace(_SPACE, " ").encode()
                      for i in range(self._model.get_piece_size()) for piece in [self._model.id_to_piece(i)]]
        self.lengths = np.array([len(b) for b in self.bytes])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    def written(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, kept for the life of the (executor's) Python process."""
    return PieceEncoder(path)


def lockstep(a_ends: np.ndarray, a_first: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the tokens of A and of B that end together.

    Ends count the bytes of all documents in a row; both sequences end every document. ``a_first`` says
    where each document's tokens of A start (one more entry than documents)."""
    sizes = np.diff(a_first)
    lanes = -(-sizes // LANE_TOKENS)
    document = np.repeat(np.arange(len(sizes)), lanes)
    a = a_first[document] + (np.arange(len(document)) - np.repeat(np.cumsum(lanes) - lanes, lanes)) * LANE_TOKENS
    stop = np.minimum(a + LANE_TOKENS, a_first[document + 1])
    b = np.searchsorted(b_ends, np.where(a > 0, a_ends[a - 1], 0), side="right")
    links = [(a[:0], b[:0])]
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        together = a_end == b_end
        links.append((a[together], b[together]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return tuple(np.sort(np.concatenate(x)) for x in zip(*links))


def _written_ids(most: int) -> np.ndarray:
    """All ids up to ``most`` in decimal as fixed-width bytes, followed by a comma, a bar and a semicolon."""
    return np.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(most)])


def _align(a_path: str, b_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_coder, b_coder = word_encoder(a_path, False), piece_encoder(b_path)
        most = max(a_coder.size, len(b_coder.bytes))
        written = _written_ids(most)
        for batch in batches:
            every = [t or "" for t in batch.column("text").to_pylist()]
            for low, high in steps(every, STEP_CHARS):
                texts = every[low:high]
                b_lists = b_coder.encode(texts)
                # Texts that the second model doesn't keep byte for byte can't be aligned.
                kept = [i for i, (t, ids) in enumerate(zip(texts, b_lists)) if t and b_coder.written(ids) == b" " + t.encode()]
                a_ids, a_first = a_coder.encode([" " + texts[i] for i in kept]) if kept else (np.empty(0, np.int64), np.zeros(1, np.int64))
                a_ids = a_ids.astype(np.int64)
                b_first = np.cumsum([0, *(len(b_lists[i]) for i in kept)])
                b_ids = np.fromiter(chain.from_iterable(b_lists[i] for i in kept), np.int64, b_first[-1])
                a_cut, b_cut = lockstep(np.cumsum(a_coder.lengths[a_ids]), a_first, np.cumsum(b_coder.lengths[b_ids]))

                # All ids in the order of their groups, those of A first; the last of each side has its own mark.
                a_mark, b_mark = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
                a_mark[a_cut], b_mark[b_cut] = 1, 2
                a_group, b_group = np.cumsum(a_mark > 0) - (a_mark > 0), np.cumsum(b_mark > 0) - (b_mark > 0)
                codes = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
                codes[np.arange(len(a_ids)) + np.concatenate([[0], b_cut + 1])[a_group]] = a_ids + most * a_mark
                codes[np.arange(len(b_ids)) + (a_cut + 1)[b_group]] = b_ids + most * b_mark

                links = a_ids[a_cut] * len(b_coder.bytes) + b_ids[b_cut]
                link_first = np.searchsorted(a_cut, a_first)
                n_a, n_b = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
                n_a[kept], n_b[kept] = np.diff(a_first), np.diff(b_first)
                groups, pairs = [""] * len(texts), [b""] * len(texts)
                for k, i in enumerate(kept):
                    own = written[codes[a_first[k] + b_first[k]:a_first[k + 1] + b_first[k + 1]]]
                    groups[i] = own.tobytes().translate(None, b"\0")[:-1].decode()
                    pairs[i] = links[link_first[k]:link_first[k + 1]].astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(low, high - low), pa.array(n_a), pa.array(n_b), pa.array(groups, pa.string()),
                     pa.array(pairs, pa.binary())], names=["id", "n_a", "n_b", "groups", "links"])
    return run


def aligned_documents(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every document by a byte-level vocabulary (A, a ``tokenizers`` JSON file) and by a
    sentencepiece model (B), grouped where both end at the same byte.

    A space is put before each text, as sentencepiece does. Special tokens are read as plain text.
    Returns the id column, ``n_a`` and ``n_b`` (tokens), ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``) and
    ``links``: for each group its last id of A times B's vocabulary size plus its last id of B, as
    little-endian 32-bit numbers. Null and empty texts, and those that B changes, have no tokens.
    Repeated rows give repeated results.
    """
    a_size, b_size = word_encoder(a_path, False).size, len(piece_encoder(b_path).bytes)
    if a_size * b_size > 2 ** 32:
        raise ValueError("the vocabularies have too many pairs for 32-bit numbers")
    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_align(a_path, b_path), f"id {id_type}, n_a bigint, n_b bigint, groups string, links binary")
            .withColumnRenamed("id", id_col))


def _flat(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All links of a batch, and where those of each row start."""
    rows = links.to_pylist()
    return np.frombuffer(b"".join(rows), "<u4"), np.cumsum([0, *(len(r) // 4 for r in rows)])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many of all ``links`` hold each pair: ``link`` and ``count``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        for batch in batches:
            new, times = np.unique(_flat(batch.column("links"))[0], return_counts=True)
            known, at = np.unique(np.concatenate([known, new]), return_inverse=True)
            sums = np.zeros(len(known), np.int64)
            np.add.at(sums, at, np.concatenate([counts, times]))
            counts = sums
        yield pa.RecordBatch.from_arrays([pa.array(known.astype(np.int64)), pa.array(counts)], names=["link", "count"])

    return (aligned.select("links").mapInArrow(run, "link bigint, count bigint")
            .groupBy("link").agg(F.sum("count").alias("count")))


def alignment_statistics(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well two tokenizers agree on every document, and how usual its links are in the corpus.

    Returns the id column, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the
    commonest of all with the same token of B, ties included), ``count_sum`` (of the pairs' counts in the
    corpus, over all links) and ``groups_sha256`` (of ``groups`` in ``aligned_documents``, '' without
    tokens). Links are kept in the shared work folder, so that texts are tokenized once.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "token-links")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    (aligned_documents(docs, a_path, b_path, id_col, text_col)
     .select(F.col(id_col).alias("id"), "n_a", "n_b", "links", digest.alias("groups_sha256")).write.parquet(path))
    stored = spark.read.parquet(path)
    # At most one row for each pair of tokens of which one ends the other.
    table = pair_counts(stored).toPandas().sort_values("link")
    pairs, counts = table["link"].to_numpy().astype(np.uint32), table["count"].to_numpy().astype(np.int64)
    b_ids = pairs % len(piece_encoder(b_path).bytes)
    highest = np.zeros(int(b_ids.max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(highest, b_ids, counts)
    best = counts == highest[b_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, first = _flat(batch.column("links"))
            at = np.searchsorted(pairs, links)
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[first]) for x in (best, counts)]
            own = [batch.column(c) for c in ("id", "n_a", "n_b")]
            yield pa.RecordBatch.from_arrays(
                [*own, *(pa.array(x) for x in (np.diff(first), np.diff(first), *sums)), batch.column("groups_sha256")],
                names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return stored.mapInArrow(run, f"id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                             "count_sum bigint, groups_sha256 string").withColumnRenamed("id", id_col)
