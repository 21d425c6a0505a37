"""Best-fit packing of tokenized documents into fixed-capacity training sequences."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tokens import steps, word_encoder
from touchline.sources.workspace import run_dir

#: Pieces packed together in one task. Each group can leave one sequence part-filled, so the
#: loss against packing everything at once is at most one sequence in tens of thousands.
GROUP_PIECES = 250_000

#: Id written after every document.
SEPARATOR = 0

#: Tokens that one task holds and packs at a time when token ids stay with their pieces.
HELD_TOKENS = 25_000_000

Plan = list[tuple[int, tuple[int, ...]]]
Cut = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenize every document, end it with the separator id, and cut those over ``capacity``.

    A long document's first piece is the short one; all others are full. A null or empty text is
    the separator alone. Repeated rows give repeated pieces. Returns the id column, ``piece``
    (from 0), ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers)
    and, with ``keep_ids``, the ``ids`` in that form.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = _piece_schema(docs, id_col) + ", ids binary" * keep_ids
    return named.mapInPandas(_cut(tokenizer_path, capacity, keep_ids), schema).withColumnRenamed("id", id_col)


def _piece_schema(docs: DataFrame, id_col: str) -> str:
    return f"id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"


def _cut(tokenizer_path: str, capacity: int, keep_ids: bool) -> Cut:
    """Make pieces of batches with ``id`` and ``text``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for low, high in steps(texts):
                ids, ends = encoder.encode(texts[low:high])
                rows = []
                for k in range(high - low):
                    own = np.append(ids[ends[k]:ends[k + 1]], np.uint32(SEPARATOR)).astype("<u4")
                    first = len(own) % capacity or capacity
                    for piece, stop in enumerate(range(first, len(own) + 1, capacity)):
                        start = max(0, stop - capacity) if piece else 0
                        held = own[start:stop].tobytes()
                        rows.append((low + k, piece, start, stop - start, zlib.crc32(held), held))
                out = pd.DataFrame(rows, columns=["at", "piece", "start", "length", "ids_crc32", "ids"])
                out.insert(0, "id", batch["id"].iloc[out.pop("at")].array)
                yield out if keep_ids else out.drop(columns="ids")

    return cut


def _dominant_sets(counts: np.ndarray, capacity: int) -> Plan:
    """Fix sequences that no other choice can beat, and take their pieces out of ``counts``.

    For the longest piece left, with room r beside it, a partner of length p dominates every
    other filling if each fits in p's place: when nothing fits at all, when p fills r exactly,
    when no two pieces fit into r together, or when no three do and no two are longer than p.
    """
    fixed: Plan = []
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            room = capacity - longest
            fits = np.flatnonzero(counts[: room + 1])
            if not len(fits):
                # Without a partner for one piece there is none for its equals, except each other.
                counts[longest] += 1
                fixed.append((int(counts[longest]), (longest,)))
                counts[longest] = 0
                break
            partner = int(fits[-1])
            small = np.repeat(fits[:3], np.minimum(counts[fits[:3]], 3))[:3]
            best = partner == room or len(small) < 2 or small[:2].sum() > room
            if not best and (len(small) < 3 or small.sum() > room):
                # Of all pairs that fit, the longest: each piece with the longest beside it.
                other = np.searchsorted(fits, room - fits, side="right") - 1
                pairs = fits + fits[np.maximum(other, 0)]
                best = partner >= pairs[other >= 0].max(initial=0)
            counts[longest] += 1
            if not best:
                break
            times = int(counts[longest] // 2 if partner == longest else min(counts[longest], counts[partner]))
            counts[longest] -= times
            counts[partner] -= times
            fixed.append((times, (longest, partner)))
    return fixed


def _best_fit(counts: np.ndarray, capacity: int) -> Plan:
    """Best-fit decreasing over equal pieces and equally filled sequences at a time."""
    room_of: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    open_rooms = np.zeros(capacity + 1, dtype=bool)

    def put(room: int, times: int, lengths: tuple[int, ...]) -> None:
        if times:
            room_of.setdefault(room, []).append((times, lengths))
            open_rooms[room] = True

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            rooms = np.flatnonzero(open_rooms[length:])
            if len(rooms):
                room = int(rooms[0]) + length
                times, lengths = room_of[room].pop()
                open_rooms[room] = bool(room_of[room])
            else:
                room, times, lengths = capacity, -(-left // (capacity // length)), ()
            each = room // length
            full = min(times, left // each)
            put(room - each * length, full, lengths + (length,) * each)
            left -= full * each
            if full < times:
                put(room - left * length, 1, lengths + (length,) * left)
                put(room, times - full - 1, lengths)
                left = 0
        counts[length] = 0
    return [entry for entries in room_of.values() for entry in entries]


def packing_plan(lengths: np.ndarray, capacity: int) -> Plan:
    """How many sequences to fill with which piece lengths, so that all ``lengths`` are used."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    return _dominant_sets(counts, capacity) + _best_fit(counts, capacity)


def _place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    order = np.argsort(lengths, kind="stable")
    next_of = np.searchsorted(lengths[order], np.arange(capacity + 2))
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used = 0
    for times, held in packing_plan(lengths, capacity):
        at = 0
        for length in held:
            rows = order[next_of[length]: next_of[length] + times]
            next_of[length] += times
            sequence[rows] = used + np.arange(times)
            offset[rows] = at
            at += length
        used += times
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Find a place for every document in as few sequences of at most ``capacity`` tokens as possible.

    First, small sets of pieces that provably dominate every alternative become sequences for
    good (Martello and Toth's reduction); best-fit decreasing packs the rest. Pieces are dealt
    evenly over groups of about ``group_pieces``, one task each, whatever their documents.

    Returns the pieces of ``token_pieces`` with ``sequence_id`` and ``offset``; every sequence is
    filled without gaps from offset 0. An empty table gives an empty result. The pieces' lengths are
    kept in the shared work folder, so that texts are tokenized once.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "token-pieces")
    (token_pieces(docs, tokenizer_path, capacity, id_col, text_col)
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(path))
    pieces = spark.read.parquet(path)
    groups = max(1, round(pieces.count() / group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_row", ignore_index=True)
        sequence, offset = _place(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=group["_group"] * 2 ** 40 + sequence, offset=offset).drop(columns="_group")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
            .groupBy("_group").applyInPandas(pack, f"{schema}, sequence_id long, offset long").drop("_row"))


def packed_token_ids(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_col: str = "doc_id",
                     text_col: str = "text", held_tokens: int = HELD_TOKENS) -> DataFrame:
    """The pieces of all documents with their token ``ids``, packed as by ``pack_documents``.

    Token ids take more room than the text, so they are never shuffled or stored on the way: each task
    packs the documents it reads, about ``held_tokens`` at a time. Every such share can leave one
    sequence part-filled, one in ten thousand at the default size.
    """
    cut = _cut(tokenizer_path, capacity, keep_ids=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        used = TaskContext.get().partitionId() * 2 ** 40

        def placed(held: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            nonlocal used
            sequence, offset = _place(np.concatenate([p["length"].to_numpy() for p in held]), capacity)
            at = 0
            for pieces in held:
                own = slice(at, at + len(pieces))
                yield pieces.assign(sequence_id=used + sequence[own], offset=offset[own])
                at += len(pieces)
            used += int(sequence.max(initial=-1)) + 1

        held, tokens = [], 0
        for pieces in cut(batches):
            held.append(pieces)
            tokens += int(pieces["length"].sum())
            if tokens >= held_tokens:
                yield from placed(held)
                held, tokens = [], 0
        if held:
            yield from placed(held)

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(run, _piece_schema(docs, id_col) + ", ids binary, sequence_id long, offset long")
            .withColumnRenamed("id", id_col))
