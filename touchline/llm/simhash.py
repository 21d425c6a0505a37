"""Near-duplicate documents by 64-bit SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.sources.workspace import run_dir

#: A fingerprint is cut into four 16-bit parts; the set bits of each name its tile (17^4 at most).
PARTS, LEVELS = 4, 17

#: Fingerprints of one tile that are compared at once, and rows that one task gathers.
TILE_ROWS, TASK_ROWS = 20_000, 200_000

#: Comparisons held in memory at once.
BLOCK_PAIRS = 1_000_000

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = 256 * np.arange(8)


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is set if more than half of the shingles' hashes have it.

    Words are split at ASCII white space and lower-cased in ASCII only. A text with fewer words
    than a shingle is one shingle; one without words (or null) has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(max(1, min(shingle_words, len(words)))))))
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], dtype="<u8")
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(), minlength=2048)
    set_bits = np.einsum("kv,vb->kb", seen.reshape(8, 256), _BITS)
    return int(np.packbits(2 * set_bits.ravel() > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed long) of every document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"id": batch["id"].array, "fingerprint": found.view(np.int64)})

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInPandas(run, f"id {id_type}, fingerprint long"))


def _tile(prints: np.ndarray) -> np.ndarray:
    """Tile number of fingerprints: the bit counts of their parts as digits."""
    counts = np.bitwise_count(prints.view("<u2").reshape(-1, PARTS)).astype(np.int64)
    return counts @ LEVELS ** np.arange(PARTS)


def _moves(radius: int) -> np.ndarray:
    """Changes of the parts' bit counts that ``radius`` flipped bits can make, one of each pair
    of opposite changes."""
    steps = np.stack(np.meshgrid(*[np.arange(-radius, radius + 1)] * PARTS, indexing="ij"), -1).reshape(-1, PARTS)
    steps = steps[np.abs(steps).sum(1) <= radius]
    return steps[steps @ (2 * radius + 1) ** np.arange(PARTS) >= 0]


def _reach(tiles: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tiles reached by a move, and which of them exist."""
    digits = tiles[:, None] // LEVELS ** np.arange(PARTS) % LEVELS + move
    return digits @ LEVELS ** np.arange(PARTS), ((digits >= 0) & (digits < LEVELS)).all(1)


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest of its component, instead of all links given."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _near_pairs(home: np.ndarray, guests: np.ndarray, radius: int):
    """Fingerprints of a tile linked to guests of it, by exclusive-or and bit counts in blocks."""
    step = max(1, BLOCK_PAIRS // max(1, len(guests)))
    for at in range(0, len(home), step):
        near = np.bitwise_count(home[at:at + step, None] ^ guests) <= radius
        i, j = np.nonzero(near)
        if len(i):
            yield _forest(home[at + i], guests[j])


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that join all different fingerprints within ``radius`` bits.

    Fingerprints lie in tiles by the bit counts of their four parts. A tile is compared exactly
    with those tiles only whose bit counts can be reached by ``radius`` flips; the rest is
    skipped. Crowded tiles are cut into pieces of bounded size. Each task returns a spanning
    forest of the links it finds, so a group of n similar fingerprints gives about n rows for
    each task that sees it, never n^2. ``prints`` has one column, ``fingerprint``, without repeats.
    """
    moves = _moves(radius)

    def tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"tile": _tile(batch["fingerprint"].to_numpy())})

    # One row for each tile: at most 17^4 rows, however many fingerprints there are.
    counts = np.zeros(LEVELS ** PARTS, dtype=np.int64)
    for row in prints.mapInPandas(tiles, "tile long").groupBy("tile").count().toLocalIterator():
        counts[row["tile"]] = row["count"]
    filled = np.flatnonzero(counts)
    guests = np.zeros_like(counts)
    for move in moves:
        to, real = _reach(filled, move)
        np.add.at(guests, to[real], counts[filled[real]])
    guests[counts == 0] = 0
    home_cuts = -(-counts // TILE_ROWS)
    guest_cuts = np.maximum(home_cuts > 0, -(-guests // TILE_ROWS))
    pieces = home_cuts * guest_cuts
    first_piece = np.cumsum(pieces) - pieces
    rows = np.repeat(np.where(pieces > 0, counts / np.maximum(1, home_cuts) + guests / np.maximum(1, guest_cuts), 0),
                     pieces)
    task_of = (np.cumsum(rows) // TASK_ROWS).astype(np.int32)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 5_000):
                own = batch["fingerprint"].to_numpy()[low:low + 5_000]
                tile, mixed = _tile(own), (own.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
                out = []

                def send(to, values, mix, cuts, other_cuts, stride, other_stride, guest):
                    cut = (mix % np.maximum(1, cuts[to]).astype(np.uint64)).astype(np.int64)
                    times = other_cuts[to]
                    at = np.repeat(np.arange(len(to)), times)
                    other = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
                    piece = first_piece[to][at] + cut[at] * stride(to)[at] + other * other_stride(to)[at]
                    out.append(pd.DataFrame({"task": task_of[piece], "piece": piece, "guest": guest,
                                             "fingerprint": values[at]}))

                one, wide = (lambda to: np.ones(len(to), np.int64)), (lambda to: guest_cuts[to])
                send(tile, own, mixed, home_cuts, guest_cuts, wide, one, False)
                for move in moves:
                    to, real = _reach(tile, move)
                    real[real] = counts[to[real]] > 0
                    if real.any():
                        send(to[real], own[real], mixed[real], guest_cuts, home_cuts, one, wide, True)
                yield pd.concat(out)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece")
        prints_, guest = group["fingerprint"].to_numpy(), group["guest"].to_numpy()
        cuts = np.flatnonzero(np.diff(group["piece"].to_numpy())) + 1
        found = [pair for own, away in zip(np.split(prints_, cuts), np.split(guest, cuts))
                 for pair in _near_pairs(own[~away], own[away], radius)]
        if not found:
            return pd.DataFrame({"a": np.empty(0, np.int64), "b": np.empty(0, np.int64)})
        a, b = _forest(*(np.concatenate(side) for side in zip(*found)))
        return pd.DataFrame({"a": a, "b": b})

    return (prints.mapInPandas(deal, "task int, piece long, guest boolean, fingerprint long")
            .groupBy("task").applyInPandas(compare, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id column, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id reachable over links of at most ``radius`` differing bits
    (null ids are passed over). Null and empty texts share fingerprint 0 and are linked like any
    others. Only different fingerprints are compared, so copies cost no comparisons.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "fingerprints")
    fingerprints(docs, id_col, text_col, shingle_words).write.parquet(path)
    stored = spark.read.parquet(path)
    prints = stored.groupBy("fingerprint").agg(F.min("id").alias("least"))
    linked = connected_components(fingerprint_links(prints.select("fingerprint"), radius))
    named = (prints.join(linked, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = named.join(smallest, "component").select("fingerprint", "component_id")
    return (stored.join(groups, "fingerprint")
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))
