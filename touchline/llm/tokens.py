"""Token ids of whole texts for byte-level BPE vocabularies stored as ``tokenizers`` JSON files."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters of text encoded in one vectorised step.
STEP_CHARS = 4_000_000

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space starts a new word unless white space or the end follows it.
_LOOSE_SPACE = re.compile(r" (?!\S)")
_WORD_START = re.compile(r" (?=\S)")


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies use for each byte: printable Latin-1
    characters stand for themselves, the others for code points from 256 on."""
    kept = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(kept)]
    return {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts word by word, each different word of a batch once.

    In this kind of vocabulary no token crosses the space before a word, so a text's ids are
    those of its words in turn. Words are encoded by merge ranks read from the JSON file, which
    gives the ids that the ``tokenizers`` library gives. With ``read_special`` off, special tokens
    in a text are plain text. ``size`` is the vocabulary's, and ``lengths`` has each id's bytes.
    """

    def __init__(self, path: str, read_special: bool = True):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self._encoding = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks,
                                           special_tokens=special)
        self._special = tuple(special) if read_special else ()
        self.lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.int64)
        for token, i in ranks.items():
            self.lengths[i] = len(token)
        self.size = len(self.lengths)

    def _whole(self, text: str) -> np.ndarray:
        allowed = "all" if any(s in text for s in self._special) else set()
        return self._encoding.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())

    def _spaced(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, each with a space before it, and where each word starts."""
        ids = self._encoding.encode_to_numpy("".join([" " + w for w in words.to_pylist()]),
                                             disallowed_special=())
        word_ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        return ids, np.concatenate([[0], np.searchsorted(np.cumsum(self.lengths[ids]), word_ends) + 1])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and where each text starts in it (one more entry
        than texts)."""
        # Texts with loose spaces are split with care, and those with special tokens not at all.
        plain = [not _LOOSE_SPACE.search(t) and not any(s in t for s in self._special) for t in texts]
        words = pc.split_pattern(pa.array([t if ok else "" for t, ok in zip(texts, plain)], pa.string()), " ")
        if not all(plain):
            words = pa.array([w if ok else [t] if any(s in t for s in self._special) else _WORD_START.split(t)
                              for t, ok, w in zip(texts, plain, words.to_pylist())], pa.list_(pa.string()))
        starts = np.asarray(words.offsets, dtype=np.int64)
        coded = words.values.dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        # The first word of a text has no space before it; it is encoded on its own.
        firsts = [self._whole(w) for w in words.values.take(pa.array(starts[:-1])).to_pylist()]
        later = np.ones(len(codes), dtype=bool)
        later[starts[:-1]] = False
        used = np.zeros(len(coded.dictionary), dtype=bool)
        used[codes[later]] = True
        ids, begins = self._spaced(coded.dictionary.filter(pa.array(used)))
        place = np.cumsum(used) - 1
        codes = np.where(later, place[codes], 0)
        codes[starts[:-1]] = len(begins) - 1 + np.arange(len(texts))
        begins = np.concatenate([begins, len(ids) + np.cumsum([len(f) for f in firsts], dtype=np.int64)])
        flat = np.concatenate([ids, *firsts]).astype(np.uint32)
        lengths = np.diff(begins)[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(begins[codes] - ends[:-1], lengths) + np.arange(ends[-1])
        return flat[at], ends[starts]


@lru_cache(maxsize=2)
def word_encoder(path: str, read_special: bool = True) -> WordEncoder:
    """The encoder of a vocabulary file, kept for the life of the (executor's) Python process."""
    return WordEncoder(path, read_special)


def steps(texts: list[str], chars: int = STEP_CHARS):
    """Ranges of ``texts`` with about ``chars`` characters each (at least one text)."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= chars:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
