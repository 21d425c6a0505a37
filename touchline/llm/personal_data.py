"""Personal data in texts: an Aho-Corasick scan finds anchors, local parsers settle the spans."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]

#: Kinds in the order in which spans with the same start are listed. The first four are found by
#: form alone, wherever they stand. The others need a cue before them: user names in addresses with
#: a scheme, bank accounts after "IBAN", and passwords or access keys after a word naming them.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:\"'<>]+(?::[^\s/@\"'<>]*)?(?=@)")
_ACCOUNT = re.compile(r"[:\s]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_SECRET = re.compile(r"\s{0,2}[:=]\s{0,2}[\"']?([A-Za-z0-9+/_-]{16,})")
_SECRET_CUES = ("token", "password", "passwd", "secret", "api_key", "apikey", "api-key")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor, kind in [("@", "@"), ("+", "+"), ("://", "login"), ("IBAN", "account"),
                         *((d, "digit") for d in "0123456789"),
                         *((c, "secret") for cue in _SECRET_CUES for c in (cue, cue.capitalize(), cue.upper()))]:
        automaton.add_word(anchor, kind)
    automaton.make_automaton()
    return automaton


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in _DIGITS)


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or "0") < 256


def _iban(account: str) -> bool:
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def find_spans(text: str) -> list[Span]:
    """All spans (kind, start, end) in code points, by start and then kind.

    Of the base kinds, the leftmost matches that don't overlap others of their kind are checked
    (parts of an ip up to 255, Luhn's sum of a card, digits of a phone); failing ones are dropped.
    """
    spans: list[Span] = []
    free = dict.fromkeys(KINDS, 0)  # where the last match of each kind ended

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            spans.append((kind, start, end))

    for at, anchor in _anchors().iter(text):
        if anchor == "digit":
            if at and text[at - 1] in _DIGITS:
                continue
            if at >= free["ip"] and (m := _IP.match(text, at)):
                take("ip", at, m.end(), all(_at_most_255(p) for p in m[0].split(".")))
            if at >= free["card"] and (m := _CARD.match(text, at)):
                digits = _digits(m[0])
                take("card", at, m.end(), 14 <= len(digits) <= 19 and _luhn(digits))
        elif anchor == "@":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end(), True)
        elif anchor == "+":
            if at >= free["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 10 <= len(_digits(m[0])) <= 15)
        elif at + 1 >= free[anchor]:
            if anchor == "login" and (m := _LOGIN.match(text, at + 1)):
                take(anchor, m.start(), m.end(), True)
            elif anchor == "account" and (m := _ACCOUNT.match(text, at + 1)):
                take(anchor, m.start(1), m.end(1), _iban(m[1]))
            elif anchor == "secret" and (m := _SECRET.match(text, at + 1)):
                take(anchor, m.start(1), m.end(1), any(c in _DIGITS for c in m[1]))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def written(spans: list[Span]) -> str:
    """Spans as text: kind:start:end, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def mask(text: str) -> str:
    """The text with every span replaced by its kind in brackets; spans that overlap become one,
    named for the first."""
    out, done, last = [], 0, 0
    for kind, start, end in find_spans(text):
        if start >= last:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = last = max(last, end)
    return "".join([*out, text[done:]])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans found in every document; a null text is empty, and repeated rows give repeated results.

    Returns the id column, the number of spans of each base kind (``n_email`` ...), ``spans``
    written as text, and ``base_sha256``, the hash of the base kinds' spans written likewise.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_spans(t or "") for t in batch["text"]]
            base = [[s for s in spans if s[0] in BASE_KINDS] for spans in found]
            yield pd.DataFrame({
                "id": batch["id"].array,
                **{f"n_{kind}": [sum(s[0] == kind for s in spans) for spans in base] for kind in BASE_KINDS},
                "base_sha256": [hashlib.sha256(written(spans).encode()).hexdigest() for spans in base],
                "spans": [written(spans) for spans in found]})

    schema = ", ".join([f"id {docs.schema[id_col].dataType.simpleString()}",
                        *(f"n_{kind} long" for kind in BASE_KINDS), "base_sha256 string, spans string"])
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(run, schema).withColumnRenamed("id", id_col))


def masked_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the spans in their texts masked; null texts and other columns stay as they are."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask, na_action="ignore")

    return docs.withColumn(text_col, masked(F.col(text_col)))
