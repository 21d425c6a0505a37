"""Quality rules kept as a ledger of failure bits, and policies applied to it afterwards.

Each rule is evaluated once per document. What it measured and which rules failed are stored, so
a new policy, or the question what one rule costs, needs no second pass over the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Measurements of a text, each a whole number.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")

#: Rules in bit order, as conditions on the measurements under which a document fails.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "5 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 3 and 20 * n_dup_lines > n_words",
    "mostly_capitals": "2 * n_capitals > word_chars",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

#: Versioned policies: the rules that reject a document.
POLICIES = {
    "v1": ("too_few_words", "repeated_words"),
    "v2": tuple(RULES),
}

_SPACE = " \t\n\x0b\f\r"
_WORD_BREAK = r"[ \t\n\x0B\f\r]+"
_SYMBOLS = "#*$%&|<>"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _given(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once although ``body`` uses it many times."""
    return F.transform(F.array(value), body)[0]


def _repeated_window_words(words: Column, size: Column) -> Column:
    """Words that lie in a window of three words found at least twice in the text.

    Windows are compared by a 64-bit hash. Sorting them puts equal ones side by side; the
    positions of those, in order, each add the words that the next one doesn't cover.
    """
    windows = F.slice(F.transform(words, lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))),
        1, F.greatest(size - 2, F.lit(0)))
    repeated = _given(F.sort_array(windows), lambda s: F.transform(
        F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])),
        lambda x: x["i"]))
    return _given(F.sort_array(repeated), lambda at: F.aggregate(
        F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3)))),
        F.lit(0), lambda total, n: total + n))


def measurements(text: Column) -> Column:
    """A struct of ``MEASURES``; a null text counts as empty. Words are split at ASCII white space."""
    text = F.coalesce(text, F.lit(""))
    bare = F.translate(text, _SPACE, "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, _SPACE, "") != "")
    words = F.filter(F.split(text, _WORD_BREAK), lambda w: w != "")
    counted = _given(words, lambda w: F.struct(
        F.size(w).alias("n_words"), _repeated_window_words(w, F.size(w)).alias("n_repeat_words")))
    values = {
        "n_words": counted["n_words"],
        "word_chars": F.length(bare),
        "n_symbols": F.length(bare) - F.length(F.translate(bare, _SYMBOLS, "")),
        "n_dup_lines": _given(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": counted["n_repeat_words"],
        "n_capitals": F.length(bare) - F.length(F.translate(bare, _CAPITALS, "")),
    }
    return F.struct(*[values[name].cast("long").alias(name) for name in MEASURES])


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                rules: Mapping[str, str] = RULES) -> DataFrame:
    """One row per document: its id, the measurements, and ``failed`` with a bit per failed rule
    (the first rule is bit 0; 63 rules at most). Repeated rows stay repeated."""
    measured = docs.select(F.col(id_col), measurements(F.col(text_col)).alias("_m")).select(id_col, "_m.*")
    return measured.withColumn("failed", _failed_bits(rules.values()))


def _failed_bits(conditions: Iterable[str]) -> Column:
    """A number with a bit for each condition, in order, that holds."""
    return reduce(Column.bitwiseOR, [F.expr(f"shiftleft(cast({condition} as long), {bit})")
                                     for bit, condition in enumerate(conditions)])


def policy_mask(policy: Sequence[str], rules: Mapping[str, str] = RULES) -> int:
    """The bits of the rules that a policy applies."""
    order = list(rules)
    return sum(1 << order.index(name) for name in policy)


def passes(failed: Column, policy: Sequence[str], rules: Mapping[str, str] = RULES) -> Column:
    """Whether failure bits leave a document in under a policy."""
    return failed.bitwiseAND(F.lit(policy_mask(policy, rules))) == 0


def ablations(ledger: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES,
              rules: Mapping[str, str] = RULES) -> DataFrame:
    """What each rule of each policy does: documents it ``rejected``, and those ``only_this``
    rule rejected, which dropping it would bring back. Works on counts of equal failure bits."""
    combined = ledger.groupBy("failed").count()
    order = list(rules)
    applied = [F.struct(F.lit(version).alias("policy"), F.lit(name).alias("rule"),
                        F.lit(policy_mask(policy, rules)).cast("long").alias("mask"),
                        F.lit(1 << order.index(name)).cast("long").alias("bit"))
               for version, policy in policies.items() for name in policy]
    failed = F.col("failed").bitwiseAND(F.col("mask"))
    return (combined.select("failed", "count", F.inline(F.array(*applied)))
            .groupBy("policy", "rule")
            .agg(F.sum(F.when(failed.bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("rejected"),
                 F.sum(F.when(failed == F.col("bit"), F.col("count")).otherwise(0)).alias("only_this")))


def accepted_documents(docs: DataFrame, policy: Sequence[str] = POLICIES["v2"], text_col: str = "text",
                       rules: Mapping[str, str] = RULES) -> DataFrame:
    """The rows of ``docs`` whose failure bits a policy leaves in, all columns unchanged."""
    every = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    measured = docs.select(every.alias("row"), measurements(F.col(text_col)).alias("measured"))
    failed = _failed_bits(map(_on_struct, rules.values()))
    return measured.where(passes(failed, policy, rules)).select("row.*")


def _on_struct(condition: str) -> str:
    """A rule's condition on the columns, for measurements held in the struct ``measured``."""
    return " ".join(f"measured.{word}" if word in MEASURES else word for word in condition.split())
