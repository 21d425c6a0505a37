"""Small documents made up for the tests, odd ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size string, kept string"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


def odd_documents(spark):
    """Nulls, an empty text, white space only, repeated rows, a long text, and extra columns whose
    names clash with results."""
    passage = prose(1, 60)
    texts = [None, "", " \n\t ", prose(2, 120), prose(2, 120), f"{prose(3, 80)} {passage} {prose(4, 30)}",
             f"{prose(5, 10)}\n{passage}  {prose(6, 90)}", passage, "one two", "Ünï çödé   ¤ 日本 " * 30, "x y z " * 3000,
             prose(7, 9000)]
    rows = [(i, t, None, [None, "a", "b"][i % 3], None, 0.5, "s", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[0]], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
