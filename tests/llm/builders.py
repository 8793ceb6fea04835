"""Small document tables for the tests of the text operators; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, sources=None, extra=None):
    """A documents table with ids from 0 on, and ``extra`` columns of null if named."""
    sources = sources or ["a"] * len(texts)
    schema = SCHEMA + "".join(f", {name} string" for name in extra or ())
    rows = [(i, t, "en", s, len(t or ""), *[None] * len(extra or ())) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, schema)


def prose(seed: int, n: int, words: int = 500) -> str:
    """``n`` words drawn from a vocabulary of ``words``."""
    chance = random.Random(seed)
    return " ".join(f"w{chance.randrange(words)}" for _ in range(n))


ODD_TEXTS = [None, "", "  \n\t ", "one", prose(1, 60), prose(1, 60), "é ß İ   \U0001f600", "x" * 5000, "a b " * 3000]
