"""Small made-up documents with the odd rows that every operator must bear."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "ta", "vo", "si", "pe", "du"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and blank texts, a long one, copies, near copies and a repeated row."""
    base, other = prose(1, 120), prose(2, 200)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), other, None, "", " \n\t ", "one", "two words", prose(3, 6000),
             other + "\n" + base[:300] + "\n" + prose(4, 80), "é ß 漢字 😀 " * 20, "a a a a a a a a a a"]
    rows = [(10 + k, t, "en" if k % 2 else None, "host" if k % 3 else None, len(t) if t else None)
            for k, t in enumerate(texts)]
    return [*rows, rows[3], (None, prose(5, 60), None, None, None)]


def odd_documents(spark, rows: list[tuple] | None = None):
    """The odd rows as a table, with further columns whose names operators might use themselves."""
    df = spark.createDataFrame(odd_rows() if rows is None else rows, SCHEMA)
    return df.selectExpr("*", "'x' AS node", "'x' AS group", "'x' AS words", "'x' AS `_text`", "'x' AS text_hash")
