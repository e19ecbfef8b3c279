"""Small document tables made up for the tests."""

from __future__ import annotations

import random

# columns whose names the operators use themselves
EXTRA = "doc string, fingerprint string, kept boolean, score double, row int, next string, host string"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}"


def make_documents(spark, texts, ids=None):
    rows = [(i, t, "en", f"s{k % 3}" if k % 5 else None, None if t is None else len(t), "x", "y", True, 0.5, 1, None, "h")
            for k, (i, t) in enumerate(zip(ids or range(len(texts)), texts))]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int) -> str:
    """Made-up sentences."""
    draw = random.Random(seed)
    parts = ["ka", "lo", "mi", "ren", "tos", "ul", "vé", "shi"]
    text = ["".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(words)]
    for i in range(0, words, 8):
        text[i] = text[i].capitalize()
        if i:
            text[i - 1] += "."
    return " ".join(text)
