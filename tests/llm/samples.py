"""Small document tables made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: dict[int | None, str | None], source: str = "a") -> DataFrame:
    rows = [(i, t, "en", source, len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(seed: int, words: int) -> str:
    """Invented words, different for each seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeinorst", k=draw.randint(2, 8))) for _ in range(words))


def odd_texts() -> dict[int | None, str | None]:
    """Null, empty, blank, very long, non-ASCII and repeated texts, and a row without an id."""
    long = prose(1, 30_000)
    return {
        1: None, 2: "", 3: " \t\n ", 4: "one", 5: "one", 6: long, 7: long, 8: "é" * 300, 9: "a" * 5000,
        10: "\n\n\n", 11: "ÄÖ ü\u00a0x \U0001f600 y", None: "no id here at all",
    }
