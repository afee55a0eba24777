"""Small corpora with odd rows.  All texts, names and numbers in these tests are made up."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, words: int, line: int = 12) -> str:
    r = random.Random(seed)
    vocabulary = ["".join(r.choice("bdfglmnprst") + r.choice("aeiou") for _ in range(r.randint(1, 4))) for _ in range(400)]
    out = [r.choice(vocabulary) for _ in range(words)]
    return "\n".join(" ".join(out[k : k + line]) for k in range(0, words, line))


def corpus() -> list[tuple]:
    """Documents with near and exact copies, shared lines and passages, NULLs, empty and long texts."""
    base, passage = prose(1, 150), prose(2, 60)
    texts = [base, base, base.replace("a", "A", 3), base + "\nnew words at the end", prose(3, 90) + "\n" + passage,
             passage + "\n" + prose(4, 70), prose(5, 400) + " " + passage, None, "", " \t\n", "one", "ONE", "one two three",
             "a b c d e f g h i j k l", "a b c d e f g h i j k x", "x a b c d e f g h i j k l", "tab\tand\x0bfeed  two spaces\n\nend ",
             "é ü “quotes” 漢字 🙂 " + prose(6, 30), "same " * 300, prose(7, 20_000), prose(7, 20_000) + " tail"]
    rows = [(k, t, "en", f"s{k % 4}", len(t or "")) for k, t in enumerate(texts)]
    return [*rows, (30, None, None, None, None), (31, base, None, None, 1)]


def odd_rows() -> list[tuple]:
    """The corpus with repeated rows, a repeated id and rows without one."""
    rows = corpus()
    return [*rows, rows[0], rows[0], (4, "another text under a used id", None, None, 3), (None, rows[0][1], "en", None, None),
            (None, None, None, None, None), (None, None, None, None, None)]


def frame(spark, rows: list[tuple]):
    """The rows over several partitions, with an extra column named like one the operators use."""
    from pyspark.sql import functions as F

    return spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("row", F.lit("extra")).withColumn("size", F.lit(1))


def by_id(df) -> dict:
    return {r[0]: tuple(r[1:]) for r in df.collect()}
