"""Documents made up for tests: nulls, blanks, ties, repeated rows, long texts, large ids and clashing names."""

from __future__ import annotations

import random

LARGE_ID = 2**53 + 1

SCHEMA = "doc_id long, text string, lang string, block string, draws string"

ROWS = [
    (1, None), (2, ""), (3, "alone"), (4, "one two\nthree four\n\nlast line"), (5, "\n\n\n"), (6, " \t "),
    (7, "Ünïcode ☃ 日本語のテキスト and 🙂🙂 more\nline\r\nend\r"), (8, "holds <P> itself"), (9, "<|endoftext|> </s> <s> <0x0A>"),
    (10, "piece ▁ mark"), (11, "tab\tand  two   blanks \n"), (12, "nul \x00 byte"), (None, "without id\nhere"), (None, "without id\nhere"),
    (LARGE_ID, "large id\nhere"), (13, "same text\nhere"), (13, "same text\nhere"), (14, "same text\nhere"), (15, "a" * 5000), (16, "<S" * 3 + ">" + "\n<M"),
]


def random_texts(seed: int, count: int = 60) -> list[str]:
    rng = random.Random(seed)
    some = ["the", "ordinary", "words", "Straße", "naïve", "12,500", "don't", "--", "日本", "🙂", "#tag", "zxqj" * 6]
    glue = [" ", " ", " ", "\n", "  ", "\t", "\n\n"]
    return ["".join(rng.choice(some) + rng.choice(glue) for _ in range(rng.randrange(1, 400))) for _ in range(count)]


def odd_documents(spark, extra: int = 60):
    rows = ROWS + [(100 + i, t) for i, t in enumerate(random_texts(5, extra))] + [(900, "long text of words\n" * 9000)]
    return spark.createDataFrame([(*r, ["en", "de", None][i % 3], "mine", "mine") for i, r in enumerate(rows)], SCHEMA)


def as_tables(docs, folder: str) -> str:
    """Write documents as the only table of a folder."""
    docs.write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    return folder


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)
