"""Test helpers for generating synthetic text and adding columns that may collide with an operator's own columns."""

import random

from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    "",
    " ",
    "\t\n\r\x0b\x0c",
    "a",
    "  two  spaces\r\nand a line end ",
    "ﬁne Ａ é ́ İstanbul ΟΔΟΣ \x00  x y 😀👍🏽",
    "漢字だけの文章には空白がありません。",
    "isn't <|endoftext|> <s> 3.14 " + " " * 40 + "=" * 70,
]


def generate_words(seed: int, count: int) -> list[str]:
    """Generate ``count`` pseudorandom words. Different seeds rarely produce the same word."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def sentence(seed: int, count: int) -> str:
    """Generate a text of ``count`` space-separated pseudorandom words."""
    return " ".join(generate_words(seed, count))


def with_conflicting_columns(df, *column_names):
    """Add constant string columns with the given names, plus one whose name requires quoting."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*column_names, "odd.name")}
    )
