"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  \t\n",
    "one",
    " one",
    "one ",
    "One  two\tthree\r\nfour\x0bfive\x0csix",
    "one two three four five six",
    "one\xa0two\u2003three\x1cfour\x85five",
    "ÉCOLE école İstanbul ΣΊΣΥΦΟΣ e\u0301 \u0301x 日本語 🙂",
    "a▁b▁ c ▁ ▁▁ d Á e",
    "<s> </s> <unk> <|endoftext|> x<|startoftext|>y it's 12.5% \x00 \ufffd",
    "x" * 30_000,
    " " * 70 + "far" + " " * 33,
]
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    """accepted block bucket bundle checksum component_id content digest draw
    fingerprint group_size holder ids keep_id kept key label language length license log_weight
    n_shingles offset payload position rank record row score sequence_id shard start sums task
    virtual_slot vote _salt""".split()
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def words(
    rng: random.Random, count: int, syllables: str = "ka lo mi nu re sa ti vo"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(
    rng: random.Random, count: int, syllables: str = "ka lo mi nu re sa ti vo"
) -> str:
    return " ".join(words(rng, count, syllables))
