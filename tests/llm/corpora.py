"""Helpers for generating small synthetic text corpora."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.building import table

SYLLABLES = "ka lo mi ren tu sa vel no pri da é ßo".split()
# Output and intermediate column names used by all operators, for testing name collisions.
CLASHING_NAMES = """
_base _block _copy _metadata _salt _salts bytes component component_id count destination doc draw features file
fingerprint first good group host ids kept key label length log_ratio lot lots n_tokens n_words name node offset origin
part path payload position quality rank row row_index sequence_id shard site size slot spans start target term tie
""".split()


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace `n_replacements` randomly chosen words with unique placeholders."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Null, empty, blank and very long texts; null, negative, large and duplicate IDs; duplicate rows; special characters.
EDGE_CASE_ROWS = [
    (-3, None),
    (-2, ""),
    (-1, " \t\n\x0b\x0c\r "),
    (None, random_text(901, 70)),
    (None, random_text(902, 70)),
    (None, None),
    (9001, random_text(903, 60)),
    (9001, random_text(903, 60)),
    (9001, random_text(904, 60)),
    (
        9002,
        "İstanbul\u00a0ÉCOLE 漢字 😀 a\x00b\u2028c <|endoftext|> it's  done\r\n\r\n",
    ),
    (9003, random_text(905, 40_000)),
    (9004, "x" * 30_000),
    (2**62 + 1, "one"),
]


def make_corpus(
    spark: SparkSession,
    records: Iterable[tuple],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a three-partition DataFrame with an extra map column and a column for each of `CLASHING_NAMES`."""
    extra_cols = {name: lit("extra") for name in CLASHING_NAMES} | {
        "odd.name": create_map(lit("k"), lit(1))
    }
    return table(spark, schema, records).repartition(3).withColumns(extra_cols)
