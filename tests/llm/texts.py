"""Synthetic texts and DataFrame helpers for the text operator tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tests.builders import make_df, get_physical_plan

DOCS_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = (
    "ba be ca co da de fi ga ha ke la li ma mo na ne pa ra ri sa se ta to va we".split()
)
_COMMON_WORDS = "the a of and is to in was".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "no break em\x1cseparator\x85next and more",
    "emoji 😀😀 astral 𝒜𝒜 combining é 中文没有空格 \x00 nul",
    "it's we've  two spaces\n\n\nthree breaks \r\n trailing   ",
    "<|endoftext|> 12345 3.14 ###",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word(rng: random.Random) -> str:
    return (
        rng.choice(_COMMON_WORDS)
        if rng.random() < 0.3
        else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
    )


def prose(seed: object, words: int = 80) -> str:
    rng = random.Random(str(seed))
    return " ".join(word(rng) for _ in range(words))


def edited(text: str, n_edits: int, seed: object) -> str:
    """Apply `n_edits` random word substitutions, deletions or insertions to the text."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[word(rng)], [], [word(rng), words[position]]]
        )
    return " ".join(words)


def numbered(texts: Iterable[str | None]) -> DataFrame:
    return make_df(DOCS_SCHEMA, *enumerate(texts))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
