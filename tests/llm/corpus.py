"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.rows import create_df

# Column names the operators use internally, including case variants, plus one that needs quoting.
CLASHING_COLUMNS = (
    "_work0",
    "_WORK1",
    "Score",
    "n_tokens",
    "hash",
    "content",
    "rank",
    "label",
    "keys",
    "pieces",
    "component_id",
    "n_removed",
    "a.b",
)
ODD_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "two words\x1cthat\x85are one",
    "nul\x00byte",
    "日本語のテキスト 🙂🙂 naïve é",
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    docs = create_df(spark, {"doc_id": "bigint", "text": "string"}, rows).coalesce(
        num_partitions
    )
    return docs.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo é ün"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(4)}"
    return " ".join(words)


def generate_duplicate_texts() -> dict[int, str | None]:
    """Generate texts for deduplication tests, keyed by shuffled document IDs.

    Includes exact and near duplicates, a shared passage, periodic texts and a very long text.
    """
    original = generate_text(1, 120)
    passage = generate_text(2, 45)
    texts = [
        *ODD_TEXTS,
        *[original] * 12,
        original.replace(" ", " \n"),
        *(replace_random_words(original, 2, seed) for seed in range(8)),
        *(
            f"{generate_text(seed, seed % 9)} {passage} {generate_text(-seed - 50, 9)}"
            for seed in range(10, 40)
        ),
        "again " * 90,
        "z" * 700,
        f"{generate_text(3, 30)} {generate_text(4, 40)} {generate_text(3, 30)}",
        f"{generate_text(5, 30_000)} {passage}",
        *(generate_text(seed, 25) for seed in range(100, 120)),
    ]
    ids = random.Random(0).sample(range(-50, 500), len(texts) - 1) + [2**62]
    return dict(zip(ids, texts))
