"""Small test corpora. All texts are synthetic, including the junk and malformed ones."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from kerbline.storage import create_small_dataframe

SYLLABLES = {
    "en": "th e an er in on ing wh sh ble".split(),
    "de": "sch ein ung ü keit ver ge tz ach ß".split(),
    "es": "ción que ñ ado ll rr í os mente ja".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 !",
    "Ünï çödé 漢字 😀\x00",
    "a" * 20_000,
]


def generate_prose(seed: int, n_words: int = 80, lang: str = "en") -> str:
    """Generate sentences of pseudo-words, deterministically for the given arguments."""
    rng = random.Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def generate_junk_text(seed: int) -> str:
    """Generate low-quality text: all caps, a pipe-separated menu or repeated words."""
    words = generate_prose(-seed - 1, 60).split()
    variants = (
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:4] * 15)),
    )
    return variants[seed % len(variants)]


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    column_names = [field.split()[0] for field in schema.split(", ")]
    return create_small_dataframe(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's own, plus some generally error-prone names."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*names, "row", "id", "a.b"))
    )


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()
