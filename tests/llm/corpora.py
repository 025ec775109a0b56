"""Small test corpora. All words, toxic terms and chat turns in this folder are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = (
    "ba",
    "den",
    "fi",
    "gor",
    "hu",
    "ka",
    "lé",
    "mo",
    "nir",
    "pa",
    "ra",
    "sen",
    "to",
    "vu",
)
TOXIC_WORDS = ("zwixqueep", "yuxzworq", "qwozjick")
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row",
    "document",
    "place",
    "key",
    "size",
    "lot",
    "label",
    "score",
    "text_id",
    "words",
    "a.b `c`",
)
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def insert_toxic_words(
    rng: random.Random, text: str, insults: Sequence[str] = TOXIC_WORDS
) -> str:
    words = text.split()
    for _ in range(2 + len(words) // 40):
        words.insert(rng.randrange(len(words) + 1), rng.choice(insults))
    return " ".join(words)


def apply_word_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWER_CASE))


def make_shingles(words: Sequence[str], width: int) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of (id, text) pairs, plus columns whose names collide with the operators' internal ones."""
    return with_conflicting_columns(table(spark, "doc_id bigint, text string", rows))


def with_conflicting_columns(
    df: DataFrame, names: Sequence[str] = INTERNAL_COLUMN_NAMES
) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in names))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
