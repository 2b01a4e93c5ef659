"""Synthetic test corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta ra ki mo lu na se po".split(),
    "bb": "sch ung ver keit zu ö ach pf".split(),
    "cc": "é eau oi ment que ç aux ill".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row group rank block order count start end size shard slot scan guess score kept doc id check"
    " arc position first weight copies key_hash bloom_word spans n_words"
).split()


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing values with nulls."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def as_multiset(rows: Iterable) -> list[str]:
    """Normalise rows for order-independent comparison."""
    return sorted(map(repr, rows))


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over the corpus tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(expected) and as_multiset(actual.to_pylist()) == as_multiset(
        expected.to_pylist()
    )


def tokenize_words(text: str | None) -> list[str]:
    """Split text into runs of letters, digits and non-ASCII characters, lowercasing only A-Z."""
    normalized_chars = (
        c if not c.isascii() else c.lower() if c.isalnum() else " " for c in text or ""
    )
    return [word for word in "".join(normalized_chars).split(" ") if word]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        name for name in [*CONFLICTING_COLUMNS, "with.dot"] if name not in df.columns
    ]
    return df.select("*", *(lit(f"my {name}").alias(name) for name in names))


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    return [
        (9001, None, "aa", "web"),
        (9002, "", "aa", "web"),
        (9003, " \t\n ", None, None),
        (9004, "1234 ... 56", "bb", ""),
        (9005, generate_text("long", 60_000), "aa", "web"),
        (9006, "Ünï 𝔠ode text\x00with\x1fcontrols", "cc", "wéb"),
        (None, generate_text("no id", 90), "aa", "web"),
        (None, None, None, None),
        (9007, generate_text("twice", 90), "aa", None),
        (9007, generate_text("twice", 90), "aa", None),
        (9008, generate_text("one id", 90), "aa", "books"),
        (9008, generate_text("two texts", 90, "bb"), "bb", "books"),
    ]


def label_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in parent}
