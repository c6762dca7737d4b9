"""Synthetic test documents and simple reference helpers for computing expected results."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newsgauge.operators.sizing import create_small_frame

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "row",
    "score",
    "trusted",
    "toxic",
    "hash",
    "chunk",
    "place",
    "recipe",
    "kept",
    "fingerprint",
    "root",
    "length",
    "start",
    "ids",
    "offset",
    "key",
    "blob",
    "spans",
    "stretches",
    "item_id",
    "part",
    "position",
    "a.b c",
    "back`tick",
)
_COMMON_WORDS = ("the", "of", "and", "in", "to", "a")
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate synthetic words, about a quarter of which are common English words."""
    rng = random.Random(str(seed))
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int) -> str:
    """Generate a text of ``num_words`` synthetic words, in ten-word sentences."""
    words = generate_words(seed, num_words)
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls, empty and very long texts, ties, duplicates, extreme ids and unusual characters."""
    shared_text = generate_text("common", 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (None, generate_text("no id", 30)),
        (None, None),
        (9004, generate_text("long", 40_000)),
        (9005, "x" * 30_000),
        (9006, shared_text),
        (9007, shared_text),
        (9008, shared_text.replace(" ", " \n\t")),
        (9009, f" {shared_text}"),
        *[(9010, generate_text("repeated", 45))] * 2,
        (9011, "A lesser text."),
        (9011, "Zeal makes this the greater text."),
        (9011, None),
        (-(1 << 63), "Één İ ß ǅ 😀 漢字。  x\x00y é \x1c   end"),
        ((1 << 63) - 1, "la " * 100),
        (9012, "word"),
    ]


def get_texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each document id to its text, in ascending id order."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (id, text) rows, with extra columns to test for name collisions."""
    return with_conflicting_columns(
        create_small_frame(spark, list(rows), "doc_id bigint, text string")
    )


def load_document_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return get_texts_by_id(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_document_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(statement))


def index_by_doc_id(result: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = result.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}
