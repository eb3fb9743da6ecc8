"""Small test corpora. All texts, addresses, numbers and keys are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.runtime import create_local_df

ODD_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "one",
    "One",
    "  two  spaces  ",
    "Ünïcödé İ ß 漢字 😀 \U000e0001 \x00 a\N{NO-BREAK SPACE} b \N{EM SPACE}c",
    "▁marked ▁▁ <s> <0x41> <|endoftext|> it's 12345",
    "line\nline\n\nline \r\nline",
    "a" * 3_000,
    " " * 1_001,
    " ".join(f"w{i * i % 1013}" for i in range(20_000)),
]
# Column names that the operators use for outputs and intermediate values.
CLASHING_NAMES = (
    "block",
    "bucket",
    "canonical",
    "class_id",
    "content",
    "host",
    "kept",
    "label",
    "n_words",
    "page",
    "position",
    "queue",
    "row",
    "rows",
    "score",
    "shard",
    "size",
    "verdict",
    "weight",
    "_salt",
    "dotted.name",
    "buckets",
    "counts",
    "digest",
    "failed",
    "is_hit",
    "n",
    "part",
    "rank",
    "scan",
    "variant",
)


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts`` with sequential IDs starting at 0."""
    return create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(F.lit("own").alias(name) for name in CLASHING_NAMES))


def random_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random nonsense words of one to three syllables."""
    syllables = "an be co di el fa gu ho in ka lo mi nu or pe ra si tu".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the Parquet files and directories in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_pattern)).create_view(path.stem)
        return conn.sql(sql).fetchall()
