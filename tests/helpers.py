"""Shared assertions and test data builders."""

import importlib
import math
import pkgutil
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift import plans
from hamsift.runtime import create_local_df
from hamsift.sources.files import Files
from hamsift.sources.models import LinearModels
from hamsift.sources.tables import SCHEMAS, table_path


def get_queries_with_sql() -> dict[str, tuple]:
    """Return ``{name: (query, sql)}`` for each built-in query that has an SQL constant."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        members = vars(importlib.import_module(f"{plans.__name__}.{module_info.name}"))
        for constant_name in (name for name in members if name.endswith("_SQL")):
            name = constant_name.removesuffix("_SQL").lower()
            queries[name] = (members[name], members[constant_name])
    return queries


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point rounding."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def evaluate(spark, column_fn, texts: Iterable[str | None]) -> list:
    """Apply a column function to each text and return the results in input order."""
    df = create_local_df(spark, zip(texts), "text string")
    return [value for (value,) in df.select(column_fn(F.col("text"))).collect()]


def make_linear_model(
    spark, intercept: float, name: str = "standard", **weights
) -> LinearModels:
    weights_df = create_local_df(spark, weights.items(), "word string, weight double")
    return LinearModels.from_word_weights(name, intercept, weights_df)


def write_text_file(output_dir, *lines: str, name: str = "input.tsv") -> str:
    path = Path(output_dir, name)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def interrupt_job(
    monkeypatch, job, operation: str = "publish_text", after: int = 0
) -> None:
    """Run ``job``, allow ``after`` calls to a file operation, and interrupt the next call."""
    original_method = getattr(Files, operation)
    allowed_calls = iter(range(after))

    def call_or_interrupt(*args):
        if next(allowed_calls, None) is None:
            raise KeyboardInterrupt
        return original_method(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Files, operation, call_or_interrupt)
        job()


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files with invalid data so that a job fails if it reads them."""
    files = list(files)
    assert files
    for file in files:
        file.write_bytes(b"x" * file.stat().st_size)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_stats(df: DataFrame) -> list[tuple[str, int]]:
    """Return the schema and row count of each shuffle that ran when ``df`` was collected."""
    stats = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        plan = stack.pop()
        node_type = plan.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            n_rows = plan.metrics().apply("shuffleRecordsWritten").value()
            stats.append((plan.schema().catalogString(), n_rows))
        elif node_type == "AdaptiveSparkPlanExec":
            stack.append(plan.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(plan.plan())
        stack += map(plan.children().apply, range(plan.children().size()))
    return stats


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
