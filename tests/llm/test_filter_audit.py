import random
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations
from math import factorial

import pytest
from pyspark.sql import functions as F

from hamsift.errors import InputError
from hamsift.llm import queries
from hamsift.llm.filter_audit import audit_filters, compute_document_metrics
from hamsift.llm.shapley import shapley_coefficients
from hamsift.llm.tables import SCHEMAS
from hamsift.runtime import create_local_df
from hamsift.sources.tables import table_path
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    ODD_TEXTS,
    documents,
    run_duckdb_query,
    with_clashing_columns,
)


@pytest.mark.parametrize("n_players", range(1, 7))
def test_least_squares_shapley_values_match_mean_marginal_contributions(n_players):
    payoffs = [
        0,
        *random.Random(n_players).choices(range(-50, 1000), k=2**n_players - 1),
    ]
    contributions = Counter()
    for order in permutations(range(n_players)):
        for step, player in enumerate(order):
            coalition_mask = sum(2**member for member in order[:step])
            contributions[player] += (
                payoffs[coalition_mask + 2**player] - payoffs[coalition_mask]
            )

    coefficients = shapley_coefficients(n_players)

    shapley_values = [
        sum(c * payoff for c, payoff in zip(row, payoffs, strict=True))
        for row in coefficients
    ]
    assert shapley_values == [
        Fraction(contributions[p], factorial(n_players)) for p in range(n_players)
    ]
    assert all(
        (c * factorial(n_players)).denominator == 1 for row in coefficients for c in row
    )


def test_steps_match_brute_force_over_all_filter_orders(spark, many_tasks):
    rng = random.Random(1)
    names = ["short", "loud", "spam", "copy"]
    rows = [
        (
            rng.choice(["hot"] * 5 + ["", None]),
            *rng.choices([True, False, False, None], k=5),
        )
        for _ in range(300)
    ]
    schema = ", ".join(
        ["source string", *(f"{name} boolean" for name in [*names, "good"])]
    )
    df = with_clashing_columns(create_local_df(spark, rows, schema))

    filters = {name: F.col(name) for name in names}
    audit = audit_filters(df, filters, F.col("source"), {"good": F.col("good")})

    steps, shapley = [], Counter()
    for source, order in (
        (s, o) for s in ("hot", "", None) for o in permutations(range(1, 5))
    ):
        remaining = source_rows = [row for row in rows if row[0] == source]
        for step, col_index in enumerate(order, start=1):
            removed, remaining = [r for r in remaining if r[col_index]], [
                r for r in remaining if not r[col_index]
            ]
            failing = [row for row in source_rows if row[col_index]]
            shapley[source, names[col_index - 1]] += len(removed)
            steps.append(
                (
                    source,
                    [names[i - 1] for i in order],
                    step,
                    len(remaining),
                    len(removed),
                )
                + (len(failing) - len(removed), sum(row[5] is True for row in removed))
                + (
                    names[col_index - 1],
                    len(failing),
                    sum(row[1:5].count(True) == 1 for row in failing),
                )
            )
    assert_same_rows(
        audit.steps(), [(*step, shapley[step[0], step[7]]) for step in steps]
    )


def test_identical_filters_have_equal_shapley_values_and_many_filters_require_explicit_orders(
    spark,
):
    filters = {f"twin{i}": F.col("id") < 9 for i in range(9)} | {"idle": F.lit(False)}
    audit = audit_filters(spark.range(20), filters, F.lit("all"))

    identical_filter_shares = [
        ("all", f"twin{i}", 9, 0, factorial(10)) for i in range(9)
    ]
    assert_same_rows(
        audit.shares(), [*identical_filter_shares, ("all", "idle", 0, 0, 0)]
    )
    steps_df = audit.steps([["idle", "twin3", "twin0"]]).select(
        "step", "kept", "removed", "redundant"
    )
    assert_same_rows(steps_df, [(1, 20, 0, 0), (2, 11, 9, 0), (3, 11, 0, 9)])
    for orders in (None, [["idle", "idle"]], [["unknown"]]):
        with pytest.raises(InputError):
            audit.steps(orders)


def test_document_metrics_match_python_reference(spark, many_tasks):
    texts = [*ODD_TEXTS, "A a A #$%&*|<> É", *ODD_TEXTS[:6], *["hot copy"] * 40]
    rows = [*enumerate(texts), (4, texts[4]), (None, "hot copy")]
    docs_df = create_local_df(spark, rows, "doc_id long, text string").withColumn(
        "source", F.lit("web")
    )

    expected = []
    for doc_id, text in ((doc_id, text or "") for doc_id, text in rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        char_counts = (
            len(re.findall(pattern, text)) for pattern in ("[A-Z]", "[#$%&*|]")
        )
        is_duplicate = text in [
            previous_text or "" for previous_text in texts[: doc_id or 0]
        ]
        expected.append(
            (
                doc_id,
                "web",
                len(words),
                len(set(words)),
                len(text),
                *char_counts,
                is_duplicate,
            )
        )
    assert_same_rows(compute_document_metrics(with_clashing_columns(docs_df)), expected)


def test_empty_input_produces_no_audit_steps(spark):
    metrics_df = compute_document_metrics(
        documents(spark, []).withColumn("source", F.lit("web"))
    )
    assert (
        audit_filters(metrics_df, {"copy": F.col("is_copy")}, F.col("source"))
        .steps()
        .isEmpty()
    )


def test_filter_interactions_match_reference_sql(spark, small_tables):
    expected = run_duckdb_query(small_tables, queries.FILTER_INTERACTIONS_SQL)
    assert_same_rows(queries.filter_interactions(spark, small_tables), expected)


def test_filter_interactions_match_reference_sql_on_edge_cases_and_thresholds(
    spark, folder
):
    words = [f"w{i:02}" for i in range(100)]
    word_lists = (
        words[:49],
        words[:50],
        words[:65] + words[:35],
        words[:64] + words[:36],
    )
    uppercase_texts = [
        " ".join(words[:50]).replace("w", "W", n) + " " for n in (10, 11)
    ]
    texts = [*ODD_TEXTS, *map(" ".join, word_lists), *uppercase_texts] * 2
    rows = [
        (i, text, None, [None, "", "web"][i % 3], None) for i, text in enumerate(texts)
    ]
    labels = [(i, [1, 0, None][i % 3], i % 2) for i in range(1, 60)]
    for name, table_rows in ("documents", rows), ("labels", labels + labels[:5]):
        create_local_df(spark, table_rows, SCHEMAS[name]).write.parquet(
            table_path(folder, name)
        )

    expected = run_duckdb_query(folder, queries.FILTER_INTERACTIONS_SQL)

    assert len(expected) == 2 * 120 * 5
    assert_same_rows(queries.filter_interactions(spark, folder), expected)
