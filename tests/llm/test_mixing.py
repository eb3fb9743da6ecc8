import random
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from hamsift.llm.mixing import mix_sources, weights_by_source, round_robin_weights
from hamsift.runtime import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import with_clashing_columns

SCHEMA = "doc_id long, source string, text string"


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 100, "é": 400, None: 490}
    rows = [
        (source, "w " * 10) for source, size in sizes.items() for _ in range(size // 10)
    ]
    docs = create_local_df(spark, [(i, *row) for i, row in enumerate(rows)], SCHEMA)

    usage = mix_sources(docs, round_robin_weights(5, 4, 1)).usage()

    # The weights are 5, 4, 1, 5. Source "B" is capped at 30, and its excess pushes "a" above its
    # cap of 300. The other two sources share the remaining 670.
    totals = usage.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    expected = [("B", 10, 30.0, 30), ("a", 100, 300.0, 300), ("é", 400, 670 / 6, 110)]
    assert_same_rows(totals, [*expected, (None, 490, 670 * 5 / 6, 560)])


def test_schedule_matches_reference_fair_queue(spark, many_tasks):
    rng = random.Random(3)
    sources = rng.choices(["hot", "b", "c"], [6, 3, 1], k=150)
    rows = [(i, source, "w " * rng.randint(1, 30)) for i, source in enumerate(sources)]
    mix = mix_sources(
        create_local_df(spark, rows, SCHEMA), round_robin_weights(1), 0.9, seed=4
    )
    docs = mix.sizes.orderBy(F.xxhash64("doc_id", F.lit(4))).collect()

    source_totals, queue = Counter(), []
    for repeat in range(3):
        for doc in docs:
            source_totals[doc.source] += doc.size
            queue.append(
                (source_totals[doc.source] / doc.target, doc.doc_id, repeat, doc.size)
            )
    queue.sort()
    budget = 0.9 * sum(doc.size for doc in docs)
    n_scheduled = sum(
        total <= budget for total in accumulate(entry[3] for entry in queue)
    )
    expected = [
        (position, *entry[1:3]) for position, entry in enumerate(queue[:n_scheduled])
    ]
    assert_same_rows(mix.schedule, expected)
    assert any(repeat for _, _, repeat, _ in queue[:n_scheduled])


def test_handles_edge_case_rows_and_arranges_documents_in_schedule_order(spark):
    long_text = "w\t" * 50_000
    rows = [
        (1, "a", "x\vy"),
        (1, "a", "x\vy"),
        (2, "a", None),
        (3, "blank", " "),
        (None, "a", "z"),
    ]
    rows += [(4, "b", "x y z"), (5, "unwanted", long_text)]
    docs = with_clashing_columns(create_local_df(spark, rows, SCHEMA))

    mix = mix_sources(
        docs, weights_by_source({"a": 1, "b": 1, "blank": 9}), max_repeats=2
    )

    assert_same_rows(
        mix.usage().select("doc_id", "size", "target", "taken"),
        [
            (1, 2, 4.0, 4),
            (2, 0, 4.0, 0),
            (3, 0, 0.0, 0),
            (4, 3, 6.0, 6),
            (5, 50_000, 0.0, 0),
        ],
    )
    arranged = mix.arrange(docs)
    assert arranged.columns == docs.columns
    assert [row.doc_id for row in arranged.collect()] == [1, 4, 1, 4]


def test_usage_and_arrange_select_same_row_for_duplicate_id(spark):
    rows = [(1, source, "w " * size) for source in "abc" for size in range(1, 5)]
    docs = create_local_df(spark, rows, SCHEMA)

    mix = mix_sources(docs, round_robin_weights(1), budget_share=3)

    (usage,) = mix.usage().collect()
    assert usage.taken == 3 * usage.size
    assert_same_rows(
        mix.arrange(docs.repartition(5)), [(1, usage.source, "w " * usage.size)] * 3
    )


def test_handles_empty_input(spark):
    assert (
        mix_sources(create_local_df(spark, [], SCHEMA), round_robin_weights(1))
        .usage()
        .collect()
        == []
    )
