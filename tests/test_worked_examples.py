"""Tests for the built-in queries on a small synthetic dataset with hand-computed expected values.

sms_id  class  tokens           standard  strict  flat
1       ham    ok x 136         -69       0       0
2       spam   free x 136       135       272     0
3       ham    free free ok     0.5       4       0
4       spam   free             0         2       0
5       spam   (null)           -1        0       0
6       ham    free free ok     0.5       4       0
7       spam   (empty string)   -1        0       0

msg_id  sender  received           tokens                   standard  active model
1       a       03-01 23:59:59.9.  free free                1         none
2       a       03-02 00:00        win prize cash free free 4         standard
3       a       03-02 12:00        (null)                   -1        standard
4       A       03-08 00:00        free                     0         strict
5       (null)  03-08 01:00        win win unsure ok        0.5       strict
6       b       03-07 00:00        (null)                   -1        standard
"""

import json
from datetime import date, datetime
from math import exp, log

import pytest

from hamsift.plans import collections, evaluation, features, streams, text, traffic
from hamsift.runtime import create_local_df
from hamsift.sources.tables import SCHEMAS, table_path
from tests.helpers import assert_same_rows


def march_datetime(day, *time):
    return datetime(2025, 3, day, *time)


def make_dump_line(object_id, **fields):
    return json.dumps({"_id": {"$oid": object_id}, **fields})


TABLES = {
    "labeled_sms": [
        (1, "x", "ham", "ok " * 136),
        (2, "x", "spam", "free " * 136),
        (3, "x", "ham", "Free free! ok"),
        (4, None, "Ham", "FREE!"),
        (5, None, None, None),
        (6, "X", "ham", "Free free! ok"),
        (7, "x", "spam", "..."),
    ],
    "supplied_models": [
        ("standard", -1.0, march_datetime(2), [1.0, None]),
        ("strict", 0.0, march_datetime(8), [2.0]),
        ("flat", 0.0, march_datetime(8), None),
    ],
    "model_weights": [
        *(("standard", word, 1.0) for word in ("free", "win", "prize", "cash")),
        ("standard", "ok", -0.5),
        ("standard", "unsure", None),
        ("strict", "free", 2.0),
    ],
    "rewrite_rules": [
        ("swap", r"(F)(r|re)", "$2$1"),
        ("dots", r"\.\.", "..."),
        ("never", "z", ""),
    ],
    "incoming_sms": [
        (1, "a", None, march_datetime(1, 23, 59, 59, 999_999), "free free"),
        *[(2, "a", None, march_datetime(2), "win prize cash free FREE")] * 3,
        (3, "a", None, march_datetime(2, 12), None),
        (4, "A", None, march_datetime(8), "free"),
        (5, None, None, march_datetime(8, 1), "win win unsure ok"),
        (6, "b", None, march_datetime(7), None),
    ],
    "label_reports": [
        (1, 1, march_datetime(3), "spam"),
        (2, 2, march_datetime(20), "spam"),
        *[(3, 2, march_datetime(20), "ham")] * 2,
        (4, 2, march_datetime(21), None),
        (5, 3, march_datetime(1), "unsure"),
        (6, 4, march_datetime(9), "spam"),
        (7, None, march_datetime(9), "spam"),
    ],
    "stored_docs": [
        ("a", "ham", "t", None, "1.0, 5.0"),
        ("b", "ham", "t", "", "1.0E0"),
        ("c", None, None, None, None),
        ("d", None, None, None, "1.0,5.0"),
    ],
    "collection_dump": list(
        enumerate(
            [
                *[
                    make_dump_line(
                        "a", label="ham", original_text="t", tf_vector="1.0, 5.0"
                    )
                ]
                * 2,
                make_dump_line(
                    "b",
                    label="ham",
                    original_text="t",
                    cleaned_text="",
                    tf_vector="1.0",
                ),
                make_dump_line("b", label="Ham", original_text="t", tf_vector="1.0E0"),
                make_dump_line("c", label=None),
                make_dump_line("d")[:-1],
                make_dump_line("A"),
            ]
        )
    ),
    "doc_writes": [
        (1, march_datetime(5), "a", "newest", None, None, None),
        (3, march_datetime(1), "b", "greater id", None, None, None),
        (2, march_datetime(1), "b", "same time", None, None, None),
        (4, march_datetime(1), "A", None, "inserted", None, None),
        (5, march_datetime(4), "a", "late and older", None, None, None),
        (2, march_datetime(1), "b", "same time", None, None, None),
    ],
}


def sigmoid(margin):
    return 1 / (1 + exp(-margin))


EXPECTED = {
    text.normalize_pattern: [
        ("swap", 3, 1, "rFee free! ok"),
        ("swap", 6, 1, "rFee free! ok"),
        ("dots", 7, 1, "...."),
    ],
    collections.reconcile_collections: [
        ("a", 2, "same", None),
        ("b", 2, "changed", "label,cleaned_text,tf_vector"),
        ("c", 1, "same", None),
        ("d", 0, "missing", None),
        ("A", 1, "extra", None),
    ],
    collections.score_stored_vectors: [
        ("a", "standard", "scored", 0.0, 0),
        ("a", "strict", "wrong_length", None, None),
        ("b", "standard", "wrong_length", None, None),
        ("b", "strict", "scored", 2.0, 1),
        *(
            (key, name, "bad_vector", None, None)
            for key in "cd"
            for name in ("standard", "strict")
        ),
    ],
    streams.stream_sync_collection: [
        ("a", "newest", None, None, None, 1),
        ("b", "greater id", None, None, None, 3),
        ("c", None, None, None, None, None),
        ("d", None, None, None, "1.0,5.0", None),
        ("A", None, "inserted", None, None, 4),
    ],
    features.word_class_association: [
        ("free", 2, 2, log(2.5 * 1.5 / (2.5 * 2.5)), 7 * 4 / (12 * 4 * 3)),
        ("ok", 3, 0, log(0.5 * 0.5 / (3.5 * 4.5)), 7.0),
    ],
    features.raw_vs_cleaned_counts: [("free", 141, 138, 3), ("ok", 138, 138, 0)],
    features.vocabulary_threshold_sweep: [
        (1, 3, 1.0, 8, 1),
        *((min_count, 2, 279 / 280, 7, 2) for min_count in (2, 17, 68, 136)),
        *((min_count, 0, 0.0, 0, 7) for min_count in (544, 2176, 17408, 139264)),
    ],
    evaluation.error_rates: [
        ("standard", "x", 2, 2, 0.5, 0.5, 0.5),
        ("standard", "X", 1, 0, None, 0.0, 0.0),
        ("standard", "(none)", 0, 2, 1.0, None, 0.0),
        ("standard", "(all)", 3, 4, 0.75, 1 / 3, 2 / 7),
        ("strict", "x", 2, 2, 0.5, 0.5, 0.5),
        ("strict", "X", 1, 0, None, 0.0, 0.0),
        ("strict", "(none)", 0, 2, 0.5, None, 0.5),
        ("strict", "(all)", 3, 4, 0.5, 1 / 3, 3 / 7),
        ("flat", "x", 2, 2, 1.0, 1.0, 0.5),
        ("flat", "X", 1, 0, None, 1.0, 1.0),
        ("flat", "(none)", 0, 2, 1.0, None, 0.0),
        ("flat", "(all)", 3, 4, 1.0, 1.0, 3 / 7),
    ],
    evaluation.compare_model_pairs: [
        ("flat", "standard", 1, 2, 1, 3, 1 / 3),
        ("flat", "strict", 1, 2, 2, 2, 0.0),
        ("standard", "strict", 2, 0, 1, 4, 1.0),
    ],
    evaluation.roc_curve: [
        (-69 * 64, -69.0, 1, 0, 1 / 3, 0.0),
        (-64, -1.0, 1, 2, 1 / 3, 0.5),
        (0, 0.0, 1, 3, 1 / 3, 0.75),
        (32, 0.5, 3, 3, 1.0, 0.75),
        (135 * 64, 135.0, 3, 4, 1.0, 1.0),
    ],
    evaluation.calibration_table: [
        ("standard", 0, 1, 0, 0.0, sigmoid(-69)),
        ("standard", 2, 2, 2, 1.0, sigmoid(-1)),
        ("standard", 5, 1, 1, 1.0, 0.5),
        ("standard", 6, 2, 0, 0.0, sigmoid(0.5)),
        ("standard", 9, 1, 1, 1.0, 1.0),
        ("strict", 5, 3, 2, 2 / 3, 0.5),
        ("strict", 8, 1, 1, 1.0, sigmoid(2)),
        ("strict", 9, 3, 1, 1 / 3, (2 * sigmoid(4) + 1) / 3),
        ("flat", 5, 7, 4, 4 / 7, 0.5),
    ],
    evaluation.worst_errors: [
        (0, 1, 3, 0.5, "Free free! ok"),
        (0, 2, 6, 0.5, "Free free! ok"),
        (1, 1, 5, -1.0, None),
        (1, 2, 7, -1.0, "..."),
        (1, 3, 4, 0.0, "FREE!"),
    ],
    traffic.explain_spam_verdicts: [
        (1, 1, "free", 2, 2.0, 1.0),
        (2, 1, "free", 2, 2.0, 4.0),
        (2, 2, "cash", 1, 1.0, 4.0),
        (2, 3, "prize", 1, 1.0, 4.0),
        (5, 1, "win", 2, 2.0, 0.5),
    ],
    traffic.sender_spam_rates: [
        ("a", 3, 2, 2 / 3, 2, march_datetime(2)),
        ("A", 1, 0, 0.0, 0, None),
        ("b", 1, 0, 0.0, 0, None),
    ],
    traffic.daily_error_rates: [
        (date(2025, 3, 2), "standard", 2, 0, 1, 1, 0, 1.0, 0.0),
        (date(2025, 3, 7), "standard", 1, 0, 0, 0, 0, None, None),
        (date(2025, 3, 8), "strict", 2, 0, 0, 0, 1, 0.0, None),
    ],
    traffic.daily_vocabulary_coverage: [
        (date(2025, 3, 1), 1, 0, 1.0, 138 / 279),
        (date(2025, 3, 2), 2, 1, 0.4, 138 / 279),
        (date(2025, 3, 7), 1, 1, None, None),
        (date(2025, 3, 8), 2, 0, 0.4, 141 / 279 - 0.5),
    ],
    traffic.emerging_words: [
        ("win", 1, 3, 0, 4.0, True),
        ("cash", 2, 1, 0, 2.0, True),
        ("ok", 3, 1, 0, 2.0, True),
        ("prize", 4, 1, 0, 2.0, True),
        ("unsure", 5, 1, 0, 2.0, False),
        ("free", 6, 3, 2, 4 / 3, True),
    ],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("worked"))
    for name, rows in TABLES.items():
        create_local_df(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
            table_path(tables_dir, name)
        )
    return tables_dir


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, tables, query):
    assert_same_rows(query(spark, tables), EXPECTED[query])
