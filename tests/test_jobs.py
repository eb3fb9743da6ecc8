"""Tests for batch job output, input validation and reruns. The malformed lines are synthetic."""

from datetime import date, datetime
from pathlib import Path
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F
from hamsift.jobs import intake
from hamsift.jobs.daily_filter import (
    compute_daily_verdicts,
    write_daily_partitions,
    read_classified_messages,
)
from hamsift.operators.scoring import Scorer
from hamsift.operators.vocabulary import Vocabulary
from hamsift.plans.labeled_files import MERGE_WORD_COUNTS_SQL
from hamsift.plans.traffic import RESOLVE_REPORTED_LABELS_SQL
from hamsift.runtime import create_local_df
from hamsift.sources.labeled_text import read_labeled_tsv, read_lines
from hamsift.sources.message_index import MessageIndex
from hamsift.sources.models import LinearModels
from hamsift.sources.tables import SCHEMAS, read_table
from tests.awkward_tables import MALFORMED_DUMP_LINES
from tests.helpers import (
    assert_same_rows,
    make_linear_model,
    get_physical_plan,
    run_sql,
    corrupt_files,
    interrupt_job,
    write_text_file,
)


@pytest.fixture
def documents(spark, awkward_tables):
    return read_table(spark, awkward_tables, "stored_docs")


@pytest.fixture
def vocabulary(spark):
    return Vocabulary.from_words(
        create_local_df(spark, zip(["free", "ok"]), "word string")
    )


def test_unclosed_quote_does_not_consume_next_line(spark, folder):
    many_quotes = 'a"b"' * 50_000
    path = write_text_file(folder, 'ham\t"open', 'spam\t"a\tb"', f"ham\t{many_quotes}")
    messages = read_labeled_tsv(spark, path).select("label", "sms_text")
    assert_same_rows(messages, [("spam", "a\tb"), ("ham", many_quotes)])


def test_validation_keeps_or_quarantines_every_line(spark, awkward_tables, folder):
    lines = read_table(spark, awkward_tables, "corpus_lines")
    intake.validate_delivery(lines, f"{folder}/kept", f"{folder}/bad")
    valid = spark.read.parquet(f"{folder}/kept")
    quarantined = spark.read.parquet(f"{folder}/bad")

    assert valid.columns == ["label", "sms_text"]
    assert valid.count() + quarantined.count() == lines.count()
    assert quarantined.drop("verdict").exceptAll(lines).isEmpty()
    verdicts = {row.verdict for row in quarantined.collect()}
    assert verdicts == {"blank", "unclosed_quote", "one_field", "extra_fields"}


def test_malformed_dump_lines_are_quarantined_unchanged(spark, folder):
    path = write_text_file(
        folder, *MALFORMED_DUMP_LINES, '{"label":"\\u00e9","_id":{"$oid":"a"}}'
    )
    loaded = intake.load_dump(spark, path, f"{folder}/bad")

    assert_same_rows(loaded, [("a", "é", None, None, None)])
    assert_same_rows(read_lines(spark, f"{folder}/bad"), zip(MALFORMED_DUMP_LINES))


def test_word_count_merge_handles_interruptions_and_overlaps(
    spark, awkward_tables, folder, monkeypatch
):
    lines = read_table(spark, awkward_tables, "corpus_lines")
    intake.WordCountTable(spark, folder).merge(lines.filter("file_name = 'a.tsv'"))
    interrupt_job(
        monkeypatch, lambda: intake.WordCountTable(spark, folder).merge(lines)
    )
    intake.WordCountTable(spark, folder).merge(lines)

    _, expected = run_sql(awkward_tables, MERGE_WORD_COUNTS_SQL)
    assert_same_rows(intake.WordCountTable(spark, folder).read(), expected)


def test_report_merge_is_idempotent_and_can_reprocess_quarantined_reports(
    spark, awkward_tables, folder
):
    reports = read_table(spark, awkward_tables, "label_reports")
    messages = read_table(spark, awkward_tables, "incoming_sms")
    labels = intake.LabelTable(spark, folder)
    partial_index = MessageIndex.build(
        messages.filter("sender = 'bulk'"), f"{folder}/some"
    )
    full_index = MessageIndex.build(messages, f"{folder}/every", messages_per_range=50)

    labels.merge(reports.filter("report_id > 100"), partial_index)
    labels.merge(reports, full_index)
    labels.merge(reports, full_index)

    assert_same_rows(
        labels.read(), run_sql(awkward_tables, RESOLVE_REPORTED_LABELS_SQL)[1]
    )
    unlabeled = reports.filter(F.col("label").isNull()).distinct().collect()
    assert_same_rows(
        labels.read_quarantine().select("report_id", "reason"),
        [(-1, "unknown_message"), (-2, "unknown_message")]
        + [(report.report_id, "no_label") for report in unlabeled],
    )


def test_report_merge_prunes_id_range_and_day_partitions(spark, folder):
    ids = [-(2**63), 5, 2**40, 2**63 - 1]
    times = [datetime(year, 1, 1) for year in (2001, 2010, 2020, 2025)]
    rows = [(msg_id, None, None, times[0], str(msg_id)) for msg_id in ids]
    messages = create_local_df(spark, rows, SCHEMAS["incoming_sms"])
    index = MessageIndex.build(messages, f"{folder}/m", messages_per_range=1)
    labels = intake.LabelTable(spark, f"{folder}/labels")
    reports = list(zip(range(4), ids, times, ["ham"] * 4, strict=True))
    labels.merge(create_local_df(spark, reports, SCHEMAS["label_reports"]), index)

    corrupt_files(Path(folder).glob("m/deliveries/id_range=[23]/part-*"))
    corrupt_files(Path(folder).glob("labels/counted_reports/*/day=20[12]0-*/part-*"))
    next_batch = [
        reports[0],
        (4, ids[0], times[0], "spam"),
        (5, ids[3], times[3], "spam"),
    ]
    labels.merge(create_local_df(spark, next_batch, SCHEMAS["label_reports"]), index)

    expected = zip(map(str, ids), [1, 0, 0, 1], [2, 1, 1, 2], strict=True)
    assert_same_rows(labels.read().select("sms_text", "target", "n_reports"), expected)


def test_message_index_ranges_are_balanced_with_skewed_ids(spark, folder):
    messages = spark.range(20_000).selectExpr(
        "id * id * id AS msg_id", "'text' AS sms_text"
    )

    MessageIndex.build(messages, folder, messages_per_range=2_000)

    ranges = spark.read.parquet(f"{folder}/deliveries").groupBy("id_range").count()
    sizes = [n_messages for _, n_messages in ranges.collect()]
    assert sum(sizes) == 20_000
    assert len(sizes) <= 12
    assert max(sizes) < 2_600


def test_rerun_fully_overwrites_only_requested_day_partitions(spark, folder):
    times = [
        datetime(2025, 3, 1, 23, 59, 59, 999_999),
        datetime(2025, 3, 2),
        datetime(2025, 3, 3),
    ]
    rows = [(msg_id, "sender", None, time, "free") for msg_id, time in enumerate(times)]
    messages = create_local_df(spark, rows * 2, SCHEMAS["incoming_sms"])
    inactive = make_linear_model(spark, 0.0, free=1.0)
    active_from = F.lit("2025-01-01").cast("timestamp_ntz")
    active = LinearModels(
        inactive.models.withColumn("active_from", active_from), inactive.weights
    )
    output = f"{folder}/filed"

    def read_verdicts():
        return spark.read.parquet(output).select("msg_id", "verdict")

    write_daily_partitions(messages, inactive, output)
    other_day_files = set(Path(output).glob("received_day=2025-03-0[13]/*/*"))
    write_daily_partitions(messages, active, output, date(2025, 3, 2), date(2025, 3, 2))

    assert_same_rows(read_verdicts(), [(0, "unscored"), (1, "spam"), (2, "unscored")])
    assert [path.name for path in Path(output).glob("*03-02/*")] == ["verdict=spam"]
    assert other_day_files < set(Path(output).glob("*/*/*"))
    assert read_classified_messages(spark, output).first().sms_text == "free"

    write_daily_partitions(
        messages.filter("msg_id < 2"), inactive, output, first_day=date(2025, 3, 2)
    )
    assert_same_rows(read_verdicts(), [(0, "unscored"), (1, "unscored")])


@pytest.mark.parametrize(
    "days", ["true", "received_at::date = '2025-03-11'"], ids=["all", "one"]
)
def test_daily_verdicts_use_a_single_shuffle(spark, awkward_tables, days):
    messages = read_table(spark, awkward_tables, "incoming_sms").filter(days)
    verdicts = compute_daily_verdicts(
        messages, Scorer(LinearModels.from_tables(spark, awkward_tables))
    )
    assert get_physical_plan(verdicts).count("Exchange") == 1
    assert verdicts.count() == messages.select("msg_id").distinct().count() > 0
