from pathlib import Path

import pytest

from hamsift.cli import main
from hamsift.jobs.daily_filter import read_classified_messages
from tests.helpers import assert_same_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> str:
        main(command.split())
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def corpus(folder):
    lines = [f"ham\tsee you at {n}\nspam\twin {n} free\n" for n in range(20)]
    Path(folder, "corpus.tsv").write_text("".join(lines))
    return f"{folder}/corpus.tsv"


def test_train_then_classify_and_predict(spark, run, corpus, folder, awkward_tables):
    model_path = f"{folder}/model"
    assert "trained" in run(
        f"train --input {corpus} --output {model_path} --min-count 5 --ridge 0.1"
    )
    report = run(
        f"classify --input {corpus} --models {model_path} --model-name trained --min-count 5"
    )
    assert "|true_positive_rate |1.0    |1.0     |" in report

    input_path = f"{awkward_tables}/labeled_sms.parquet"
    run(f"predict --input {input_path} --models {model_path} --output {folder}/scored")
    assert (
        spark.read.parquet(f"{folder}/scored")
        .filter("sms_text = 'win'")
        .first()
        .prediction
        == 1
    )


def test_word_list_then_matrix(spark, run, corpus, folder):
    assert (
        run(f"word-list --input {corpus} --output {folder}/words --min-count 40")
        == "1 words\n"
    )
    run(f"matrix --input {corpus} --word-list {folder}/words --output {folder}/out")
    assert_same_rows(
        spark.read.text(f"{folder}/out"), [('"0"\t"1.0"',), ('"1"\t"1.0"',)] * 20
    )


def test_upsert_then_refresh(spark, run, corpus, folder, awkward_tables):
    target = f"--target path={folder}/documents"
    run(f"word-list --input {corpus} --output {folder}/words --min-count 40")
    run(f"export --input {corpus} {target} --min-count 5")
    run(f"upsert --input {awkward_tables}/doc_writes.parquet {target} --compact")
    assert spark.read.json(f"{folder}/documents").count() == 40 + 6

    run(f"refresh --word-list {folder}/words {target}")
    documents = spark.read.json(f"{folder}/documents")
    assert documents.filter("original_text = 'win 7 free'").first().tf_vector == "1.0"


def test_bucket_preserves_exported_documents(spark, run, corpus, folder):
    run(f"export --input {corpus} --target path={folder}/documents --min-count 5")
    exported = spark.read.text(f"{folder}/documents").collect()

    run(f"bucket --target path={folder}/documents")

    assert_same_rows(
        spark.read.text(f"{folder}/documents", pathGlobFilter="part-key*"), exported
    )


def test_audit_splits_corpus_into_valid_and_quarantined_rows(
    spark, run, folder, tiny_tables
):
    input_path = f"{tiny_tables}/labeled_sms.parquet"
    assert "true" in run(
        f"audit --input {input_path} --output {folder}/a --quarantine {folder}/b"
    )
    valid, quarantined = (spark.read.parquet(f"{folder}/{name}") for name in "ab")
    assert_same_rows(
        valid.union(quarantined.drop("margin")), spark.read.parquet(input_path)
    )


def test_filter_respects_date_range(spark, run, folder, awkward_tables):
    run(
        f"filter --input {awkward_tables}/incoming_sms.parquet --models {awkward_tables} "
        f"--output {folder} --first-day 2025-03-10 --last-day 2025-03-12"
    )
    days = {
        str(row.received_day)
        for row in read_classified_messages(spark, folder).collect()
    }
    assert days == {"2025-03-11", "2025-03-12"}


def test_runs_predefined_query_and_rejects_unknown_name(run, awkward_tables):
    assert "encoded_label" in run(
        f"query features.encode_label --tables {awkward_tables}"
    )
    with pytest.raises(SystemExit):
        run(f"query features.missing --tables {awkward_tables}")
