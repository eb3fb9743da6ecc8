"""Tests for the built-in queries and the corpus pipeline, using the shared test tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from hamsift.llm import queries
from hamsift.llm.frames import stored
from hamsift.llm.tables import SCHEMAS, read_table, get_tokenizer_path
from hamsift.runtime import checkpoint, create_local_df, session_setting
from hamsift.sources.tables import table_path
from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.corpora import ODD_TEXTS, with_clashing_columns
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_pii import REFERENCE_PATTERNS, reference_spans
from tests.llm.test_quality import BASE_COLUMNS, reference_statistics
from tests.llm.test_token_files import reference_token_ids


def read_document_texts(data_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(data_dir, "documents")
        )
    )


def read_labels(data_dir, label_col):
    return {
        row["doc_id"]: row[label_col] for row in read_table_rows(data_dir, "labels")
    }


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_match_reference_sql(spark, small_tables):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(small_tables, "documents")).create_view(
            "documents"
        )
        expected = conn.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert_same_rows(queries.exact_duplicates(spark, small_tables), expected)


def test_near_duplicates_match_brute_force(spark, tiny_tables):
    ids, texts = zip(*read_document_texts(tiny_tables).items(), strict=True)
    expected = zip(
        ids, (ids[label] for label in brute_force_clusters(texts, 0.8)), strict=True
    )
    assert_same_rows(queries.near_duplicates(spark, tiny_tables).drop("kept"), expected)


def test_pii_detection_finds_all_regex_spans_and_ignores_plain_prose(
    spark, small_tables
):
    texts = read_document_texts(small_tables)
    rows = queries.personal_data(spark, small_tables).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        formatted_spans = [
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        ]
        counts = Counter(pii_type for pii_type, _, _ in spans)
        assert row[1:6] == (
            *(counts[pii_type] for pii_type in REFERENCE_PATTERNS),
            sha256(",".join(formatted_spans)),
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert not row.spans or any(map(str.isdigit, texts[row.doc_id]))
        assert "secret" in row.spans or 'token = "' not in texts[row.doc_id]


def test_token_file_checksums_match_reference_tokenizer(spark, tiny_tables):
    texts = read_document_texts(tiny_tables)
    offset = 0
    expected = []
    encoded = reference_token_ids(
        get_tokenizer_path(queries.BYTE_TOKENIZER), texts.values()
    )
    for doc_id, ids in zip(texts, encoded, strict=True):
        expected.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        offset += len(ids) + 1
    assert_same_rows(queries.token_files(spark, tiny_tables), expected)


def test_piece_digests_match_sentencepiece(spark, small_tables):
    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )
    encoded = {
        doc_id: tokenizer.encode(text)
        for doc_id, text in read_document_texts(small_tables).items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_same_rows(queries.piece_round_trips(spark, small_tables), expected)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_tables):
    labels = read_labels(large_tables, "toxic")
    rows = queries.toxicity_scores(spark, large_tables).collect()
    assert all(row[1::2] == (is_held_out(row.doc_id), row.score >= 0.3) for row in rows)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )


def test_quality_statistics_and_held_out_accuracy(spark, small_tables):
    texts = read_document_texts(small_tables)
    labels = read_labels(small_tables, "quality")
    rows = queries.quality_verdicts(spark, small_tables).select(
        "doc_id", *BASE_COLUMNS, "kept"
    )
    rows = rows.collect()

    expected = {doc_id: reference_statistics(text) for doc_id, text in texts.items()}
    assert {row.doc_id: row[1:-1] for row in rows} == expected
    held_out_rows = [
        r
        for r in rows
        if is_held_out(r.doc_id) and r.doc_id in labels and not r.base_failed
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in held_out_rows]) > 0.98
    assert not all(row.kept for row in held_out_rows)


def test_shard_sizes_are_balanced(spark, small_tables):
    texts = read_document_texts(small_tables)
    shard_sizes = Counter()
    for row in queries.balanced_shards(spark, small_tables).collect():
        assert row.text_crc32 == zlib.crc32(texts.pop(row.doc_id).encode())
        shard_sizes[row.shard] += row.size
    assert not texts
    assert sorted(shard_sizes) == list(range(24))
    assert max(shard_sizes.values()) < 1.1 * shard_sizes.total() / 24


def test_each_source_is_within_one_document_of_target_size(spark, small_tables):
    rows = queries.source_mix(spark, small_tables).collect()
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        assert all(row.taken <= 3 * row.size for row in source_rows)
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in rows)


def test_pipeline_applies_every_stage(spark, small_tables, monkeypatch):
    outputs = []
    original_stored = corpus_pipeline.stored

    def stored_spy(df, name):
        outputs.append(original_stored(df, name))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", stored_spy)
    corpus_pipeline.run(spark, small_tables)

    docs_df = read_table(spark, small_tables, "documents")
    assert [df.dtypes for df in outputs[:-1]] == [docs_df.dtypes] * 4
    texts = read_document_texts(small_tables)
    toxicity_labels = read_labels(small_tables, "toxic")
    clean_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = (
        [row.doc_id for row in df.collect()] for df in outputs
    )
    assert (
        set(texts)
        > set(clean_ids)
        > set(exact_dedup_ids)
        > set(near_dedup_ids)
        > set(mixed_ids)
    )
    dropped_by_label = Counter(
        toxicity_labels.get(doc_id) for doc_id in texts.keys() - clean_ids
    )
    assert dropped_by_label[1] > 10 * dropped_by_label[0]
    assert len(exact_dedup_ids) == len(
        {texts[doc_id].encode().lower() for doc_id in clean_ids}
    )
    assert max(Counter(mixed_ids).values()) in (2, 3)
    assert sorted(encoded_ids) == sorted(mixed_ids)
    schedule_df = queries.build_standard_mix(outputs[2]).schedule.select(
        "position", "doc_id"
    )
    assert_same_rows(outputs[-1].select("position", "doc_id"), schedule_df)


def test_mix_schedule_is_preserved_across_multiple_files(
    spark, tiny_tables, many_tasks
):
    docs_df = read_table(spark, tiny_tables, "documents")
    with session_setting(spark, "spark.sql.files.maxRecordsPerFile", "9"):
        mixed_df = stored(
            corpus_pipeline.mix_to_targets(spark, docs_df, tiny_tables), "mixed"
        )

    encoded_df = corpus_pipeline.encode_pieces(spark, mixed_df, tiny_tables)

    schedule_df = queries.build_standard_mix(docs_df).schedule
    assert len(mixed_df.inputFiles()) > 10
    assert not schedule_df.filter("repeat > 0").isEmpty()
    assert_same_rows(
        encoded_df.select("position", "doc_id"), schedule_df.drop("repeat")
    )


@pytest.mark.parametrize("texts", [ODD_TEXTS, []], ids=["odd", "empty"])
def test_stages_handle_edge_case_rows_and_extra_columns(spark, folder, texts):
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)] * 2
    rows += [(None, text, None, None, None) for text in texts[:1]]
    docs_df = with_clashing_columns(create_local_df(spark, rows, SCHEMAS["documents"]))
    labels_df = create_local_df(
        spark, [(0, None, 0), (1, None, None), (None, 1, 1)], SCHEMAS["labels"]
    )
    labels_df.write.parquet(table_path(folder, "labels"))

    columns, row_counts = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = checkpoint(stage(spark, docs_df, folder))
        row_counts.append(docs_df.count())

    # Exact deduplication matches null with empty and "one" with "One". Near-deduplication then
    # collapses four blank texts into one, which mixing drops because it has no words.
    assert row_counts == ([27, 11, 8, 7, 7] if texts else [0] * 5)
