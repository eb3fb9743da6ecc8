"""Queries that read, write, convert and validate document collections."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.functions import json_text
from hamsift.jobs import collections
from hamsift.jobs.export import export_documents
from hamsift.jobs.intake import load_dump
from hamsift.operators.documents import build_documents, nonzero_terms, reconcile
from hamsift.operators.evaluation import summarize_models
from hamsift.operators.scoring import (
    Scorer,
    map_weights_to_words,
    score_vectors,
    with_prediction,
)
from hamsift.plans import inputs, labeled_files, sql
from hamsift.runtime import broadcast_if_small, checkpoint, new_work_dir
from hamsift.sources.collection import Collection
from hamsift.sources.dump import (
    to_json_lines,
    explode_json_leaves,
    parse_dump_lines,
    with_members,
)
from hamsift.sources.labeled_text import write_lines
from hamsift.sources.models import LinearModels
from hamsift.sources.store import TableStore
from hamsift.sources.tables import (
    DOCUMENT_FIELDS,
    DOCUMENT_SCHEMA,
    read_table,
    read_texts,
)
from hamsift.streaming.collections import export_messages
from hamsift.streaming.replay import cut_into_loads, replay

# Size of the vocabulary used to build most of the stored vectors.
STORED_VECTOR_LENGTH = 102
# Exported vector strings are nearly all zeros and grow with the vocabulary, so compress them.
# Gzip files are not splittable, so cap the number of records per file.
_COMPRESSED_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "20000"}


def to_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert labelled messages to the four document fields, vectorized over the core word list."""
    vocabulary = inputs.word_list(spark, sf_dir, inputs.CORE_LIST)
    documents = build_documents(read_texts(spark, sf_dir, "labeled_sms"), vocabulary)
    return documents.select("sms_id", *DOCUMENT_FIELDS)


TO_DOCUMENTS_SQL = f"""
SELECT sms_id, label, sms_text AS original_text, {sql.clean("sms_text")} AS cleaned_text,
       array_to_string(counts, ', ') AS tf_vector
FROM {sql.with_counts("labeled_sms", sql.tokens("sms_text"), sql.listed_words("core"))}"""


def from_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpack the stored documents into records and return their non-zero vector entries."""
    work_dir = new_work_dir(spark, "unpack")
    documents = read_texts(spark, sf_dir, "stored_docs")
    records = collections.unpack_documents(
        documents, f"{work_dir}/records", f"{work_dir}/quarantine"
    )
    return nonzero_terms(records)


FROM_DOCUMENTS_SQL = f"""
SELECT * FROM (SELECT _id, (generate_subscripts(numbers, 1) - 1)::INT AS term_index, label,
                      len(numbers)::INT AS n_terms, unnest(numbers) AS tf
               FROM {sql.PARSED_DOCS})
WHERE tf <> 0"""


def read_collection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the dump from JSON Lines files and return the documents that have an ObjectId."""
    work_dir = new_work_dir(spark, "load-dump")
    write_lines(
        read_table(spark, sf_dir, "collection_dump"), "doc_json", f"{work_dir}/dump"
    )
    return load_dump(spark, f"{work_dir}/dump", f"{work_dir}/quarantine")


READ_COLLECTION_SQL = """
SELECT doc->>'/_id/$oid' AS _id, doc->>'label' AS label, doc->>'original_text' AS original_text,
       doc->>'cleaned_text' AS cleaned_text, doc->>'tf_vector' AS tf_vector
FROM (SELECT try_cast(doc_json AS JSON) AS doc FROM collection_dump)
WHERE json_type(doc, '/_id/$oid') = 'VARCHAR'"""


def write_collection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each labelled message as a document keyed by its ID, and read the collection back."""
    key = F.col("sms_id").cast("string").alias("_id")
    collection = Collection.json_lines(new_work_dir(spark, "keyed-export"))
    collection.write(to_documents(spark, sf_dir).select(key, *DOCUMENT_FIELDS))
    return collection.read(spark)


WRITE_COLLECTION_SQL = f"""
SELECT sms_id::VARCHAR AS _id, * EXCLUDE (sms_id) FROM ({TO_DOCUMENTS_SQL})"""


def copy_collection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the stored collection and read the copy back."""
    work_dir = new_work_dir(spark, "copy")
    target = Collection.json_lines(f"{work_dir}/copy")
    collections.copy_collection(
        spark, inputs.stage_collection(spark, sf_dir, work_dir), target
    )
    return target.read(spark)


COPY_COLLECTION_SQL = "SELECT * FROM stored_docs"


def copy_schemaless_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the dump's documents with all fields, and flatten the copy to one row per JSON leaf."""
    work_dir = new_work_dir(spark, "copy-dump")
    write_lines(
        read_table(spark, sf_dir, "collection_dump"), "doc_json", f"{work_dir}/dump"
    )
    source, target = (
        Collection.json_lines(f"{work_dir}/{name}") for name in ("dump", "copy")
    )
    collections.copy_collection(
        spark,
        source,
        target,
        quarantine_path=f"{work_dir}/quarantine",
        object_ids_only=True,
    )
    object_id = F.get_json_object("_id", "$['$oid']")
    return explode_json_leaves(target.read_whole(spark).withColumn("_id", object_id))


COPY_SCHEMALESS_DOCUMENTS_SQL = """
WITH RECURSIVE nodes AS (
    SELECT doc->>'/_id/$oid' AS _id, '' AS member_path, doc AS node
    FROM (SELECT try_cast(doc_json AS JSON) AS doc FROM collection_dump)
    WHERE json_type(doc, '/_id/$oid') = 'VARCHAR'
    UNION ALL
    SELECT _id, member_path || step, json_extract(node, step)
    FROM (SELECT *, '/' || replace(replace(unnest(if(
                     json_type(node) = 'ARRAY', range(json_array_length(node)::INT)::VARCHAR[],
                     json_keys(node))), '~', '~0'), '/', '~1') AS step
          FROM nodes))
SELECT _id, member_path,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
            ELSE 'number' END AS json_type,
       if(kind IN ('VARCHAR', 'BOOLEAN'), node->>'$', NULL) AS text_value,
       if(json_type = 'number', try_cast(node AS DOUBLE), NULL) AS number_value
FROM (SELECT *, coalesce(json_type(node), 'NULL') AS kind FROM nodes)
WHERE kind NOT IN ('ARRAY', 'OBJECT') OR node::VARCHAR IN ('[]', '{}')"""


def append_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the labelled messages to the stored collection with generated keys, and read it back.

    ``old_id`` holds the key of each pre-existing document and is null for appended ones.
    """
    collection = inputs.stage_collection(spark, sf_dir, new_work_dir(spark, "append"))
    collection.append(to_documents(spark, sf_dir).drop("sms_id"))
    existing_keys = read_table(spark, sf_dir, "stored_docs").select(
        "_id", F.col("_id").alias("old_id")
    )
    return (
        collection.read(spark)
        .join(existing_keys, "_id", "left")
        .select("old_id", *DOCUMENT_FIELDS)
    )


APPEND_DOCUMENTS_SQL = f"""
SELECT _id AS old_id, * EXCLUDE (_id) FROM stored_docs
UNION ALL SELECT NULL, * EXCLUDE (sms_id) FROM ({TO_DOCUMENTS_SQL})"""


def upsert_collection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the pending writes into the stored collection and report the outcome for each key."""
    collection = inputs.stage_collection(
        spark, sf_dir, new_work_dir(spark, "upsert"), "parquet"
    )
    existing_keys = collection.read(spark).select(
        "_id", F.lit("replaced").alias("outcome")
    )
    collection.upsert(read_table(spark, sf_dir, "doc_writes"))
    upserted_keys = collection.last_writes(spark).select("_id")
    outcomes = checkpoint(
        upserted_keys.join(existing_keys, "_id", "left").fillna({"outcome": "inserted"})
    )
    documents = collection.read(spark).join(broadcast_if_small(outcomes), "_id", "left")
    return documents.fillna({"outcome": "kept"})


UPSERT_COLLECTION_SQL = f"""
SELECT * EXCLUDE (last_write_id),
       CASE WHEN last_write_id IS NULL THEN 'kept'
            WHEN _id IN (SELECT _id FROM stored_docs) THEN 'replaced' ELSE 'inserted' END AS outcome
FROM {sql.UPSERTED_DOCS}"""


def save_under_any_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply successive batches to a collection that mixes string, numeric and ObjectId keys.

    The collection is seeded with the stored documents and the labelled messages, the latter keyed
    by numeric ID. The dump and then the pending writes are upserted by ObjectId, and finally all
    labels are lowercased. Returns each document with its count of extra fields and ``last_load``,
    the last batch that wrote it.
    """
    work_dir = new_work_dir(spark, "any-key")
    collection = inputs.stage_collection(spark, sf_dir, work_dir)
    messages = read_texts(spark, sf_dir, "labeled_sms").select(
        "sms_id", "label", "sms_text"
    )
    collection.write(messages.toDF("_id", "label", "original_text"), "append")

    writes = _read_writes_with_object_keys(spark, sf_dir)
    version = F.struct("written_at", "write_id").alias("version")
    keys_per_batch = [
        collection.save(
            inputs.read_dumped_documents(spark, sf_dir, work_dir), "dump_line_id"
        ),
        collection.save(
            to_json_lines(writes.select("_id", *DOCUMENT_FIELDS, version), "version"),
            "version",
        ),
        collections.edit_field(spark, collection, "label", F.lower),
    ]
    numbered_batches = (
        keys.withColumn("load", F.lit(i))
        for i, keys in enumerate(keys_per_batch, start=1)
    )
    last_batch_per_key = (
        reduce(DataFrame.union, numbered_batches)
        .groupBy("_id")
        .agg(F.max("load").alias("load"))
    )

    members, key = F.col("members"), F.col("key")
    object_id = F.when(key.startswith("{"), F.get_json_object(key, "$['$oid']"))
    key_text = F.coalesce(json_text.decoded(key), object_id, key)
    extra_fields = F.array_except(members["name"], F.lit(["_id", *DOCUMENT_FIELDS]))
    documents = collection.read_whole(spark).join(
        broadcast_if_small(last_batch_per_key), "_id", "left"
    )
    return (
        with_members(documents, DOCUMENT_FIELDS)
        .withColumn("key", json_text.member_value(members, "_id"))
        .select(
            json_text.json_type(key).alias("key_type"),
            key_text.alias("key_text"),
            *DOCUMENT_FIELDS,
            F.size(extra_fields).alias("n_other"),
            F.zeroifnull("load").alias("last_load"),
        )
    )


def _read_writes_with_object_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    object_id = F.struct(F.col("_id").alias("$oid"))
    return read_table(spark, sf_dir, "doc_writes").withColumn("_id", object_id)


_FIELDS = ", ".join(DOCUMENT_FIELDS)
_DUMP_AFTER_WRITES = f"""(
    SELECT _id, {_FIELDS}, 0 AS n_other, 2 AS last_load FROM {sql.LATEST_WRITES}
    UNION ALL
    SELECT _id, {", ".join(f"doc->>'{name}'" for name in DOCUMENT_FIELDS)},
           len(list_filter(list_distinct(json_keys(doc)),
                           lambda name: name NOT IN {("_id", *DOCUMENT_FIELDS)}))::INT, 1
    FROM {sql.LATEST_DUMPED_DOCS} WHERE _id NOT IN (SELECT _id FROM doc_writes))"""
SAVE_UNDER_ANY_KEY_SQL = f"""
SELECT * REPLACE (lower(label) AS label, if(lower(label) <> label, 3, last_load) AS last_load)
FROM (SELECT 'string' AS key_type, _id AS key_text, {_FIELDS}, 0 AS n_other, 0 AS last_load
      FROM stored_docs
      UNION ALL SELECT 'number', sms_id::VARCHAR, label, sms_text, NULL, NULL, 0, 0 FROM labeled_sms
      UNION ALL SELECT 'object', * FROM {_DUMP_AFTER_WRITES})"""


def upsert_object_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the dump, upsert the timestamped writes by ObjectId, and publish the result.

    The writes are applied in batches, newest first, with a compaction after each batch. Returns
    the compacted files as an external tool would read them.
    """
    work_dir = new_work_dir(spark, "restore")
    collection = Collection.json_lines(f"{work_dir}/collection")
    collection.save(
        inputs.read_dumped_documents(spark, sf_dir, work_dir), "dump_line_id"
    )
    writes = _read_writes_with_object_keys(spark, sf_dir)
    for batch in reversed(cut_into_loads(writes, F.col("write_id"), 2)):
        collection.upsert(batch)
        collection.compact(spark)
    schema = DOCUMENT_SCHEMA.replace("_id string", "_id struct<`$oid`: string>")
    published = spark.read.json(f"{work_dir}/collection", schema)
    return published.withColumn("_id", F.col("_id")["$oid"])


UPSERT_OBJECT_KEYS_SQL = f"SELECT _id, {_FIELDS} FROM {_DUMP_AFTER_WRITES}"


def refresh_collection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute the stored collection's cleaned texts and vectors, preserving the keys."""
    work_dir = new_work_dir(spark, "refresh")
    collection = inputs.stage_collection(spark, sf_dir, work_dir, "parquet")
    vocabulary = inputs.word_list(spark, sf_dir, inputs.CORE_LIST)
    collections.refresh_collection(spark, collection, vocabulary)
    is_rebuilt = F.col("original_text").isNotNull().alias("rebuilt")
    return collection.read(spark).select("_id", *DOCUMENT_FIELDS, is_rebuilt)


REFRESH_COLLECTION_SQL = f"""
SELECT _id, label, original_text,
       coalesce({sql.clean("original_text")}, cleaned_text) AS cleaned_text,
       if(original_text IS NULL, tf_vector, array_to_string(counts, ', ')) AS tf_vector,
       original_text IS NOT NULL AS rebuilt
FROM {sql.with_counts("stored_docs", sql.tokens("original_text"), sql.listed_words("core"))}"""


def maintain_collection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export and stream into a collection, copy it, upsert and refresh it, then sync the replica.

    Returns the replica with the sync outcome for each document. ``known_id`` is null for keys
    generated by an export.
    """
    work_dir = new_work_dir(spark, "maintain")
    vocabulary = inputs.word_list(spark, sf_dir, inputs.CORE_LIST)
    source = inputs.stage_collection(
        spark, sf_dir, work_dir, **_COMPRESSED_WRITE_OPTIONS
    )
    corpus_path = inputs.stage_corpus(spark, sf_dir, work_dir)
    export_documents(
        spark, corpus_path, source, quarantine_path=f"{work_dir}/quarantine"
    )
    feed = inputs.stage_feed(spark, sf_dir, "labeled_sms")
    progress_store = TableStore(spark, f"{work_dir}/stream")
    replay(export_messages(feed.stream, vocabulary, source, progress_store), feed)

    replica = Collection.json_lines(f"{work_dir}/copy", **_COMPRESSED_WRITE_OPTIONS)
    collections.copy_collection(spark, source, replica)
    writes = read_table(spark, sf_dir, "doc_writes")
    source.upsert(writes)
    collections.refresh_collection(spark, source, vocabulary)
    outcomes = collections.update_copy(spark, source, replica)

    input_keys = (
        read_table(spark, sf_dir, "stored_docs")
        .select("_id")
        .union(writes.select("_id"))
    )
    known_keys = input_keys.distinct().withColumn("known_id", F.col("_id"))
    documents = (
        replica.read(spark).join(outcomes, "_id").join(known_keys, "_id", "left")
    )
    return documents.select("known_id", *DOCUMENT_FIELDS, "outcome")


_TOKENS = sql.tokens("original_text")
_BEFORE_AND_AFTER_WRITES = f"""(
    SELECT u._id AS known_id, u.label, u.original_text, u.cleaned_text, u.tf_vector,
           if(s._id IS NULL, NULL, [s.label, s.original_text, s.cleaned_text, s.tf_vector])
               AS copied
    FROM {sql.UPSERTED_DOCS} u LEFT JOIN stored_docs s ON u._id = s._id
    UNION ALL
    SELECT NULL, *, [label, original_text, cleaned_text, tf_vector]
    FROM (({labeled_files.PREPROCESS_AND_EXPORT_SQL})
          UNION ALL SELECT * EXCLUDE (sms_id) FROM ({TO_DOCUMENTS_SQL})))"""
MAINTAIN_COLLECTION_SQL = f"""
SELECT * EXCLUDE (copied),
       CASE WHEN copied IS NULL THEN 'inserted'
            WHEN copied IS NOT DISTINCT FROM [label, original_text, cleaned_text, tf_vector]
            THEN 'same' ELSE 'changed' END AS outcome
FROM (SELECT known_id, label, original_text,
             coalesce({sql.clean("original_text")}, cleaned_text) AS cleaned_text,
             if(original_text IS NULL, tf_vector, array_to_string(counts, ', ')) AS tf_vector,
             copied
      FROM {sql.with_counts(_BEFORE_AND_AFTER_WRITES, _TOKENS, sql.listed_words("core"))})"""


def reconcile_collections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the dump with the stored collection to find missing, extra and changed documents."""
    dump = read_texts(spark, sf_dir, "collection_dump").withColumnRenamed(
        "doc_json", "raw_line"
    )
    dump_documents = parse_dump_lines(dump).filter("is_document")
    return reconcile(read_table(spark, sf_dir, "stored_docs"), dump_documents)


_DIFFERING_FIELDS = ", ".join(
    f"if(bool_or(s.{name} IS DISTINCT FROM c.{name}), '{name}', NULL)"
    for name in DOCUMENT_FIELDS
)
RECONCILE_COLLECTIONS_SQL = f"""
SELECT _id, n_copies,
       CASE WHEN n_copies = 0 THEN 'missing' WHEN n_stored = 0 THEN 'extra'
            WHEN differing = '' THEN 'same' ELSE 'changed' END AS status,
       if(status = 'changed', differing, NULL) AS changed_fields
FROM (SELECT coalesce(s._id, c._id) AS _id, count(c._id) AS n_copies, count(s._id) AS n_stored,
             concat_ws(',', {_DIFFERING_FIELDS}) AS differing
      FROM stored_docs s FULL JOIN ({READ_COLLECTION_SQL}) c ON s._id = c._id GROUP BY 1)"""


def score_stored_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each stored vector with every model that has positional weights."""
    documents = read_texts(spark, sf_dir, "stored_docs")
    scored = with_prediction(
        score_vectors(documents, LinearModels.from_tables(spark, sf_dir))
    )
    return scored.select("_id", "model_name", "status", "margin", "prediction")


SCORE_STORED_VECTORS_SQL = f"""
SELECT _id, model_name,
       CASE WHEN numbers IS NULL THEN 'bad_vector'
            WHEN len(numbers) <> len(vector_weights) THEN 'wrong_length'
            ELSE 'scored' END AS status,
       CASE WHEN status = 'scored' THEN intercept + list_sum(list_transform(
           numbers, lambda x, i: x * coalesce(vector_weights[i], 0))) END AS margin,
       (margin > 0)::INT AS prediction
FROM (SELECT *, unnest((SELECT list(model_name) FROM supplied_models)) AS model_name
      FROM {sql.PARSED_DOCS})
JOIN supplied_models USING (model_name) WHERE vector_weights IS NOT NULL"""


def fit_stored_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a model to the stored vectors and return positional coefficients with standard errors."""
    work_dir = new_work_dir(spark, "fit-vectors")
    collection = inputs.stage_collection(spark, sf_dir, work_dir)
    return collections.fit_collection(
        spark,
        collection,
        STORED_VECTOR_LENGTH,
        f"{work_dir}/model",
        f"{work_dir}/quarantine",
    )


def evaluate_exported_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a round trip through a statistics tool and return test confusion counts and rates.

    The training messages are exported as vectors over the core word list, and a model is fitted by
    vector position. Its weights are then mapped back to words and used to score the raw test texts.
    """
    work_dir = new_work_dir(spark, "exchange")
    vocabulary = inputs.word_list(spark, sf_dir, inputs.CORE_LIST)
    messages = inputs.split_messages(spark, sf_dir)

    exported = Collection.json_lines(f"{work_dir}/collection")
    documents = build_documents(messages.filter("is_training"), vocabulary)
    exported.append(documents.select(*DOCUMENT_FIELDS))
    collections.fit_collection(
        spark, exported, vocabulary.size, f"{work_dir}/model", f"{work_dir}/quarantine"
    )

    positional_models = LinearModels.load(spark, f"{work_dir}/model")
    scorer = Scorer(map_weights_to_words(positional_models, vocabulary))
    return summarize_models(
        scorer.score(messages.filter(~F.col("is_training"))), scorer.names
    )
