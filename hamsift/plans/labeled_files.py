"""Query plans for the labelled text file jobs, run on ``corpus_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.jobs import classify, export
from hamsift.jobs.intake import WordCountTable, validate_delivery
from hamsift.plans import inputs, sql
from hamsift.runtime import new_work_dir
from hamsift.sources import labeled_text
from hamsift.sources.collection import Collection
from hamsift.sources.tables import DOCUMENT_FIELDS, read_table
from hamsift.streaming.replay import cut_into_loads


def classify_and_compare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the main job: train a classifier on raw lines and compare it with the standard model."""
    corpus_path = inputs.stage_corpus(spark, sf_dir, new_work_dir(spark, "classify"))
    return classify.classify_and_compare(
        spark, corpus_path, inputs.standard_model(spark, sf_dir)
    )


def read_labeled_tsv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the label and text of each valid line."""
    corpus_path = inputs.stage_corpus(spark, sf_dir, new_work_dir(spark, "read-lines"))
    return labeled_text.read_labeled_tsv(spark, corpus_path).select("label", "sms_text")


READ_LABELED_TSV_SQL = f"SELECT label, sms_text FROM {sql.VALID_LINES}"


def read_labeled_tsv_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each line with the export's strict parser and flag lines that would fail the export."""
    parsed = labeled_text.parse_strict_lines(read_table(spark, sf_dir, "corpus_lines"))
    return parsed.select("line_id", "n_fields", "accepted", "label", "sms_text")


READ_LABELED_TSV_STRICT_SQL = f"""
SELECT line_id, len(fields)::INT AS n_fields, n_fields = 2 AS accepted,
       CASE WHEN accepted THEN {sql.strip("fields[1]")} END AS label,
       CASE WHEN accepted THEN {sql.strip("fields[2]")} END AS sms_text
FROM (SELECT line_id, string_split(rtrim(raw_line, chr(9)), chr(9)) AS fields FROM corpus_lines)"""


def drop_malformed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine malformed lines and return line counts by file and validation result."""
    work_dir = new_work_dir(spark, "validate")
    lines = read_table(spark, sf_dir, "corpus_lines")
    return validate_delivery(lines, f"{work_dir}/kept", f"{work_dir}/quarantine")


DROP_MALFORMED_SQL = f"""
SELECT file_name,
       CASE WHEN raw_line = '' THEN 'blank' WHEN NOT quotes_closed THEN 'unclosed_quote'
            WHEN len(fields) = 1 THEN 'one_field' WHEN len(fields) = 2 THEN 'kept'
            ELSE 'extra_fields' END AS verdict,
       count(*) AS n_lines, min(line_id) AS first_line_id
FROM {sql.SPLIT_LINES} GROUP BY ALL"""


def build_word_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and save the vocabulary of frequent words that defines the feature vector indices."""
    work_dir = new_work_dir(spark, "word-list")
    corpus_path = inputs.stage_corpus(spark, sf_dir, work_dir)
    vocabulary = export.build_word_list(spark, corpus_path, f"{work_dir}/word_list")
    return vocabulary.terms.select("word", "term_index", "freq")


BUILD_WORD_LIST_SQL = f"""
SELECT word, (row_number() OVER (ORDER BY word) - 1)::INT AS term_index, count(*) AS freq
FROM {sql.LINE_WORDS} GROUP BY word HAVING count(*) >= 136"""


def merge_word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the files into the word count table in three batches, then replay the first batch."""
    lines = read_table(spark, sf_dir, "corpus_lines")
    batches = cut_into_loads(lines, F.crc32("file_name"), n_loads=3)
    word_counts = WordCountTable(spark, new_work_dir(spark, "word-counts"))
    for batch in (*batches, batches[0]):
        word_counts.merge(batch)
    return word_counts.read()


MERGE_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS freq, count(DISTINCT file_name) AS n_files, freq >= 136 AS in_vocabulary
FROM {sql.LINE_WORDS} GROUP BY word"""


def preprocess_and_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export lines as documents, quarantine rejected lines, and read the documents back."""
    work_dir = new_work_dir(spark, "export")
    # Compress the output: the serialized vectors are mostly zeros and grow with the vocabulary.
    collection = Collection.json_lines(f"{work_dir}/collection", compression="gzip")
    corpus_path = inputs.stage_corpus(spark, sf_dir, work_dir)
    export.export_documents(
        spark, corpus_path, collection, quarantine_path=f"{work_dir}/quarantine"
    )
    return collection.read(spark).select(*DOCUMENT_FIELDS)


_EXPORTED_LINES = sql.with_counts(
    f"({READ_LABELED_TSV_STRICT_SQL})",
    sql.raw_tokens("sms_text"),
    f"({BUILD_WORD_LIST_SQL})",
)
PREPROCESS_AND_EXPORT_SQL = f"""
SELECT label, sms_text AS original_text, {sql.clean("sms_text")} AS cleaned_text,
       array_to_string(counts, ', ') AS tf_vector
FROM {_EXPORTED_LINES} WHERE accepted"""


def write_tf_tsv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export class labels and core term frequencies as a TSV matrix, and read its lines back."""
    work_dir = new_work_dir(spark, "matrix")
    vocabulary = inputs.word_list(spark, sf_dir, inputs.CORE_LIST)
    corpus_path = inputs.stage_corpus(spark, sf_dir, work_dir)
    export.export_matrix(spark, corpus_path, f"{work_dir}/output", vocabulary)
    return spark.read.text(f"{work_dir}/output").toDF("tsv_line")


WRITE_TF_TSV_SQL = f"""
SELECT '"' || array_to_string([{sql.TARGET}::VARCHAR] || counts, '"' || chr(9) || '"') || '"'
           AS tsv_line
FROM {sql.with_counts(sql.VALID_LINES, sql.tokens("sms_text"), sql.listed_words("core"))}"""
