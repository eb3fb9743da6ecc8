"""Predefined ``(spark, sf_dir)`` queries that run each operator on a full table, as in production."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.llm.blocklist import UNWANTED_CONTENT, UNWANTED_HOST, build_blocklist
from hamsift.llm.exact_duplicates import find_exact_duplicates
from hamsift.llm.filter_audit import audit_filters, compute_document_metrics
from hamsift.llm.importance import HashedNgrams, resample
from hamsift.llm.mixing import Mix, mix_sources, round_robin_weights
from hamsift.llm.near_duplicates import find_near_duplicates
from hamsift.llm.packing import chunk_documents, assign_sequences
from hamsift.llm.piece_codec import encode_and_decode, load_codec
from hamsift.llm.pii import detect_pii_spans
from hamsift.llm.pii_patterns import PATTERN_KINDS
from hamsift.llm.pii_training import label_by_patterns, train_pii_tagger
from hamsift.llm.quality import apply_quality_rules, learn_quality_rules
from hamsift.llm.sharding import assign_shards
from hamsift.llm.tables import (
    is_held_out,
    read_documents,
    read_table,
    get_tokenizer_path,
    read_training_labels,
)
from hamsift.llm.token_files import read_token_files, write_token_files
from hamsift.llm.toxicity import THRESHOLD, train_toxicity_model
from hamsift.llm.url_filter import UrlRule, classify_urls
from hamsift.runtime import new_work_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 0
N_SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as kept."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"), keep="largest")


EXACT_DUPLICATES_SQL = """
WITH normalized AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS content
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(content) AS text_sha256
FROM normalized
WINDOW copies AS (PARTITION BY content)
"""


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a weighted similarity of 0.8 over five-word shingles."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched ones."""
    tagger = train_pii_tagger(label_by_patterns(read_table(spark, sf_dir, "documents")))
    tagged_docs = read_documents(spark, sf_dir).select(
        "doc_id", detect_pii_spans("text", tagger).alias("spans")
    )
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return tagged_docs.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    labels = read_training_labels(spark, sf_dir, "toxic")
    model = train_toxicity_model(read_table(spark, sf_dir, "documents"), labels)
    scored = read_documents(spark, sf_dir).select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is kept, and the learned rule it fails."""
    labels = read_training_labels(spark, sf_dir, "quality")
    rules = learn_quality_rules(read_table(spark, sf_dir, "documents"), labels)
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = apply_quality_rules(read_documents(spark, sf_dir), rules)
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rule"
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_dir = new_work_dir(spark, "tokens")
    docs = read_table(spark, sf_dir, "documents")
    write_token_files(
        docs, output_dir, get_tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, output_dir, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def piece_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return compute_piece_digests(read_documents(spark, sf_dir)).drop("token_ids")


def compute_piece_digests(docs: DataFrame, *carry: str) -> DataFrame:
    """Round-trip each text through SentencePiece and hash the token ids and decoded text.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``, ``token_ids`` and the
    passthrough columns in ``carry``.
    """
    codec = load_codec(get_tokenizer_path(PIECE_MODEL))
    token_ids = F.col("pieces.token_ids")
    return docs.select(
        "doc_id", *carry, encode_and_decode("text", codec).alias("pieces")
    ).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", token_ids.cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
        token_ids,
        *carry,
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot.

    Shards are balanced by byte size, so adding a shard can reassign any row.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    docs = read_table(spark, sf_dir, "documents").withColumn("text_crc32", checksum)
    return assign_shards(docs, N_SHARDS, carry=["text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to a blocklist from the crawl."""
    pages = read_table(spark, sf_dir, "pages")
    return classify_urls(pages.drop("html"), build_blocklist(pages), URL_RULES).drop(
        "url"
    )


# Assumes URLs have no percent-encoding or dot segments, and links are root-relative.
URL_VERDICTS_SQL = rf"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
flagged AS (
    SELECT *, regexp_matches(lower(regexp_extract(url, '://([^/?#]*)', 1)), '{UNWANTED_HOST}')
                  AS on_unwanted_host
    FROM pages
),
urls AS (
    SELECT page_id, coalesce(url, '') AS url,
           on_unwanted_host OR regexp_matches(html, '{UNWANTED_CONTENT}') AS is_listed
    FROM flagged
    UNION ALL
    SELECT NULL, regexp_extract(url, '://[^/?#]*')
                     || unnest(regexp_extract_all(html, '<a href="(/[^"#]*)', 1)), true
    FROM flagged WHERE on_unwanted_host
),
parsed AS (
    SELECT page_id, is_listed,
           translate(regexp_extract(url, '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path,
           nullif(regexp_replace(host, '^(.*@)?(www\.)?(.*?)\.?(:80|:443)?$', '\3'), '')
               || rtrim(path, '/')
               || list_sort(list_filter(
                      string_split(regexp_extract(url, '://[^?#]*\?([^#]*)', 1), '&'),
                      lambda p: NOT regexp_matches(p, '^(utm_|fbclid=|gclid=|$)')))::VARCHAR
               AS canonical
    FROM urls
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule,
       coalesce(r.verdict,
                if(canonical IN (SELECT canonical FROM parsed WHERE is_listed), 'block', 'allow'))
           AS verdict
FROM parsed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
WHERE page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count the standard mix takes from each document, with its source's target."""
    usage = build_standard_mix(read_table(spark, sf_dir, "documents")).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix the size of ``docs``, with round-robin weights 5, 2, 1 and at most 3 repeats."""
    return mix_sources(
        docs, round_robin_weights(*SOURCE_WEIGHTS), budget_share=1.0, max_repeats=3
    )


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute unigram importance weights against ``benchmark`` and rank a 10% document sample."""
    docs = read_documents(spark, sf_dir)
    target = read_table(spark, sf_dir, "benchmark")
    features = HashedNgrams(min_words=1, max_words=1, n_buckets=10_000)
    resampled = resample(
        docs, target, percent=10, features=features, min_words=20, seed=2024
    )
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the documents removed per source at each step of all 120 orderings of five filters.

    A rejects short texts, B repetitive texts, C excessive uppercase, D symbols, and E duplicates
    of an earlier text. Removed documents labelled good or toxic are also counted.
    """
    filters = {
        "A": F.col("n_words") < 50,
        "B": 100 * F.col("n_distinct_words") < 65 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 5 * F.col("n_characters"),
        "D": F.col("n_symbols") > 0,
        "E": F.col("is_copy"),
    }
    labels_by_doc = read_table(spark, sf_dir, "labels").groupBy("doc_id")
    label_flags = labels_by_doc.agg(
        *(F.bool_or(F.col(name) == 1).alias(name) for name in ("quality", "toxic"))
    )
    docs = compute_document_metrics(read_documents(spark, sf_dir)).join(
        label_flags, "doc_id", "left"
    )
    groups = {"good": F.col("quality"), "toxic": F.col("toxic")}
    audit = audit_filters(docs, filters, F.coalesce("source", F.lit("")), groups)
    filter_order = F.array_join("filter_order", "").alias("filter_order")
    metric_cols = (
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        "shapley",
    )
    return audit.steps().select("part", filter_order, "step", *metric_cols)


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS _(letter)
    WHERE NOT contains(filter_order, letter)
),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           concat(if(len(words) < 50, 'A', ''),
                  if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts
),
walked AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM judged, orders, range(1, 6) AS _(step) WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step,
       count(*) FILTER (arrives AND NOT fails) AS kept,
       count(*) FILTER (arrives AND fails) AS removed,
       count(*) FILTER (fails AND NOT arrives) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (arrives AND fails AND good) AS good_lost,
       count(*) FILTER (arrives AND fails AND toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM walked GROUP BY part, filter_order, walked.step, letter
"""


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk with its checksum and position in a 2,048-token sequence."""
    docs = read_documents(spark, sf_dir)
    chunks = chunk_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return assign_sequences(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )
