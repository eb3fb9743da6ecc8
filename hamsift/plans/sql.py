"""DuckDB SQL fragments for the ``*_SQL`` reference queries.

Each rule is implemented as simply as possible and shares no code with the Spark implementation,
so a bug on either side shows up as a result mismatch.
"""

_ANY = r"[^\n\r\x{85}\x{2028}\x{2029}]"

# Cleaning rules as (pattern, replacement) pairs, in the order they are applied.
CLEANING_RULES = {
    "emoticons": (r":-\)|:\)|:D|:o\)|:\]|:3|:c\)|:>|=\]|8\)", " normalizedemonicon "),
    "urls": (rf"(https?://)?www\.\w+\.(de|com|co{_ANY}uk)", " normalizedurl "),
    "emails": (rf"\w+[.-]*\w+@{_ANY}*\.(com|de|uk)", " normalizedemailadress "),
    "currency": ("[$€£]", " normalizedcurrencysymbol "),
    "entities": ("&(lt|gt|amp|cent|pound|yen|euro|copy|reg);", ""),
    "numbers": ("[0-9]+", " normalizednumber "),
    "punctuation": (r'[-.,:!?\n\t%#*|=()"></ ]+', " "),
}


def apply_rule(rule_name: str, text: str) -> str:
    pattern, replacement = CLEANING_RULES[rule_name]
    return f"regexp_replace({text}, '{pattern}', '{replacement}', 'g')"


def strip(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def clean(text: str) -> str:
    text = f"lower({text})"
    for rule_name in CLEANING_RULES:
        text = apply_rule(rule_name, text)
    return strip(text)


def tokens(text: str) -> str:
    return f"string_split({clean(text)}, ' ')"


def raw_tokens(text: str) -> str:
    return f"string_split(lower({strip(text)}), ' ')"


def draw(key: str) -> str:
    return f"('0x' || left(md5('11:' || {key}), 8))::BIGINT"


def is_training(key: str) -> str:
    return f"({draw(key)} / 4294967296 < 0.6)"


def listed_words(list_name: str) -> str:
    return f"""(SELECT DISTINCT lower(word) AS word FROM word_lists
                WHERE list_name = '{list_name}' AND word IS NOT NULL)"""


def with_counts(relation: str, tokens_expr: str, vocabulary: str) -> str:
    """Return SQL that adds a ``counts`` list of term frequencies to ``relation``.

    Each ``vocabulary`` word, in sorted order, is counted in ``tokens_expr`` and formatted as 'n.0'.
    """
    return f"""(
        SELECT *, list_transform(
            words, lambda w: len(list_filter(pieces, lambda p: p = w)) || '.0') AS counts
        FROM (SELECT *, coalesce({tokens_expr}, []) AS pieces,
                     (SELECT list(word ORDER BY word) FROM {vocabulary}) AS words
              FROM {relation}))"""


def with_margins(relation: str, key: str) -> str:
    """Return SQL that scores each row per supplied model, adding ``model_name`` and ``margin``."""
    return f"""(
        SELECT r.*, m.intercept + coalesce(s.total, 0) AS margin
        FROM (SELECT *, unnest((SELECT list(model_name) FROM supplied_models)) AS model_name
              FROM {relation}) r
        JOIN supplied_models m USING (model_name)
        LEFT JOIN (SELECT {key}, model_name, sum(weight) AS total
                   FROM (SELECT {key}, unnest({tokens("sms_text")}) AS word FROM {relation})
                   JOIN model_weights USING (word) GROUP BY ALL) s USING ({key}, model_name))"""


def _unquote(field: str) -> str:
    return f"""if({field} LIKE '"%"', replace({field}[2:-2], '""', '"'), {field})"""


TARGET = "(CASE WHEN label = 'ham' THEN 0 ELSE 1 END)"

LABELED_WORDS = f"(SELECT *, unnest({tokens('sms_text')}) AS word FROM labeled_sms)"
FREQUENT_WORDS = f"""(
    SELECT word, count(*) AS freq, (row_number() OVER (ORDER BY word) - 1)::INT AS term_index
    FROM {LABELED_WORDS} GROUP BY word HAVING count(*) >= 136)"""
SCORED_LABELED = with_margins(
    f"(SELECT *, {TARGET} AS target FROM labeled_sms)", "sms_id"
)

MESSAGES = "(SELECT DISTINCT *, received_at::DATE AS received_day FROM incoming_sms)"
MESSAGE_WORDS = f"(SELECT *, unnest({tokens('sms_text')}) AS word FROM {MESSAGES})"
SCORED_MESSAGES = with_margins(MESSAGES, "msg_id")
STANDARD_MESSAGES = f"(SELECT * FROM {SCORED_MESSAGES} WHERE model_name = 'standard')"

# After splitting on quotes, odd-numbered segments are unquoted. Replace their tabs with line feeds
# and split on those, so that quoted tabs are not treated as delimiters.
SPLIT_LINES = """(
    SELECT *, len(string_split(raw_line, '"')) % 2 = 1 AS quotes_closed,
           string_split(array_to_string(list_transform(string_split(raw_line, '"'),
               lambda piece, i: if(i % 2 = 1, replace(piece, chr(9), chr(10)), piece)), '"'),
               chr(10)) AS fields
    FROM corpus_lines)"""
VALID_LINES = f"""(
    SELECT file_name, raw_line,
           {_unquote("fields[1]")} AS label, {_unquote("fields[2]")} AS sms_text
    FROM {SPLIT_LINES} WHERE quotes_closed AND len(fields) = 2)"""
LINE_WORDS = f"(SELECT *, unnest({tokens('sms_text')}) AS word FROM {VALID_LINES})"

PARSED_DOCS = r"""(
    SELECT *, CASE WHEN list_bool_and(list_transform(string_split(tf_vector, ', '),
                            lambda n: regexp_full_match(n, '-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?')))
                   THEN string_split(tf_vector, ', ')::DOUBLE[] END AS numbers
    FROM stored_docs)"""
LATEST_WRITES = """(
    SELECT * FROM doc_writes
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY written_at DESC, write_id DESC) = 1)"""
UPSERTED_DOCS = f"""(
    SELECT _id, label, original_text, cleaned_text, tf_vector, write_id AS last_write_id
    FROM {LATEST_WRITES}
    UNION ALL
    SELECT *, NULL FROM stored_docs WHERE _id NOT IN (SELECT _id FROM doc_writes))"""
LATEST_DUMPED_DOCS = """(
    SELECT doc->>'/_id/$oid' AS _id, *
    FROM (SELECT dump_line_id, try_cast(doc_json AS JSON) AS doc FROM collection_dump)
    WHERE json_type(doc, '/_id/$oid') = 'VARCHAR'
    QUALIFY dump_line_id = max(dump_line_id) OVER (PARTITION BY _id))"""
