"""Parse and serialize JSON Lines documents, such as dumps with ``{"$oid": "..."}`` keys."""

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from hamsift.functions import json_text, keys
from hamsift.runtime import checkpoint
from hamsift.sources.tables import DOCUMENT_FIELDS

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` and add ``is_document``, ``_id`` and the document fields.

    A line is a document if it is exactly one complete JSON object whose ``$oid`` is a string.
    """
    key = keys.extract_object_id(F.col("document._id"))
    return _parse_json_document(lines, F.col("raw_line"), DOCUMENT_FIELDS).select(
        *lines.columns,
        key.isNotNull().alias("is_document"),
        key.alias("_id"),
        *(F.col("document")[name].alias(name) for name in DOCUMENT_FIELDS),
    )


def with_json_key(lines: DataFrame, object_ids_only: bool = False) -> DataFrame:
    """Add ``_id``, the key of any type in ``raw_line``, serialized by ``functions.keys``.

    It is null unless the line is one complete object with a key. With ``object_ids_only``, the
    key must be a string ``$oid``.
    """
    parsed_key = F.col("document._id")
    line = F.col("raw_line")
    plain_key = F.col("_plain_key")
    if object_ids_only:
        key = keys.serialize_object_id(keys.extract_object_id(parsed_key))
        return _parse_json_document(lines, line, ()).select(
            *lines.columns, key.alias("_id")
        )
    keyed_lines = lines.select(
        "*", evaluate_once(json_text.plain_key(line), "_plain_key")
    )
    key = F.coalesce(keys.serialize_plain_key(plain_key), _key_in_line(parsed_key))
    return _parse_json_document(
        keyed_lines, F.when(plain_key.isNull(), line), ()
    ).select(*lines.columns, key.alias("_id"))


def to_json_lines(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Serialize each row to a JSON ``raw_line``, with ``_id`` in the format of ``with_json_key``.

    The JSON key keeps its column's type; for a string column, the type is inferred from the
    serialized key. ``passthrough_cols`` are kept as columns and excluded from the JSON.
    """
    key = F.col("_id")
    key_type = documents.schema["_id"].dataType
    key_json = (
        keys.key_as_json(key)
        if isinstance(key_type, StringType)
        else json_text.encoded(key)
    )
    suffix = F.lit("}")
    if documents.drop("_id", *passthrough_cols).columns:
        members = F.to_json(
            F.struct("*").dropFields("_id", *passthrough_cols), json_text.LOSSLESS
        )
        suffix = F.overlay(members, F.lit(","), 1)
    line = F.concat(F.lit('{"_id":'), key_json, suffix).alias("raw_line")
    return documents.select(
        line, keys.serialize_key(key, key_type).alias("_id"), *passthrough_cols
    )


def from_json_lines(lines: DataFrame, schema: StructType, **options: str) -> DataFrame:
    """Deserialize ``to_json_lines`` output. Blank lines are skipped; corrupt ones fail the scan."""
    has_string_key = "_id" in schema.names and isinstance(
        schema["_id"].dataType, StringType
    )
    overrides = {"_id": StructField("_id", VariantType())} if has_string_key else {}
    parse_schema = StructType([overrides.get(field.name, field) for field in schema])
    document = F.from_json("raw_line", parse_schema, {"mode": "FAILFAST", **options})
    parsed = lines.select("raw_line", evaluate_once(document, "document")).filter(
        "document IS NOT NULL"
    )
    columns = {name: F.col("document")[name] for name in schema.names}
    columns |= {name: _key_in_line(columns[name]) for name in overrides}
    return parsed.select(*(column.alias(name) for name, column in columns.items()))


def with_members(lines: DataFrame, string_fields: Sequence[str] = ()) -> DataFrame:
    """Add the ``members`` of ``raw_line`` and a decoded column for each of ``string_fields``."""
    values = {
        name: json_text.member_value(F.col("members"), name) for name in string_fields
    }
    parsed = lines.select(
        "*", evaluate_once(json_text.members_of(F.col("raw_line")), "members")
    )
    return parsed.withColumns(values).withColumns(
        {n: json_text.decoded(F.col(n)) for n in string_fields}
    )


def explode_raw_json_leaves(lines: DataFrame) -> DataFrame:
    """Flatten ``raw_line`` into one row per scalar, empty array or empty object, keeping ``_id``.

    ``member_path`` is the leaf's JSON Pointer and ``json_type`` its type. ``leaf_text`` is the
    decoded string, or the raw number or boolean literal. For duplicate member names, the last
    value is kept. Each nesting level takes one pass over the values at that depth.
    """
    value = F.col("value")
    json_type = F.col("json_type")
    has_children = value.rlike(r"\A[\[{]\s*+[^\]}]")
    path_segment = F.replace(
        F.replace("name", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
    )

    leaves_by_depth = []
    parents = lines.select(
        "_id", F.lit("").alias("member_path"), F.col("raw_line").alias("value")
    )
    while not (leaves_by_depth and parents.isEmpty()):
        children = (
            parents.select(
                "_id",
                "member_path",
                evaluate_once(json_text.members_of(value), "members"),
            )
            .select(
                "_id",
                "member_path",
                F.inline(json_text.last_of_each_name(F.col("members"))),
            )
            .select(
                "_id",
                F.concat_ws("/", "member_path", path_segment).alias("member_path"),
                value,
            )
        )
        leaves_by_depth.append(children.filter(~has_children))
        parents = checkpoint(children.filter(has_children))

    leaves = reduce(DataFrame.union, leaves_by_depth).withColumn(
        "json_type", json_text.json_type(value)
    )
    text = F.when(json_type.isin("number", "boolean"), value).otherwise(
        json_text.decoded(value)
    )
    return leaves.select("_id", "member_path", json_type, text.alias("leaf_text"))


def explode_json_leaves(lines: DataFrame) -> DataFrame:
    """Like ``explode_raw_json_leaves``, but split values into ``number_value`` and ``text_value``."""
    text = F.col("leaf_text")
    is_number = F.col("json_type") == "number"
    number = F.when(is_number, text.cast("double"))
    values = {"text_value": F.when(~is_number, text), "number_value": number}
    return explode_raw_json_leaves(lines).withColumns(values).drop("leaf_text")


def evaluate_once(value: Column, name: str) -> Column:
    """Wrap an expensive expression in a generator so projections and filters don't recompute it."""
    return F.explode(F.array(value)).alias(name)


def _parse_json_document(
    lines: DataFrame, line: Column, fields: Sequence[str]
) -> DataFrame:
    """Add a ``document`` struct of ``_id`` and ``fields`` if the line is exactly one JSON object.

    Spark's parser ignores trailing content, so each line is wrapped in an array ending in a
    sentinel and is valid only if the sentinel directly follows it. The key is parsed as a variant
    because a string field would also accept numbers and objects.
    """
    sentinel = uuid.uuid4().hex
    envelope = F.concat(
        F.lit('{"items":['), line, F.lit(f",{json.dumps({'_id': sentinel})}]}}")
    )
    fields_ddl = ", ".join(["_id: variant", *(f"{name}: string" for name in fields)])
    schema = f"items array<struct<{fields_ddl}>>, unreadable string"
    # The generator prevents downstream filters from re-parsing the JSON.
    parsed = lines.select(
        "*", F.inline(F.array(F.from_json(envelope, schema, _STRICT_JSON)))
    )
    is_valid = F.col("unreadable").isNull() & (
        F.get("items", 1)["_id"].cast("string") == sentinel
    )
    return parsed.select(
        *lines.columns, F.when(is_valid, F.get("items", 0)).alias("document")
    )


def _key_in_line(parsed_key: Column) -> Column:
    return keys.serialize_variant_key(
        parsed_key, json_text.last_member(F.col("raw_line"), "_id")
    )
