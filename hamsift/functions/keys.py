"""Serialize document keys of any JSON type to canonical strings that match iff the keys are equal.

Strings serialize as themselves. An object id becomes ``{"$oid":"..."}``, ignoring any other fields
in its object. Any other key is wrapped, as in ``{"$json":7}``, as is a string that starts like these
forms. Whitespace, escapes, field order and trailing zeros after a decimal point are normalized.
So is scientific notation for doubles: the keys ``1.0E7`` and ``10000000`` are equal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, StringType

from hamsift.functions.json_text import encoded, first_value, normalized

_EXTENDED_JSON_PREFIX = '{"$'
_JSON_WRAPPER_PREFIX = '{"$json":'
# A matching number fits the decimal type exactly, unless it has more than 20 integer digits.
_SCALED_UP = r"\A-?\d+(?:\.\d{1,18})?[eE]\+?\d\d?\z"
_DECIMAL = "decimal(38, 18)"


def serialize_variant_key(key: Column, raw_json: Column) -> Column:
    """Serialize a variant key to its canonical string. Null stays null.

    A variant only approximates numbers with over 38 digits or an exponent. These are read from
    ``raw_json`` at any nesting depth, so distinct keys never collide. A positive exponent is
    expanded only when the key itself is a number with at most 20 integer digits.
    """
    schema = F.schema_of_variant(key)
    text = key.cast("string")
    decimal_key = (
        F.regexp_extract(raw_json, _SCALED_UP, 0).try_cast(_DECIMAL).cast("variant")
    )
    unrounded = F.coalesce(F.to_json(decimal_key), normalized(raw_json))
    may_be_rounded = schema.rlike("DOUBLE|VARIANT")
    exact_json = F.when(may_be_rounded, unrounded).when(
        ~F.is_variant_null(key), F.to_json(key)
    )
    return F.coalesce(
        F.when((schema == "STRING") & ~text.startswith(_EXTENDED_JSON_PREFIX), text),
        serialize_object_id(extract_object_id(key)),
        F.concat(F.lit(_JSON_WRAPPER_PREFIX), exact_json, F.lit("}")),
    )


def serialize_plain_key(raw_json: Column) -> Column:
    """Serialize a ``json_text.plain_key``, which needs no normalization. Null stays null."""
    return (
        F.when(raw_json.startswith('"'), F.btrim(raw_json, F.lit('"')))
        .when(raw_json.startswith(_EXTENDED_JSON_PREFIX), raw_json)
        .otherwise(F.concat(F.lit(_JSON_WRAPPER_PREFIX), raw_json, F.lit("}")))
    )


def serialize_key(key: Column, data_type: DataType) -> Column:
    """Serialize a key column of any type. Strings are treated as already serialized."""
    if isinstance(data_type, IntegralType):
        return serialize_plain_key(key.cast("string"))
    is_string = isinstance(data_type, StringType)
    json_array = F.array(key_as_json(key) if is_string else encoded(key))
    canonical = F.transform(
        json_array, lambda json: serialize_variant_key(F.parse_json(json), json)
    )[0]
    return (
        F.when(key.startswith(_EXTENDED_JSON_PREFIX), canonical).otherwise(key)
        if is_string
        else canonical
    )


def key_as_json(key: Column) -> Column:
    """Convert a serialized key to JSON text."""
    parsed = F.try_parse_json(key)
    unwrapped = F.when(key.startswith(_JSON_WRAPPER_PREFIX), first_value(key))
    typed_json = F.coalesce(serialize_object_id(extract_object_id(parsed)), unwrapped)
    return F.coalesce(
        F.when(key.startswith(_EXTENDED_JSON_PREFIX) & parsed.isNotNull(), typed_json),
        encoded(key),
    )


def deserialize_key(key: Column, data_type: DataType) -> Column:
    """Deserialize a key to ``data_type``, failing on a type mismatch."""
    if isinstance(data_type, StringType):
        return key
    json_array = F.concat(F.lit("["), key_as_json(key), F.lit("]"))
    return F.from_json(json_array, ArrayType(data_type), {"mode": "FAILFAST"})[0]


def serialize_object_id(object_id: Column) -> Column:
    """Serialize an ``$oid`` value to its canonical key string, which is also its JSON text."""
    return F.when(object_id.isNotNull(), F.to_json(F.struct(object_id.alias("$oid"))))


def extract_object_id(key: Column) -> Column:
    """Return the ``$oid`` field of a variant key if it is a string, otherwise null."""
    value = F.try_variant_get(key, "$['$oid']", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
