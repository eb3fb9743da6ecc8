"""Check JSON text and key handling against Python's parser. All documents are synthetic."""

import json
import random

import pytest
from pyspark.sql.types import StringType

from hamsift.functions import keys
from hamsift.runtime import create_local_df
from hamsift.sources.dump import with_json_key, explode_raw_json_leaves
from tests.helpers import assert_same_rows, evaluate

SCALARS = ["2.0", "-0", "1E+400", "1.50", f"{10**41 + 7}", "true", "false", "null"]


class NumberLiteral(str):
    """A JSON number stored as its source text."""


def random_json(rng, depth=0):
    def random_string():
        chars = rng.choices('ab"\\/~,:[]{} \né😀 ', k=rng.randrange(3))
        return json.dumps("".join(chars), ensure_ascii=rng.random() < 0.5)

    def pad(text):
        return rng.choice(["", " ", "\t "]) + text + rng.choice(["", " "])

    kind = rng.randrange(4 if depth < 4 else 2) if depth else 3
    if kind < 2:
        return pad(random_string() if kind else rng.choice(SCALARS))
    values = [random_json(rng, depth + 1) for _ in range(rng.randrange(5))]
    if kind == 2:
        return pad("[" + pad(",".join(values)) + "]")
    return pad(
        "{" + pad(",".join(f"{pad(random_string())}:{value}" for value in values)) + "}"
    )


def reference_leaves(value, path=""):
    if isinstance(value, dict | list) and (value or not path):
        for name, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            segment = str(name).replace("~", "~0").replace("/", "~1")
            yield from reference_leaves(child, f"{path}/{segment}")
    elif isinstance(value, str):
        yield path, "number" if isinstance(value, NumberLiteral) else "string", value
    elif isinstance(value, bool):
        yield path, "boolean", json.dumps(value)
    else:
        yield path, {dict: "object", list: "array"}.get(type(value), "null"), None


def parsed(line):
    return json.loads(line, parse_int=NumberLiteral, parse_float=NumberLiteral)


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(1)
    return [
        '{"a":1,"a":2,"b":{"c":[1],"c":{}}}',
        *(random_json(rng) for _ in range(500)),
    ]


def test_leaves_preserve_literals_and_keep_last_duplicate_key(spark, lines):
    leaves_df = explode_raw_json_leaves(
        create_local_df(spark, enumerate(lines), "_id int, raw_line string")
    )
    expected = [
        (i, *leaf)
        for i, line in enumerate(lines)
        for leaf in reference_leaves(parsed(line))
    ]
    assert_same_rows(leaves_df, expected)


def plain_normal_form(value):
    if isinstance(value, dict):
        members = (
            f"{plain_normal_form(k)}:{plain_normal_form(value[k])}"
            for k in sorted(value)
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(plain_normal_form, value)) + "]"
    if isinstance(value, NumberLiteral):
        return {"2.0": "2", "-0": "0", "1.50": "1.5"}.get(value, value)
    return json.dumps(value, ensure_ascii=False)


def test_serialized_keys_match_iff_keys_are_equivalent(spark):
    key_groups = [
        ['"7"', '"\\u0037"'],
        ["7", "7.0"],
        ['""'],
        ['"{\\"$json\\":7}"'],
        ['"aa"'],
        ['{"$oid":"aa"}', '{ "v": 1, "$oid" : "a\\u0061" }'],
        ['"{\\"$oid\\":\\"aa\\"}"'],
        ['{"$oid":7}'],
        ['{"a":1,"b":[true]}', '{"b": [true], "a": 1}'],
        [f"{10**41}"],
        [f"{10**41 + 1}"],
        ["10000000", "1.0E7", "1e+07", "10000000.0"],
        ["-12345678.5", "-1.23456785E7"],
        ["1e99"],
        [
            f'{{"n":{10**41},"s":"#1e2\\""}}',
            f'{{ "s": "\\u00231e2\\"", "n": {10**41} }}',
        ],
        [f'{{"n":{10**41 + 1},"s":"#1e2\\""}}'],
        [f'{{"n":"#{10**41}","s":"#1e2\\""}}'],
        [f'["$",-2,null,{10**41}]', f'["$", -2.0, null, {10**41}]'],
        [f'["$",-2,null,{10**41 + 1}]'],
        ["[1e2]"],
        ["[1e999]"],
    ]

    def serialize_keys(json_keys):
        lines_df = create_local_df(
            spark, [(f'{{"_id":{key}}}',) for key in json_keys], "raw_line string"
        )
        return [row["_id"] for row in with_json_key(lines_df).collect()]

    serialized = serialize_keys(key for group in key_groups for key in group)

    distinct_keys = list(dict.fromkeys(serialized))
    assert serialized == [
        key for key, group in zip(distinct_keys, key_groups, strict=True) for _ in group
    ]
    assert serialize_keys(evaluate(spark, keys.key_as_json, serialized)) == serialized
    assert (
        evaluate(spark, lambda key: keys.serialize_key(key, StringType()), serialized)
        == serialized
    )


def test_malformed_typed_key_cannot_inject_json_fields(spark):
    malformed_keys = [
        '{"$json":1,"label":"x"}',
        '{"$oid":"a"},"label":"x"',
        '{"$json":',
        '{"$other":1}',
    ]
    json_keys = evaluate(spark, keys.key_as_json, malformed_keys)
    assert list(map(json.loads, json_keys)) == [1, {"$oid": "a"}, *malformed_keys[2:]]
