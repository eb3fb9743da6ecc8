"""Plain documents bypass the parser with the same results. All lines are synthetic, some malformed."""

import pytest
from pyspark.sql import functions as F
from hamsift.runtime import create_local_df
from hamsift.sources import dump
from hamsift.sources.dump import with_json_key

PLAIN_LINE_KEYS = {
    '{"_id":"a-1","label":"Ham","label":null,"n":-1.50,"ok":true}': "a-1",
    '{"_id":-7,"label":"\\"},\\u00e9 é 😀 \\\\","other":""}': '{"$json":-7}',
    '{"_id":{"$oid":"0a"}}': '{"$oid":"0a"}',
}
TRUNCATED_LINE = '{"_id":1,"label":"cut'
NON_PLAIN_LINES = [
    '{"_id":1,"_id":2}',
    '{"_id":1,"\\u005fid":2}',
    '{"_id":-0}',
    '{"_id":01}',
    '{"_id":7.0}',
    '{"_id":""}',
    '{"_id":"{\\"$oid\\":\\"7\\"}"}',
    '{"_id":1,"label":"\\x"}',
    '{"_id":1,"label":"\t"}',
    '{"_id":1,"label":["a",{"b":"}"}]}',
    '{"_id":1,"n":1.}',
    '{"_id":1,}',
    '{"_id":1}{"_id":2}',
    TRUNCATED_LINE,
    None,
]


def make_lines_df(spark, lines):
    return create_local_df(spark, zip(lines), "raw_line string")


def test_key_extraction_bypasses_parser_for_plain_documents(spark, monkeypatch):
    monkeypatch.setattr(dump, "_key_in_line", lambda parsed: F.lit("parsed"))
    keyed_df = with_json_key(make_lines_df(spark, [*PLAIN_LINE_KEYS, *NON_PLAIN_LINES]))
    assert dict(keyed_df.collect()) == PLAIN_LINE_KEYS | dict.fromkeys(
        NON_PLAIN_LINES, "parsed"
    )
