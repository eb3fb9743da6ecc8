"""Small lookup tables embedded in the query plan as literals to avoid joins."""

import json
import zlib
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM as one JSON string and constant-folded once."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def dictionary(
    entries: Mapping[str, Any], value_type: str
) -> Callable[[Column], Column]:
    """Return a function that looks up a word in ``entries``, yielding null for unknown words.

    Spark map lookups are linear scans, so the entries are hashed into many small buckets and
    the word's CRC32 selects the only bucket to search.
    """
    mask = 2 ** len(entries).bit_length() - 1
    buckets: dict[int, dict[str, Any]] = {}
    for word, value in entries.items():
        buckets.setdefault(zlib.crc32(word.encode()) & mask, {})[word] = value
    bucket_maps = [buckets.get(bucket_id) for bucket_id in range(mask + 1)]
    hash_table = nested_literal(bucket_maps, f"array<map<string, {value_type}>>")
    return lambda word: F.get(hash_table, F.crc32(word).bitwiseAND(mask).cast("int"))[
        word
    ]
