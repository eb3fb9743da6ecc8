"""Detect and redact PII using regex patterns and a trained character-level tagger."""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from hamsift.llm.arrays import decode_code_points
from hamsift.llm.frames import map_texts
from hamsift.llm.pii_patterns import (
    KINDS,
    Span,
    sort_spans,
    find_pattern_spans,
    resolve_pii_kind,
)
from hamsift.llm.tagger import Tagger, encode_characters, tag_texts

# BIO scheme: tag 0 is outside any span, followed by a begin tag and an inside tag for each kind.
N_TAGS = 1 + 2 * len(KINDS)

_LIST_ITEM_PATTERNS = re.compile(r"[^,;/\s](?:[^,;/\n]*[^,;/\s])?"), re.compile(
    r"[^,;\s]+"
)

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)


def detect_pii_spans(text: Column | str, tagger: Tagger | None) -> Column:
    """Return the PII spans in each text, sorted by start and then kind, without a shuffle.

    Includes every span from ``find_pattern_spans``, flagged ``by_pattern``. The tagger scans the
    full text and adds spans of any length that contain an alphanumeric character outside those
    matches. Tagged spans must be valid for some kind, which excludes plain words and card numbers
    that fail the checksum.

    Null or empty text has no spans, long text is never truncated, and empty input yields empty
    output. Rows are processed independently, so duplicates get the same spans and other columns are
    ignored.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        rows = [
            [span._asdict() | {"by_pattern": spans[span]} for span in sort_spans(spans)]
            for spans in _detect_spans(tagger, texts)
        ]
        return pa.array(rows, _SPANS_ARROW_TYPE)

    return map_texts(text, lambda: detect_batch, SPANS_TYPE)


def redact(text: Column | str, tagger: Tagger | None) -> Column:
    """Replace each PII span with a placeholder such as ``[EMAIL]``; overlapping spans share one.

    Spans are detected as in ``detect_pii_spans``. Null text becomes an empty string.
    """
    return map_texts(text, lambda: partial(_redact_batch, tagger), "string")


def _redact_batch(tagger: Tagger | None, texts: pa.Array) -> pa.Array:
    redacted = []
    for text, spans in zip(
        texts.to_pylist(), _detect_spans(tagger, texts), strict=True
    ):
        parts, cursor = [], 0
        for span in sort_spans(spans):
            if span.start >= cursor:
                parts += text[cursor : span.start], f"[{span.kind.upper()}]"
            cursor = max(cursor, span.end)
        redacted.append("".join(parts) + text[cursor:])
    return pa.array(redacted, pa.string())


def _detect_spans(tagger: Tagger | None, texts: pa.Array) -> list[dict[Span, bool]]:
    """Return one dict per text, mapping each span to whether a pattern matched it."""
    strings = texts.to_pylist()
    spans_by_row = [dict.fromkeys(find_pattern_spans(text), True) for text in strings]
    if tagger is None:
        return spans_by_row
    code_points, offsets = decode_code_points(texts)
    tags = tag_texts(tagger, encode_characters(code_points), offsets)
    for row in np.unique(
        np.searchsorted(offsets, np.flatnonzero(tags), side="right") - 1
    ):
        text, is_covered = strings[row], np.zeros(len(strings[row]), bool)
        for span in spans_by_row[row]:
            is_covered[span.start : span.end] = True
        for span in decode_tagged_spans(text, tags[offsets[row] : offsets[row + 1]]):
            uncovered_indices = span.start + np.flatnonzero(
                ~is_covered[span.start : span.end]
            )
            if any(text[i].isalnum() for i in uncovered_indices):
                spans_by_row[row][span] = False
    return spans_by_row


def encode_span_tags(kind: str, length: int) -> list[int]:
    """Return the BIO tag for each character of a span."""
    begin_tag = 1 + 2 * KINDS.index(kind)
    return [begin_tag, *[begin_tag + 1] * (length - 1)]


def decode_tagged_spans(text: str, tags: np.ndarray) -> Iterator[Span]:
    """Yield the valid spans in each run of tagged characters.

    Each run is split at its begin tags. As this can leave invalid spans, it is also parsed as a
    single value and as a delimited list. The first segmentation with the highest coverage is used.
    """

    def resolve_spans(bounds: Iterable[tuple[int, int]]) -> Iterator[Span]:
        for start, end in bounds:
            predicted_kind = KINDS[np.bincount((tags[start:end] - 1) // 2).argmax()]
            if kind := resolve_pii_kind(text[start:end], predicted_kind):
                yield Span(kind, start, end)

    def coverage(spans: list[Span]) -> int:
        return sum(sum(map(str.isalnum, text[span.start : span.end])) for span in spans)

    runs = np.flatnonzero(np.diff(tags > 0, prepend=False, append=False)).reshape(-1, 2)
    for start, end in runs.tolist():
        split_points = start + 1 + np.flatnonzero(tags[start + 1 : end] % 2)
        candidates = [pairwise([start, *split_points.tolist(), end]), [(start, end)]]
        candidates += (
            (m.span() for m in pattern.finditer(text, start, end))
            for pattern in _LIST_ITEM_PATTERNS
        )
        yield from max(
            (list(resolve_spans(candidate)) for candidate in candidates), key=coverage
        )
