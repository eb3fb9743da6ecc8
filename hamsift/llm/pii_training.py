"""Train the tagger for personal data from texts with labelled spans.

Tasks cut short snippets from the texts, and a bounded number of them is fitted. Each time that a
snippet is drawn, its spans get other digits and often another notation, or are swapped for a
harmless number, and some get another value right behind them. The tagger thus learns shapes instead
of values, tells neighbours apart, and finds what patterns miss.
"""

import re
import string
import zlib
from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.llm.frames import map_texts, sample_documents, text_or_empty
from hamsift.llm.pii import N_TAGS, encode_span_tags
from hamsift.llm.pii_patterns import KINDS, Span, shape_spans
from hamsift.llm.tagger import PADDING, Tagger, encode_characters, train_tagger

MAX_DOCUMENTS = 5_000
MAX_SNIPPETS = 20_000
TRAINING_STEPS = 600
# A leak costs more than a false alarm, so every character leans this much towards being tagged.
RECALL_BIAS = 0.3
BATCH_SIZE = 48
WINDOW_LENGTH = 96
CONTEXT_LENGTH = 96

# Notations in which # stands for a digit, ? for a hexadecimal one, ^ for a digit or capital, and ~
# for a word.
PII_TEMPLATES = {
    "email": (
        "~@~.com",
        "~.~@~.~.org",
        "~_~##@~.de",
        "~[at]~.com",
        "~.~(at)~.net",
        "~ [at] ~.org",
    ),
    "ip": ("1##.1##.#.##", "##.#.#.1##", "1##[.]##[.]#[.]##"),
    "card": (
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#" * 15,
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+## ## #### ####",
        "0### #######",
    ),
    "secret": ("AKIA" + "^" * 16, "?" * 20, "?" * 32, "?" * 40),
}
NON_PII_TEMPLATES = (
    "#",
    "##",
    "###",
    "19##",
    "20##",
    "#####",
    "#.#",
    "##.##",
    "#.#.#",
    "#,###",
    "###,###",
    "$##.##",
    "##%",
    "(#)",
    "(20##)",
    "##:##",
    "20##-0#-1#",
    "##/##/20##",
    "19##-20##",
    "#, ##, ###",
    "~#",
    "~",
)

_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "?": string.digits + "abcdef",
    "^": string.digits + string.ascii_uppercase,
    "~": string.ascii_lowercase,
}
_PUNCTUATION_PAIRS = (
    ("", ","),
    ("", "."),
    ("", ";"),
    ("", "!"),
    ("(", ")"),
    ("<", ">"),
    ('"', '"'),
)
_LIST_SEPARATORS = (" ", " ", ", ", ", ", "; ", "\n", " / ")
_UNUSUAL_CHARS_PATTERN = re.compile(r"[0-9@=+|#*&!]|[A-Z]{4}")
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# Stretches of text with their tags: 0, or one more than the place of their kind in KINDS.
Snippet = list[tuple[str, int]]


def label_by_patterns(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``text`` and ``spans`` of a sample of documents, for corpora that nobody has labelled."""

    def label(texts: pa.Array) -> pa.Array:
        spans = map(shape_spans, texts.to_pylist())
        return pa.array(
            [[span._asdict() for span in row] for row in spans], _SPANS_ARROW_TYPE
        )

    spans = map_texts(
        "text", lambda: label, "array<struct<kind: string, start: long, end: long>>"
    )
    return sample_documents(docs, max_documents).select("text", spans.alias("spans"))


def train_pii_tagger(
    labelled: DataFrame,
    max_snippets: int = MAX_SNIPPETS,
    n_steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> Tagger | None:
    """Fit a tagger to ``text`` and ``spans`` (an array of ``kind``, ``start`` and ``end``).

    At most ``max_snippets`` snippets of a few hundred characters are used. Spans that are null,
    empty or of an unknown kind are ignored, and of overlapping ones the first counts. Without any
    span there is nothing to learn, and the result is None.
    """
    texts = labelled.select(text_or_empty("text").alias("text"), "spans")
    snippets = texts.mapInArrow(
        _extract_snippets, "texts array<string>, tags array<long>"
    ).distinct()
    rows = snippets.orderBy(F.xxhash64("texts"), "tags").take(max_snippets)
    with_spans = [list(zip(*row, strict=True)) for row in rows if any(row.tags)]
    without = [list(zip(*row, strict=True)) for row in rows if not any(row.tags)]
    if not with_spans:
        return None
    random = Random(seed)

    def draw_batch() -> tuple[np.ndarray, np.ndarray]:
        pools = random.choices(
            [with_spans, without or with_spans], [3, 1], k=BATCH_SIZE
        )
        windows = [_sample_window(random.choice(pool), random) for pool in pools]
        codes, tags = np.stack(windows, axis=2)
        return codes, tags

    tagger = train_tagger(draw_batch, N_TAGS, n_steps, seed)
    tagger.output_bias[0] -= RECALL_BIAS
    return tagger


def _extract_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Snippets around each span, around the first unusual character, and at an arbitrary place."""
    schema = pa.schema({"texts": pa.list_(pa.string()), "tags": pa.list_(pa.int64())})
    for batch in batches:
        snippets = []
        for text, labels in zip(
            batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True
        ):
            spans = _filter_valid_spans(labels or [], len(text))
            tags = np.zeros(len(text), np.int64)
            for span in reversed(spans):
                tags[span.start : span.end] = 1 + KINDS.index(span.kind)
            centres = [(span.start + span.end) // 2 for span in spans]
            centres += [zlib.crc32(text.encode()) % len(text)] if text else []
            centres += (
                [unusual.start()]
                if (unusual := _UNUSUAL_CHARS_PATTERN.search(text))
                else []
            )
            for centre in centres:
                around = slice(max(0, centre - CONTEXT_LENGTH), centre + CONTEXT_LENGTH)
                snippets.append(_segment_by_tag(text[around], tags[around]))
        yield pa.RecordBatch.from_pylist(snippets, schema)


def _filter_valid_spans(labels: list[dict | None], length: int) -> list[Span]:
    spans = [Span(*map(label.get, Span._fields)) for label in labels if label]
    known = [span for span in spans if span.kind in KINDS and None not in span]
    return [span for span in known if 0 <= span.start < span.end <= length]


def _segment_by_tag(text: str, tags: np.ndarray) -> dict[str, list]:
    bounds = np.flatnonzero(np.diff(tags, prepend=-1, append=-1))
    texts = [
        text[start:end] for start, end in zip(bounds[:-1], bounds[1:], strict=True)
    ]
    return {"texts": texts, "tags": tags[bounds[:-1]].tolist()}


def _sample_window(snippet: Snippet, random: Random) -> np.ndarray:
    """The character codes and the tags of a random window on a varied copy of the snippet."""
    varied = [
        stretch
        for text, tag in snippet
        for stretch in _augment_segment(text, tag, random)
    ]
    points = np.frombuffer(
        "".join(text for text, _ in varied).encode("utf-32-le"), "<u4"
    )
    tags = []
    for text, tag in varied:
        tags += encode_span_tags(KINDS[tag - 1], len(text)) if tag else [0] * len(text)

    margin = max(8, WINDOW_LENGTH - len(points))
    padded = np.zeros((2, len(points) + 2 * margin), np.uint8)
    padded[0] = PADDING
    padded[:, margin:-margin] = encode_characters(points), tags
    start = round(random.triangular(0, padded.shape[1] - WINDOW_LENGTH))
    return padded[:, start : start + WINDOW_LENGTH]


def _augment_segment(text: str, tag: int, random: Random) -> Snippet:
    if not tag:
        return [(text.upper() if random.random() < 0.1 else text, tag)]
    draw = random.random()
    if draw < 0.2:
        notation = random.choice(NON_PII_TEMPLATES)
        new_tag = 0
    elif draw < 0.65:
        new_tag = random.randint(1, len(KINDS))
        notation = random.choice(PII_TEMPLATES[KINDS[new_tag - 1]])
    else:
        notation, new_tag = re.sub("[0-9]", "#", text), tag

    def fill(mark: re.Match) -> str:
        length = random.randint(3, 8) if mark[0] == "~" else 1
        return "".join(random.choices(_PLACEHOLDER_ALPHABETS[mark[0]], k=length))

    before, after = (
        random.choice(_PUNCTUATION_PAIRS) if random.random() < 0.4 else ("", "")
    )
    varied = [(before, 0), (re.sub("[#?^~]", fill, notation), new_tag), (after, 0)]
    if random.random() < 0.3:
        varied += [
            (random.choice(_LIST_SEPARATORS), 0),
            *_augment_segment(text, tag, random),
        ]
    return varied
