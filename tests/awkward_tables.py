"""Small test tables covering edge cases. All texts, addresses and malformed lines are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Start of the hour skipped by daylight saving time in the test session's time zone.
START_TIME = datetime(2025, 3, 9, 2)
MICROSECOND = timedelta(microseconds=1)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "   ",
    "...",
    " a  b ",
    "free " * 140,
    "FREE free! Free",
    "\N{BYTE ORDER MARK}win",
    "hi\r",
    "\x01 \x02win\x03 \x04",
    "a\N{NO-BREAK SPACE}b",
    "see WWW.Example.COM or https://www.example.co.uk/x",
    "ab@x.com\N{LINE SEPARATOR}cd@y.de\nef@z.uk end",
    "x" * 600 + "@example.org",
    "1&amp;2 &AMP; &amp;lt; £5 $$",
    "ok :D :-) at 10:30 (18)",
    "50pé 50p 7pm",
    'she said ""hi"" \\',
    "ÜBER ｆｒｅｅ 😀 café",
    "tab\tinside",
]
EDGE_CASE_LABELS = ["Ham", "ham ", "SPAM", "", None]

EDGE_CASE_LINES = [
    "\N{BYTE ORDER MARK}ham\tfirst",
    "",
    "\t",
    "\t\t",
    "onlyone",
    "ham\t",
    "\ttext",
    "ham\ta\t",
    "ham\ta\tb",
    " ham \t padded ",
    'ham\t"open',
    'spam\t"a\tb"',
    '"ham\tall quoted"',
    '"ham"\t"say ""hi"""',
    'ham\t""',
    'ham\t""""',
    'ham\tmid"dle\tquo"te',
    'ham\t"a" and "b"',
    'ham\t"back\\"',
    "ham\t" + "free " * 140,
]

MALFORMED_VECTORS = [None, "", "NA", "[1.0, 0.0]", "1.0,0.0", "1.0, ", "1.0, 0.0\n"]
EDGE_CASE_VECTORS = [*MALFORMED_VECTORS, "1", "-0.0, 1.0E0, -2E-1"]

MALFORMED_DUMP_LINES = [
    "",
    " ",
    "null",
    "connection lost",
    '{"_id":{"$oid":"d1"},"label":"ham"',
    '{"label":"ham"}',
    '{"_id":"d1"}',
    '{"_id":{"$oid":7}}',
    '{"_id":{"$oid":null}}',
    '{"_id":{"$oid":{"a":"b"}}}',
    "{'_id':{'$oid':'d1'}}",
    '[{"_id":{"$oid":"d1"}}]',
    '{"_id":{"$oid":"d1"}} and more',
    '{"_id":{"$oid":"d1"}}{"_id":{"$oid":"d2"}}',
    '{"_id":{"$oid":"d1"}},{"_id":{"$oid":"d2"}}',
    '{"_id":{"$oid":"d1"}}]}',
    '{"_id":{"$oid":"d1"},"label":"bad \\x escape"}',
]

HAM_WORDS = ["see", "you", "ok", "at", "home", "😀", "ｆｒｅｅ"]
SPAM_WORDS = ["free", "win", "£9", "you", "NOW"]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    documents = _make_documents(rng)
    deliveries = _deliveries(rng)
    tables = {
        "labeled_sms": _make_labeled_messages(rng),
        "corpus_lines": _make_corpus_lines(rng),
        "incoming_sms": deliveries,
        "label_reports": _make_reports(rng, deliveries),
        "stored_docs": documents,
        "doc_writes": _make_writes(rng),
        "collection_dump": _make_dump_lines(documents),
        "supplied_models": _make_rows(
            "model_name intercept active_from vector_weights",
            ("standard", -1.0, START_TIME + timedelta(hours=2), [1.0, None, -1.0]),
            ("Zeta", -0.5, START_TIME + timedelta(days=2), [0.5]),
            ("alpha", 0.25, START_TIME + timedelta(days=2), []),
            ("flat", 0.0, None, None),
        ),
        "model_weights": _make_rows(
            "model_name word weight",
            *(
                ("standard", word, 1.0)
                for word in ("free", "win", "now", "normalizednumber")
            ),
            ("standard", "", 1.5),
            ("standard", "see", -0.75),
            ("standard", "you", None),
            ("standard", "ok", 0.0),
            ("Zeta", "😀", 0.5),
            ("Zeta", "free", 8.0),
            ("alpha", "home", -2.0),
            ("retired", "free", 1.0),
        ),
        "word_lists": _make_rows(
            "list_name word",
            *(
                (name, word)
                for name in ("core", "wide")
                for word in (
                    "FREE",
                    "free",
                    "",
                    None,
                    "a b",
                    "😀",
                    "ｆｒｅｅ",
                    "Über",
                    "zzz",
                    "a",
                )
            ),
            ("draft", None),
        ),
        "rewrite_rules": _make_rows(
            "rule_name regex replacement",
            ("pence", r"([0-9]+)p\b", "$1 pence"),
            ("times_ten", "([0-9])(pm)?", "$10$2"),
            ("inner_e", r"\Be", ""),
            ("backslash_b", r"\\b?", "/"),
            ("never", "telefax", "fax"),
        ),
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")


def _make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _make_message(rng: random.Random) -> tuple[str, str]:
    label = "spam" if rng.random() < 0.3 else "ham"
    label_words, noise_words = (
        (SPAM_WORDS, HAM_WORDS) if label == "spam" else (HAM_WORDS, SPAM_WORDS)
    )
    return label, " ".join(
        rng.choices(label_words * 4 + noise_words, k=rng.randint(1, 9))
    )


def _make_labeled_messages(rng: random.Random) -> list[dict]:
    messages = [_make_message(rng) for _ in range(450)] + [("ham", "?!")] * 140
    messages += [
        (rng.choice(["ham", *EDGE_CASE_LABELS]), text)
        for text in [None, *EDGE_CASE_TEXTS] * 2
    ]
    feeds = ["a", "A", "", None]
    rows = [(i - 5, rng.choice(feeds), *row) for i, row in enumerate(messages)]
    return _make_rows(
        "sms_id feed label sms_text", *rows, (2**62, "spam_only", "spam", "win")
    )


def _make_corpus_lines(rng: random.Random) -> list[dict]:
    lines = (
        EDGE_CASE_LINES * 2
        + ["\t".join(_make_message(rng)) for _ in range(450)]
        + ["ham\t?"] * 140
    )
    files = ["a.tsv", "a.tsv", "A.tsv", "", "x/y=z.tsv"]
    rows = [(i, rng.choice(files), line) for i, line in enumerate(lines)]
    return _make_rows(
        "line_id file_name raw_line", *rows, (-1, "only_bad.tsv", "no tab")
    )


def _deliveries(rng: random.Random) -> list[dict]:
    messages = []
    for text in [None, *EDGE_CASE_TEXTS, *(_make_message(rng)[1] for _ in range(400))]:
        received_at = START_TIME + timedelta(
            rng.choice([0, 2, 3, 9]), minutes=rng.randrange(300)
        )
        delay = rng.choice(
            [timedelta(0), timedelta(hours=1), timedelta(hours=1) + MICROSECOND]
        )
        sent_at = rng.choice([received_at - delay] * 8 + [received_at + delay, None])
        messages.append(
            (rng.choice(["bulk", "bulk", "Bulk", "", None]), sent_at, received_at, text)
        )
    # Messages exactly ten minutes apart share a burst; one extra microsecond starts a new burst.
    for i in range(11):
        sent_at = START_TIME + i * timedelta(minutes=10) + (i >= 6) * MICROSECOND
        messages.append(
            ("metronome", sent_at, START_TIME + timedelta(hours=2), "win free")
        )
    messages.append(("silent", None, START_TIME + timedelta(days=5), None))

    rows = [(2**60 + i, *message) for i, message in enumerate(messages)]
    rows += rng.choices(rows, k=40) + [rows[-2]] * 200
    rng.shuffle(rows)
    return _make_rows("msg_id sender sent_at received_at sms_text", *rows)


def _make_reports(rng: random.Random, deliveries: list[dict]) -> list[dict]:
    day = timedelta(days=1)
    rows = [(-1, None, START_TIME, "spam"), (-2, 404, START_TIME, "ham")]
    for i, message in enumerate(rng.choices(deliveries, k=300)):
        delay = rng.choice(
            [-MICROSECOND, timedelta(0), day / 2, day, day + MICROSECOND]
        )
        label = rng.choice(["ham", "spam"] * 5 + EDGE_CASE_LABELS)
        rows.append((i, message["msg_id"], message["received_at"] + delay, label))
    rows += rng.choices(rows, k=40)
    rng.shuffle(rows)
    return _make_rows("report_id msg_id reported_at label", *rows)


def _make_document(rng: random.Random, doc_id: str, vector: str | None) -> dict:
    return {
        "_id": doc_id,
        "label": rng.choice(["ham", *EDGE_CASE_LABELS]),
        "original_text": rng.choice([None, None, *EDGE_CASE_TEXTS]),
        "cleaned_text": rng.choice([None, "", "OLD"]),
        "tf_vector": vector,
    }


def _make_documents(rng: random.Random) -> list[dict]:
    vectors = [
        *EDGE_CASE_VECTORS,
        "0.0, 0.0, 0.0",
        "1.0, 5.0, 0.0",
        "2.0, 0.0, 0.0",
    ] * 3
    return [_make_document(rng, f"d{i}", vector) for i, vector in enumerate(vectors)]


def _make_writes(rng: random.Random) -> list[dict]:
    doc_ids = ["d0"] * 4 + ["d1", "d2", "D2", "new", ""]
    writes = [
        {"write_id": i - 9, "written_at": START_TIME + rng.randrange(3) * MICROSECOND}
        | _make_document(rng, rng.choice(doc_ids), rng.choice(EDGE_CASE_VECTORS))
        for i in range(60)
    ]
    writes += rng.choices(writes, k=10)
    rng.shuffle(writes)
    return writes


def _make_dump_lines(documents: list[dict]) -> list[dict]:
    dump_docs = [
        *documents[:8],
        documents[0],
        documents[1] | {"label": "other"},
        documents[2] | {"tf_vector": None},
        documents[2] | {"original_text": "other", "extra": {"label": "nested"}},
        documents[4]
        | {"a/b~": [[], {}, None, True, -1.5e30, 7, ["", {"": "é"}]], "7": "x"},
        documents[12] | {"tf_vector": "was null"},
        *[documents[3] | {"_id": "unknown"}] * 2,
    ]
    lines = [json.dumps(doc | {"_id": {"$oid": doc["_id"]}}) for doc in dump_docs]
    lines += [
        ' { "label" : "x" , "_id" : { "v" : 1, "$oid" : "" } } ',
        *MALFORMED_DUMP_LINES,
    ]
    return _make_rows("dump_line_id doc_json", *enumerate(lines))
