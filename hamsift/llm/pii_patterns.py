"""Regex-based detection of PII and secrets that runs in linear time in the text length."""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind prevents retrying a failed match at every digit of the same run.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Loose checks for email and IP addresses in any format, including obfuscated ones.
_AT_SIGN = re.compile(r"\w ?(?:@|[(\[]at[)\]]| at ) ?\w")
_ADDRESS_PARTS = re.compile(r"[0-9](?:\[?\.\]?[0-9]{1,3}){3}|(?::[0-9a-fA-F]{0,4}){3}")
# Card-length numbers, AWS access key ids and credential assignments.
_VALUE_PATTERNS = (
    ("card", re.compile(r"\b([0-9]{13,19})\b")),
    ("secret", re.compile(r"(AKIA[0-9A-Z]{16})\b")),
    (
        "secret",
        re.compile(r"""(?:key|password|secret|token) ?[=:] ?["']?([\w+/-]{12,})"""),
    ),
)


class Span(NamedTuple):
    """A PII span with zero-based code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost, non-overlapping matches for each of the ``PATTERN_KINDS``.

    IP octets must be at most 255, card numbers need 12 to 19 digits that pass the Luhn check, and
    phone numbers need 9 to 15 digits. Substrings of an invalid match are not retried. Spans of
    different kinds may overlap.
    """
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        checks = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in checks:
            spans += (
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            )
    return sort_spans(spans)


def shape_spans(text: str) -> list[Span]:
    """Return spans formatted like PII or secrets. A tagger can learn formats but not checksums."""
    candidates = (
        Span(kind, *m.span(1))
        for kind, pattern in _VALUE_PATTERNS
        for m in pattern.finditer(text)
    )
    return sort_spans({*find_pattern_spans(text), *candidates})


def resolve_pii_kind(value: str, predicted_kind: str) -> str | None:
    """Return the first kind that ``value`` is valid for, preferring ``predicted_kind``, or None."""
    is_number = not any(map(str.isalpha, value))
    is_valid = {
        "email": _AT_SIGN.search(value),
        "ip": _ADDRESS_PARTS.search(value),
        "card": _is_card(value) and (is_number or predicted_kind == "card"),
        "phone": _is_phone(value) and (is_number or predicted_kind == "phone"),
        "secret": _extract_digits(value)
        and (not is_number or predicted_kind == "secret"),
    }
    return next(filter(is_valid.get, (predicted_kind, *KINDS)), None)


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, matching the domain first to avoid backtracking on long words."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        prefix = text[cursor : domain.start()]
        start = cursor + len(prefix.rstrip(_LOCAL_PART_CHARACTERS))
        if start < domain.start():
            yield Span("email", start, domain.end())
            cursor = domain.end()
        else:
            cursor = domain.start()


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character in string.digits]


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15
