"""Classify URLs using a small set of host and path rules and an arbitrarily large blocklist."""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.llm.bloom import MAX_BLOCKS, with_bloom_hits
from hamsift.llm.frames import salted_join
from hamsift.runtime import checkpoint

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_IGNORED_HOST_PARTS = r"\A(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z"
# Matches a percent sign unless it encodes an unreserved character (a letter, a digit or -._~).
_PRESERVED_PERCENT_SIGN = r"(?i)%(?!2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
_EMPTY_OR_DOT_SEGMENT = r"/\.?(?=/|\z)"
_TRACKING_OR_EMPTY_PARAMETER = r"\A(?:utm_|fbclid=|gclid=|\z)"


class UrlRule(NamedTuple):
    """An allow or block rule matching a host, including its subdomains, and a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, leading ``www.``, default port, trailing slash, fragment and
    tracking parameters, and sorts the remaining parameters. Decodes unreserved characters and
    resolves empty, ``.`` and ``..`` segments so that such variants cannot bypass a blocklist.
    """
    url = _decode_unreserved_characters(url)
    host = F.regexp_replace(url_host(url), _IGNORED_HOST_PARTS, "")
    parameters = F.filter(F.split(_part(url, 3), "&"), _should_keep_parameter)
    query = F.array_join(F.sort_array(parameters), "&")
    path = _remove_dot_segments(url_path(url))
    return F.concat(F.nullif(host, F.lit("")), path, F.lit("?"), query)


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    id_column: str = "page_id",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for each page's ``url``.

    The longest matching rule applies, with ties broken by rule order. If none matches, a page is
    blocked if its canonical URL equals that of a ``url`` in ``blocklist``. A broadcast Bloom filter
    rules out most pages map-side, so only its hits are shuffled to an exact hash join, salted by
    ``id_column``. The filter has at most ``max_blocks`` blocks of 64 bytes. Exceeding its capacity
    sends more false positives to the join but does not affect the verdicts.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed; such blocklist
    entries are ignored. Long URLs are compared in full, and duplicate rows are preserved. Existing
    columns with the four output names are replaced and all others kept. Either input may be empty.
    """
    url = F.col("url")
    blocked_urls = checkpoint(
        blocklist.select(canonical_url(url).alias("canonical")).dropna().distinct()
    )
    parsed = pages.select(
        F.struct("*").alias("page"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical"),
    ).withColumn("ruling", _match_longest_rule(rules))

    probed = with_bloom_hits(parsed, blocked_urls, "canonical", max_blocks)
    is_candidate = F.col("ruling").isNull() & F.col("is_hit")
    joined = salted_join(
        checkpoint(probed.filter(is_candidate)),
        blocked_urls.withColumn("by_list", F.lit("block")),
        "canonical",
        F.col("page")[id_column],
        "left",
    )
    classified = joined.unionByName(
        probed.filter(~is_candidate), allowMissingColumns=True
    )

    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("ruling.name"),
        "verdict": F.coalesce("ruling.verdict", "by_list", F.lit("allow")),
    }
    page_columns = {
        name: F.col("page")[name]
        for name in pages.columns
        if name.lower() not in new_columns
    }
    return classified.select(
        *(column.alias(name) for name, column in (page_columns | new_columns).items())
    )


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_QUERY, group)


def _decode_unreserved_characters(url: Column) -> Column:
    """Percent-decode unreserved characters, escaping other ``%`` and ``+`` to preserve them."""
    escaped = F.regexp_replace(url, _PRESERVED_PERCENT_SIGN, "%25")
    decoded = F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
    return F.when(url.contains("%"), decoded).otherwise(url)


def _remove_dot_segments(path: Column) -> Column:
    """Remove empty and ``.`` segments, then resolve ``..`` segments from right to left."""

    def make_state(tail: Column, n_to_skip: Column) -> Column:
        return F.struct(tail.alias("tail"), n_to_skip.alias("owed"))

    def prepend_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", make_state(acc.tail, acc.owed + 1))
            .when(acc.owed > 0, make_state(acc.tail, acc.owed - 1))
            .otherwise(make_state(F.concat(F.lit("/"), segment, acc.tail), acc.owed))
        )

    cleaned_path = F.regexp_replace(path, _EMPTY_OR_DOT_SEGMENT, "")
    reversed_segments = F.reverse(F.array_remove(F.split(cleaned_path, "/"), ""))
    resolved = F.aggregate(
        reversed_segments, make_state(F.lit(""), F.lit(0)), prepend_segment
    ).tail
    return F.when(path.contains("/.."), resolved).otherwise(cleaned_path)


def _should_keep_parameter(parameter: Column) -> Column:
    return ~parameter.rlike(_TRACKING_OR_EMPTY_PARAMETER)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
