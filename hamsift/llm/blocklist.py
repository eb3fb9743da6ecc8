"""Build a URL blocklist from a crawl, used to exclude unwanted pages under any URL variant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.llm.url_filter import url_host

# Hostnames containing an advertising, gambling, pharmacy spam or adult content keyword.
UNWANTED_HOST = r"(?:^|[.-])(?:ads|adult|bets|casino|pills|spam)[.-]"
# Pages that opt out via a robots meta tag, or that expose an access key or other credential.
UNWANTED_CONTENT = (
    r'<meta name="robots" content="[^"<]*no(?:ai|index)'
    r"|AKIA[0-9A-Z]{16}"
    r'|(?:key|password|secret|token) ?= ?(?:"|&quot;)[A-Za-z0-9+/_-]{12}'
)

_LINK_PATTERN = r'<a\s[^<>]*?href="([^"#<]+)'


def build_blocklist(
    pages: DataFrame,
    host_pattern: str = UNWANTED_HOST,
    content_pattern: str = UNWANTED_CONTENT,
) -> DataFrame:
    """Return the ``url`` of pages whose host or ``html`` matches, and of links on matching hosts.

    Pages are scanned in full, in one pass with no shuffle. Nulls never match, and URLs are not
    deduplicated. Other columns are ignored, and empty input returns an empty result.
    """
    url = F.col("url")
    is_on_unwanted_host = url_host(F.col("url")).rlike(host_pattern)
    links = F.transform(
        F.regexp_extract_all("html", F.lit(_LINK_PATTERN), 1),
        lambda href: resolve_url(url, href),
    )
    blocked_links = F.coalesce(F.when(is_on_unwanted_host, links), F.array())
    blocked_pages = pages.filter(
        is_on_unwanted_host | F.col("html").rlike(content_pattern)
    )
    return blocked_pages.select(
        F.explode(F.array_append(blocked_links, url)).alias("url")
    ).dropna()


def resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url``, returning null for schemes such as ``mailto:``."""

    def prepend_base(prefix_pattern: str, separator: str = "") -> Column:
        return F.concat(
            F.regexp_extract(base_url, prefix_pattern, 0), F.lit(separator), link
        )

    origin_pattern = r"\A.*?://[^/?#]*"
    return (
        F.when(
            link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"),
            F.when(link.contains("://"), link),
        )
        .when(link.startswith("//"), prepend_base(r"\A[^:]*:"))
        .when(link.startswith("/"), prepend_base(origin_pattern))
        .when(link.startswith("?"), prepend_base(r"\A[^?#]*"))
        .otherwise(prepend_base(rf"{origin_pattern}(?:[^?#]*(?=/))?", "/"))
    )
