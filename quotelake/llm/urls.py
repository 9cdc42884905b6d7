"""Column expressions for parsing and canonicalising URLs. They never raise, even on malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_sort,
    char,
    coalesce,
    concat,
    concat_ws,
    conv,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
)

from quotelake.llm.columns import let

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for referral tracking.
TRACKING_PARAM_PATTERN = r"\A(?:utm_[a-z]+|fbclid|gclid|msclkid|ref)(?:=|\z)"
UNRESERVED_CHAR_PATTERN = r"\A[A-Za-z0-9._~-]\z"


def lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``, or empty if absent."""
    return lower_ascii(_extract_url_part(url, 1))


def path(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``, or empty if absent."""
    return _extract_url_part(url, 2)


def canonical(url: Column) -> Column:
    """Return the canonical URL as ``//host/path?query``, or null if the URL has no host.

    Strips the scheme, user info, default port, ``www.``, fragment, tracking parameters, and empty and dot
    segments. Decodes percent-encoded unreserved characters and sorts the remaining query parameters.
    """
    authority = regexp_replace(
        host(url), r"\A(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z", ""
    )
    segments = let(
        F.filter(
            split(_normalise_percent_encoding(path(url)), "/"),
            lambda segment: ~segment.isin("", "."),
        ),
        _resolve_dot_segments,
    )
    parameters = F.filter(
        split(_normalise_percent_encoding(_extract_url_part(url, 3)), "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(array_sort(parameters), "&"), lit(""))
    base_url = concat(lit("//"), authority, lit("/"), array_join(segments, "/"))
    return when(authority != "", concat_ws("?", base_url, query))


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, URL_PARTS_PATTERN, group_index), lit(""))


def _resolve_dot_segments(steps: Column) -> Column:
    """Remove each ``..`` path segment together with the segment before it."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    resolved = aggregate(steps, array().cast("array<string>"), apply_segment)
    return when(array_contains(steps, ".."), resolved).otherwise(steps)


def _normalise_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters in ``text`` and uppercase the remaining escapes."""

    def normalise_escape(part: Column) -> Column:
        decoded = char(conv(substring(part, 2, 2), 16, 10).cast("int"))
        escape = when(decoded.rlike(UNRESERVED_CHAR_PATTERN), decoded).otherwise(
            upper(substring(part, 1, 3))
        )
        return when(
            part.rlike(r"\A%\p{XDigit}{2}"), concat(escape, substr(part, lit(4)))
        ).otherwise(part)

    return array_join(transform(split(text, "(?=%)"), normalise_escape), "")
