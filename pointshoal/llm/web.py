"""Column expressions for parsing URLs and HTML. Each returns null if the input lacks the requested component."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_AUTHORITY_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?"
# Common second-level labels under country-code TLDs, as in example.co.uk.
_REGISTRY_LABELS = "ac|co|com|edu|gov|net|org"
# Comments and boilerplate elements to strip, and tags that produce a line break.
_HIDDEN_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
)
_LINE_BREAK_PATTERN = r"(?i)</?(?:p|br|div|li|tr|h[1-6]|title)\b[^<>]*>"


def _extract_or_null(value: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(value, pattern, 1), F.lit(""))


def extract_host(url: Column) -> Column:
    return F.lower(
        _extract_or_null(url, _AUTHORITY_PATTERN + r"([^/?#:\s]*[^/?#:\s.])")
    )


def extract_domain(host: Column) -> Column:
    """Return the registered domain, without subdomains."""
    return _extract_or_null(
        host, rf"(?:^|\.)([^.]+\.(?:(?:{_REGISTRY_LABELS})\.[a-z]{{2}}|[^.0-9][^.]*))$"
    )


def extract_tld(host: Column) -> Column:
    return _extract_or_null(host, r"\.([^.0-9][^.]*)$")


def extract_path_section(url: Column) -> Column:
    """Return the first directory in the URL path."""
    return _extract_or_null(url, _AUTHORITY_PATTERN + r"[^/?#]*/([^/?#]+)/")


def extract_declared_language(html: Column) -> Column:
    """Return the lowercase primary language subtag of the ``<html>`` element."""
    return F.lower(
        _extract_or_null(
            html, r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
        )
    )


def extract_visible_text(html: Column) -> Column:
    """Return the text with tags, character entities, comments, scripts, styles, navigation and footers removed."""
    with_line_breaks = F.regexp_replace(
        F.regexp_replace(html, _HIDDEN_CONTENT_PATTERN, " "), _LINE_BREAK_PATTERN, "\n"
    )
    plain_text = F.regexp_replace(
        F.regexp_replace(with_line_breaks, r"<[A-Za-z/!?][^<>]*>", ""),
        r"&#?\w{1,10};",
        " ",
    )
    return F.btrim(F.regexp_replace(plain_text, r"\n\s+", "\n"), F.lit(" \n"))
