"""Search terms: id detection and literal-or-wildcard text patterns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Identifier shapes: CVE-yyyy-n{4,7} and CWE-n{1,6}; the longest digit run wins.
CVE_ID_PATTERN = r"CVE-\d{4}-\d{4,7}"
CWE_ID_PATTERN = r"CWE-\d{1,6}"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalise_term(col: Column) -> Column:
    """Surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(col, _EDGE_SPACE, ""))


def extract_id(norm: Column, pattern: str) -> Column:
    """First match of an id pattern in a normalised term, null when none."""
    found = F.regexp_extract(norm, pattern, 0)
    return F.when(found != "", found)


def classify(term: Column) -> tuple[Column, Column]:
    """(kind, id) for a search term: 'cve', 'cwe' or 'text'."""
    norm = normalise_term(term)
    cve = extract_id(norm, CVE_ID_PATTERN)
    cwe = extract_id(norm, CWE_ID_PATTERN)
    kind = F.when(cve.isNotNull(), "cve").when(cwe.isNotNull(), "cwe").otherwise("text")
    ident = F.when(cve.isNotNull(), cve).otherwise(cwe)
    return kind, ident


def normalise_keyword(keyword: str) -> str:
    return keyword.strip().upper()


def keyword_id(keyword: str, pattern: str) -> str | None:
    """Driver-side twin of :func:`extract_id` for a scalar search parameter."""
    m = re.search(pattern.replace(r"\d", "[0-9]"), normalise_keyword(keyword))
    return m.group(0) if m else None


def like_to_regex(keyword: str, anchored: bool = False) -> str:
    """A LIKE keyword as a Java regex: % is any run, _ any one character,
    everything else (backslash included) is literal; '.' also matches line breaks.
    """
    out = []
    for ch in keyword:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch.isascii() and not ch.isalnum() and not ch.isspace():
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "(?s)" + ("^" if anchored else "") + "".join(out)


def contains_like(col: Column, keyword: str) -> Column:
    """lower(col) contains lower(keyword), with LIKE wildcards, as a JVM regex filter."""
    return F.coalesce(F.lower(col).rlike(like_to_regex(keyword.lower())), F.lit(False))


def starts_with_ci(col: Column, prefix: Column) -> Column:
    """Literal, case-insensitive prefix test (no wildcards)."""
    return F.startswith(F.lower(col), F.lower(prefix))
