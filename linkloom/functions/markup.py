"""Extract titles, tags and links from wiki markup.

Patterns use Java regex syntax, so a dot matches anything but LF, CR, U+0085, U+2028 and U+2029.
Null markup is treated as empty.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dump markup patterns: wiki links and the redirect directive.
LINK_PATTERN = r"\[\[.*?\]\]"
REDIRECT_PATTERN = r"(?i)#redirect *\[\["

# Characters stripped by trim(): the space and every control character below it.
WHITESPACE_CHARS = "".join(chr(code) for code in range(ord(" ") + 1))

# Matches a link, or the text after an unclosed "[[". Consuming that text keeps the scan
# linear; otherwise every subsequent "[[" in it would rescan to the end.
_LINK_OR_UNCLOSED_PATTERN = rf"({LINK_PATTERN})|\[\[.*"
# Same as above, but the capture group excludes the opening brackets. The literal prefix lets the
# regex engine skip text between links without trying both alternatives at every position.
_LINK_BODY_OR_UNCLOSED_PATTERN = r"\[\[(?:(.*?\]\])|.*)"

# Matches the first ``<tag>(.+?)</tag>``. If the first opening tag before a line separator is unclosed, so
# are all later ones, so the atomic group tries only the first and the scan stays linear.
_FIRST_ELEMENT_PATTERN = "(?m)^(?>.*?<{tag}>)(.+?)</{tag}>"


def trim(text: Column) -> Column:
    """Strip characters up to U+0020 from both ends. Spark's built-in ``trim`` does not strip tabs."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def extract_tag_value(markup: Column, tag: str) -> Column:
    """Return the raw content of the first ``<tag>`` element without attributes, or ``''`` if there is none."""
    pattern = _FIRST_ELEMENT_PATTERN.format(tag=re.escape(tag))
    return F.coalesce(F.regexp_extract(markup, pattern, 1), F.lit(""))


def page_title(line: Column) -> Column:
    """Extract the page title from a line. All untitled lines map to ``''``."""
    return trim(extract_tag_value(line, "title"))


def _extract_matches(line: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(line, F.lit("")), F.lit(pattern), 1)


def extract_link_matches(line: Column) -> Column:
    """Extract every ``[[...]]`` match in order, including brackets. Nested links are not supported."""
    return F.array_remove(_extract_matches(line, _LINK_OR_UNCLOSED_PATTERN), "")


def has_unclosed_link(line: Column) -> Column:
    """Check whether the line contains a ``[[`` outside any link match."""
    return F.array_contains(_extract_matches(line, _LINK_BODY_OR_UNCLOSED_PATTERN), "")


def split_on_links(line: Column) -> Column:
    """Split a line into link and text segments that concatenate back to the original line."""
    return F.regexp_extract_all(
        line, F.lit(rf"{_LINK_OR_UNCLOSED_PATTERN}|\[?[^\[]*"), 0
    )


def is_link(piece: Column) -> Column:
    """Check whether a segment from :func:`split_on_links` is a link match."""
    return piece.startswith("[[") & piece.endswith("]]")


def without_brackets(match: Column) -> Column:
    """Remove every ``[[``, then every ``]]``, from a link match."""
    return F.replace(F.replace(match, F.lit("[[")), F.lit("]]"))


def extract_link_target(match: Column) -> Column:
    """Return the target of a link match: null for ``[[]]``, but ``''`` for ``[[ ]]``."""
    return trim(F.nullif(without_brackets(match), F.lit("")))


def link_targets(line: Column) -> Column:
    """Extract a line's link targets in order, including duplicates and blank targets."""
    raw_targets = F.transform(
        _extract_matches(line, _LINK_BODY_OR_UNCLOSED_PATTERN), without_brackets
    )
    return F.transform(F.array_remove(raw_targets, ""), trim)


def drop_blank_targets(targets: Column) -> Column:
    """Remove null and blank entries from an array of targets."""
    return F.filter(targets, lambda target: target != "")


def words(text: Column) -> Column:
    """Tokenize text into distinct lowercase words, where a word is a sequence of letters."""
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
    return F.array_distinct(F.transform(tokens, F.lower))
