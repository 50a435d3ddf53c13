"""HTML stripping and tokenisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HTML_TAG_PATTERN = r"<[^<>]*>"
# Index terms: two or more letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Word tokens keep their apostrophes so that negations such as "didn't" can be detected.
WORD_PATTERN = r"[\p{L}\p{N}']+"


def strip_html(html: Column | str) -> Column:
    """Remove HTML tags, leaving entities and unmatched angle brackets unchanged."""
    return F.regexp_replace(html, HTML_TAG_PATTERN, "")


def tokens(html: Column | str, pattern: str) -> Column:
    """Strip tags, lower-case the text and return all matches of `pattern` in order. Null gives an empty array."""
    text = F.lower(strip_html(F.coalesce(html, F.lit(""))))
    return F.regexp_extract_all(text, F.lit(pattern), 0)
