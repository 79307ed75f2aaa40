"""Column expressions that read wiki markup.

Every operator that looks at page text builds on these helpers, so the title,
link and name rules live in exactly one place.  All of them are built-in Spark
SQL expressions: they stay inside whole-stage code generation and never leave
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First <title>...</title> on a line: tags are case-sensitive, take no
# attributes, and the body may span line breaks.
TITLE_PATTERN = r"(?s)<title>(.*?)</title>"
# Opening and closing title tags left inside a matched title body.
TITLE_TAG_PATTERN = r"</?title>"
# Shortest [[...]] link; '.' also matches line breaks.
LINK_PATTERN = r"(?s)\[\[(.*?)\]\]"
# Control characters and space, U+0000 to U+0020, which a title or link loses
# at both ends.
EDGE_BLANKS_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
# First <timestamp>...</timestamp> of a revision and first <id>...</id> of a page.
TIMESTAMP_PATTERN = r"(?s)<timestamp>(.*?)</timestamp>"
ID_PATTERN = r"(?s)<id>(.*?)</id>"
# A decimal number as a rank field may print it: optional sign, digits with an
# optional fraction, optional exponent.  NaN and Infinity do not qualify.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Characters that cannot be stored in one field of a tab-separated text line.
UNSAFE_TEXT_PATTERN = r"[\t\r\n]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove U+0000..U+0020 from both ends, like ``java.lang.String.trim``.

    Spark's one-argument ``trim`` only removes spaces, so tabs and line breaks
    would survive it.
    """
    return F.regexp_replace(_col(c), EDGE_BLANKS_PATTERN, "")


def title_of(value: Column | str) -> Column:
    """Title of a dump line: null without a title tag, '' when it is blank."""
    v = _col(value)
    body = F.regexp_extract(v, TITLE_PATTERN, 1)
    return F.when(
        v.rlike(TITLE_PATTERN),
        strip_blanks(F.regexp_replace(body, TITLE_TAG_PATTERN, "")),
    )


def raw_links_of(value: Column | str) -> Column:
    """Array of raw link bodies, left to right, shortest non-overlapping matches."""
    return F.regexp_extract_all(_col(value), F.lit(LINK_PATTERN), 1)


def clean_link(raw: Column | str) -> Column:
    """Link target from a raw link body.

    Every square bracket goes, the ends are stripped, and the text is cut
    before the first pipe.  Nothing is stripped after the cut, so 'B |x' gives
    'B '.  An empty result means there is no link.
    """
    return F.substring_index(strip_blanks(F.translate(_col(raw), "[]", "")), "|", 1)


def links_of(value: Column | str) -> Column:
    """Array of cleaned, non-empty link targets of a line, in line order."""
    return F.filter(
        F.transform(raw_links_of(value), clean_link),
        lambda t: t != F.lit(""),
    )


def is_unsafe_text(c: Column | str) -> Column:
    """True when the text holds a tab, carriage return or line feed."""
    return _col(c).rlike(UNSAFE_TEXT_PATTERN)


def revised_at_of(value: Column | str) -> Column:
    """Revision time of a dump line as a UTC timestamp; null if absent or bad."""
    v = _col(value)
    raw = F.regexp_extract(v, TIMESTAMP_PATTERN, 1)
    return F.when(
        v.rlike(TIMESTAMP_PATTERN),
        F.try_to_timestamp(raw, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")),
    )


def page_id_of(value: Column | str) -> Column:
    """First ``<id>`` of a dump line as a 64-bit integer; null if absent or bad."""
    v = _col(value)
    raw = F.regexp_extract(v, ID_PATTERN, 1)
    return F.when(v.rlike(ID_PATTERN) & raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast("bigint"))


def namespace_of(target: Column | str) -> Column:
    """Namespace prefix of a link target such as 'File' or 'Category'.

    The text before the first ':' counts as a namespace when it is non-empty
    and holds no space; otherwise the link is a plain one and this gives ''.
    """
    t = _col(target)
    prefix = F.substring_index(t, ":", 1)
    return F.when(
        (F.instr(t, ":") > 1) & ~prefix.contains(" "), prefix
    ).otherwise(F.lit(""))


def variant_key(name: Column | str) -> Column:
    """Folding key that groups names differing only by case, '_' or spacing.

    Lower-cases with Spark's locale-independent full mapping, turns '_' into a
    space, collapses runs of U+0000..U+0020 into one space and strips the ends.
    """
    lowered = F.lower(_col(name))
    spaced = F.regexp_replace(F.translate(lowered, "_", " "), r"[\x00-\x20]+", " ")
    return strip_blanks(spaced)


def is_decimal(c: Column | str) -> Column:
    """True for text that is a finite decimal number."""
    return _col(c).rlike(DECIMAL_PATTERN)
