"""Anchor extraction from raw HTML with regular expressions, as native expressions.

This is a narrow, predictable reader rather than an HTML parser: comments, scripts and
styles are cut out first (an unclosed one runs to the end of the page), then every
``<a ... href=...>`` tag gives its attribute value in document order.  Tag and attribute
names ignore case, and quoted attribute values may hold any character, ``>`` included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markup whose content is never a link: comments, scripts and styles.
HIDDEN_MARKUP = (r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)"
                 r"|<style\b.*?(?:</style\s*>|\z)")

# An anchor tag's href value: double-quoted, single-quoted or bare.  Earlier attributes are
# skipped whole, so a ">" inside a quoted value does not end the tag.  Space between
# attributes is optional.  The runs are possessive: they never backtrack, and a value of any
# length is read in a loop.
ANCHOR_HREF = (r"""(?is)<a\s++(?:(?:[^\s>"'=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"']++))?+"""
               r"""|"[^"]*+"|'[^']*+'|=)\s*+)*?"""
               r"""href\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>"']++)""")

# The character references decoded in an href, in decoding order (the ampersand last, so
# that "&amp;lt;" becomes "&lt;").
ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))


def anchor_hrefs(html: Column) -> Column:
    """Array of raw href values (quotes included) in document order."""
    visible = F.regexp_replace(html, HIDDEN_MARKUP, " ")
    return F.regexp_extract_all(visible, F.lit(ANCHOR_HREF), 1)


def clean_href(raw: Column) -> Column:
    """Strip surrounding quotes and decode the basic character references."""
    quoted = raw.startswith('"') | raw.startswith("'")
    unq = F.when(quoted, F.substring(raw, F.lit(2), F.length(raw) - 2)).otherwise(raw)
    for entity, char in ENTITIES:
        unq = F.replace(unq, F.lit(entity), F.lit(char))
    return unq
