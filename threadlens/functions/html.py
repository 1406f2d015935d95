"""Markup helpers: entity decoding and visible text, all as JVM-side column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character reference: named, decimal or hexadecimal.
REFERENCE = r"&(?:[A-Za-z][A-Za-z0-9]*|#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6});"
# Every named reference of the HTML standard. The usual ones come first, because lookups read in order.
USUAL_NAMES = ["amp;", "quot;", "lt;", "gt;", "nbsp;", "middot;", "apos;"]
NAMES = json.dumps({f"&{name}": html5[name] for name in [*USUAL_NAMES, *html5] if name.endswith(";")})


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _hex_byte(x: Column) -> Column:
    return F.lpad(F.hex(x), 2, "0")


def code_point_to_char(cp: Column) -> Column:
    """The character for a Unicode code point, built as UTF-8 bytes; invalid points give U+FFFD."""
    cp = F.when((cp <= 0) | (cp > 0x10FFFF) | cp.between(0xD800, 0xDFFF), F.lit(0xFFFD)).otherwise(cp)

    def cont(shift: int) -> Column:
        return _hex_byte(F.shiftright(cp, shift).bitwiseAND(0x3F).bitwiseOR(0x80))

    one = _hex_byte(cp)
    two = F.concat(_hex_byte(F.shiftright(cp, 6).bitwiseOR(0xC0)), cont(0))
    three = F.concat(_hex_byte(F.shiftright(cp, 12).bitwiseOR(0xE0)), cont(6), cont(0))
    four = F.concat(_hex_byte(F.shiftright(cp, 18).bitwiseOR(0xF0)), cont(12), cont(6), cont(0))
    hexed = (F.when(cp < 0x80, one).when(cp < 0x800, two).when(cp < 0x10000, three).otherwise(four))
    return F.decode(F.unhex(hexed), "UTF-8")


def _numeric_entity_value(ref: Column) -> Column:
    body = F.regexp_extract(ref, r"&#([xX]?)([0-9a-fA-F]+);", 2)
    is_hex = F.regexp_extract(ref, r"&#([xX]?)", 1) != ""
    return F.when(is_hex, F.conv(body, 16, 10)).otherwise(body).cast("long")


def decode_entities(text: Column) -> Column:
    """Decode every named and numeric character reference once, from left to right; unknown names stay."""
    names = F.from_json(F.lit(NAMES), "map<string,string>")

    def character(ref: Column) -> Column:
        return (F.when(ref.startswith("&#"), code_point_to_char(_numeric_entity_value(ref)))
                .otherwise(F.coalesce(F.element_at(names, ref), ref)))

    def decoded(whole: Column) -> Column:
        parts = F.zip_with(F.split(whole, REFERENCE, -1), F.regexp_extract_all(whole, F.lit(REFERENCE), 0),
                           lambda before, ref: F.concat(before, F.when(ref.isNull(), "").otherwise(character(ref))))
        return F.when(whole.contains("&"), F.array_join(parts, "")).otherwise(whole)

    return once(text, decoded)


def trim_space(text: Column) -> Column:
    """Trim whitespace (space, tab, line breaks, form feed) from both ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def visible_text(fragment: Column) -> Column:
    """Visible text of a markup fragment: ``<br>`` becomes a line break, other tags go,
    entities are decoded and the ends are trimmed."""
    no_br = F.regexp_replace(fragment, r"(?i)<br\b[^>]*>", "\n")
    no_tags = F.regexp_replace(no_br, r"<[a-zA-Z/!][^>]*>", "")
    return trim_space(decode_entities(no_tags))


def attribute(tag: Column, name: str) -> Column:
    """Value of attribute ``name`` in one start tag, as written; NULL when absent."""
    pattern = rf"""(?is)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
    found = F.regexp_extract_all(tag, F.lit(pattern), 0)
    first = F.get(found, 0)
    value = F.coalesce(
        F.nullif(F.regexp_extract(first, pattern, 1), F.lit("")),
        F.nullif(F.regexp_extract(first, pattern, 2), F.lit("")),
        F.nullif(F.regexp_extract(first, pattern, 3), F.lit("")),
    )
    # An attribute written as name="" is present and empty.
    present_empty = first.rlike(rf"""(?is)\s{name}\s*=\s*(?:""|'')""")
    return F.when(first.isNull(), F.lit(None)).when(present_empty, F.lit("")).otherwise(value)


def has_class(tag: Column, token: str) -> Column:
    """True when the tag's class attribute, split on whitespace, holds ``token`` exactly."""
    classes = F.split(trim_space(F.coalesce(attribute(tag, "class"), F.lit(""))), r"\s+")
    return F.array_contains(classes, token)
