"""Extract tables, rows and cells from HTML.

The regexes consume a page one token at a time (text, comment, script or tag), so tag-like text in
comments, scripts and attribute values never matches. Possessive quantifiers keep matching linear in
page size and prevent stack overflows. Only character entities are decoded in Python.
"""

from __future__ import annotations

import html
import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from minutebars.session import register_module_by_value

register_module_by_value(__name__)

_TAG_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+{_ATTRIBUTE_VALUE})?+"
_REST_OF_TAG = rf"(?:[^>=]++|{_ATTRIBUTE_VALUE})*+(?:>|\z)"

# Matches the markup after an opening "<": a comment, script, style, tag or declaration.
_MARKUP = "|".join(
    [
        r"!--.*?(?:-->|\z)",
        rf"script{_TAG_NAME_END}.*?(?:</script{_TAG_NAME_END}{_REST_OF_TAG}|\z)",
        rf"style{_TAG_NAME_END}.*?(?:</style{_TAG_NAME_END}{_REST_OF_TAG}|\z)",
        rf"/?[a-z]{_REST_OF_TAG}",
        r"[!?][^>]*+>?",
    ]
)


def _skip_to_tag_pattern(tag: str) -> str:
    return rf"(?:[^<]++|<(?!{tag})(?:{_MARKUP})?+)*+"


def extract_first_table(page: Column, table_class: str) -> Column:
    """Return the inner HTML of the first table with class exactly ``table_class``, or ``""``."""
    escaped_class = re.escape(table_class)
    value_patterns = [f'"{escaped_class}"', f"'{escaped_class}'"]
    if not re.search(r"\s", table_class):
        value_patterns.append(rf"{escaped_class}(?=[\s>])")
    class_attr = r"[\s/]*+class\s*+=\s*+"
    has_class = rf"(?=(?:(?!{class_attr}){_ATTRIBUTE})*+{class_attr}(?-i:{'|'.join(value_patterns)}))"
    opening = f"table{_TAG_NAME_END}{has_class}"
    closing = f"/table{_TAG_NAME_END}"
    pattern = rf"(?is)\A{_skip_to_tag_pattern(opening)}<{opening}{_REST_OF_TAG}({_skip_to_tag_pattern(closing)})"
    return F.regexp_extract(page, pattern, 1)


def extract_table_rows(table: Column) -> Column:
    """Return an array with the normalized markup of each ``tr``, for ``extract_cell_texts``.

    Row and cell tags are replaced with markers such as ``<xtd>`` and ``<x/td>``, and all other
    markup with ``<x>``. Text cannot collide with a marker, since it would have parsed as a tag.
    """
    markup_pattern = rf"(?is)<(?:(/?t[rdh]){_TAG_NAME_END}{_REST_OF_TAG}|{_MARKUP})"
    normalized = F.regexp_replace(table, markup_pattern, "<x$1>")
    return F.regexp_extract_all(
        normalized, F.lit(r"(?i)<xtr>((?:[^<]++|<(?!x/?tr>))*+)"), 1
    )


def extract_cell_texts(row: Column, positions: Sequence[int] | None = None) -> Column:
    """Return the text of each ``td`` in a row, stripping tags and comments and decoding entities.

    If ``positions`` is given, only those cells are decoded and returned. Missing cells are null.
    """
    cells = F.regexp_extract_all(row, F.lit(r"(?i)<xtd>((?:[^<]++|<(?!x/?t))*+)"), 1)
    if positions is not None:
        selected = F.transform(
            F.array(cells), lambda x: F.array(*(F.get(x, i) for i in positions))
        )
        cells = selected[0]
    return F.arrow_udf(_decode_entities, "array<string>")(cells)


def _decode_entities(rows: pa.Array) -> pa.Array:
    """Concatenate each cell's text nodes, decoding them first in the few cells with entities."""
    cells = rows.flatten()
    has_entity = pc.match_substring(cells, "&").fill_null(False)
    text_nodes = (cell.split("<x>") for cell in cells.filter(has_entity).to_pylist())
    decoded = pa.array(
        ["".join(map(html.unescape, nodes)) for nodes in text_nodes], cells.type
    )
    texts = pc.replace_with_mask(
        pc.replace_substring(cells, "<x>", ""), has_entity, decoded
    )
    return pa.ListArray.from_arrays(rows.offsets, texts)


def strip_whitespace(text: Column) -> Column:
    """Strip surrounding Unicode whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")
