"""Label filters: exact allow-lists and raw-text substring matching.

An allow-list is text split at commas with empty items dropped; items are neither trimmed
nor case-folded, and an empty list passes everything.  The substring form matches a label
when it occurs anywhere in the raw filter text; null or empty text passes everything.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_label_list(text: str | None) -> list[str]:
    """Allow-list items of a filter text given as a job parameter."""
    if text is None:
        return []
    return [item for item in text.split(",") if item != ""]


def label_array(text: Column) -> Column:
    """Allow-list items of a filter text carried in a column (null text gives an empty list)."""
    return F.coalesce(F.array_remove(F.split(text, ",", -1), ""), F.array().cast("array<string>"))


def in_list(label: Column, items: list[str]) -> Column:
    """Exact membership in a fixed allow-list; an empty list passes all.

    A null label gives null, which a filter drops; the plain ``IN`` predicate lets the
    filter reach the Parquet scan.
    """
    if not items:
        return F.lit(True)
    return label.isin(items)


def in_array(label: Column, items: Column) -> Column:
    """Exact membership in a per-row allow-list column."""
    return (F.size(items) == 0) | F.coalesce(F.array_contains(items, label), F.lit(False))


def occurs_in(label: Column, text: Column | str | None) -> Column:
    """Substring match of ``label`` inside raw filter text; null/empty text passes all."""
    text_col = text if isinstance(text, Column) else F.lit(text).cast("string")
    open_filter = text_col.isNull() | (text_col == "")
    return open_filter | F.coalesce(F.instr(text_col, label) > 0, F.lit(False))


def vertex_edge_match(label: Column, src_label: Column, dst_label: Column,
                      vertex_items: list[str], edge_items: list[str]) -> Column:
    """Exact allow-list filter on both sides: edge label listed, and either endpoint listed."""
    vertex_ok = in_list(src_label, vertex_items) | in_list(dst_label, vertex_items)
    return in_list(label, edge_items) & vertex_ok


def vertex_edge_occurs(label: Column, src_label: Column, dst_label: Column,
                       vertex_text, edge_text) -> Column:
    """Substring filter on both sides, as the summary job matches labels."""
    vertex_ok = occurs_in(src_label, vertex_text) | occurs_in(dst_label, vertex_text)
    return occurs_in(label, edge_text) & vertex_ok
