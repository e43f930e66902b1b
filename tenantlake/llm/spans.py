"""Column expressions for arrays of zero-based, half-open byte ranges (``struct<start, end>``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tenantlake.llm.frames import let


def span(start: Column, end: Column) -> Column:
    """Build a struct for the byte range ``[start, end)``."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Sort ``spans`` and merge overlapping or adjacent ones. Input spans must not be nested."""

    def merge(sorted_spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return coalesce(left.end < right.start, lit(True))

        first_spans = F.filter(
            sorted_spans, lambda s, i: has_gap(get(sorted_spans, i - 1), s)
        )
        last_spans = F.filter(
            sorted_spans, lambda s, i: has_gap(s, get(sorted_spans, i + 1))
        )
        return zip_with(
            first_spans, last_spans, lambda first, last: span(first.start, last.end)
        )

    return let(sort_array(spans), merge)


def total_span_length(spans: Column) -> Column:
    """Return the total number of bytes covered by ``spans``, which must be disjoint."""
    return aggregate(spans, lit(0).cast("long"), lambda acc, s: acc + s.end - s.start)


def remove_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` outside ``spans``, which must be sorted and disjoint."""

    def concat_gaps(text_bytes: Column) -> Column:
        starts = concat(array(lit(0)), spans.end)
        ends = concat(spans.start, array(length(text_bytes)))
        gaps = zip_with(
            starts, ends, lambda a, b: text_bytes.substr(a + 1, b - a).cast("string")
        )
        return array_join(gaps, "")

    return (
        when(size(spans) > 0, let(text.cast("binary"), concat_gaps))
        .otherwise(text)
        .cast("binary")
    )
