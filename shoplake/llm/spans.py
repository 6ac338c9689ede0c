"""Column expressions over arrays of text spans, running in near-linear time in the span count."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.evaluation import let

_UTF32_BYTE_ORDER_MARK = bytes.fromhex("0000feff")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log2(size) passes, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(x, acc[i - stride])),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(exponents, array, scan_step)

    return let(values, scan)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span with ``replacement``, merging adjacent or overlapping spans.

    ``spans`` is an array of structs with ``start`` and ``end``, sorted by start. If it is empty or
    null, the text is returned unchanged.
    """

    def find_gaps(sorted_spans: Column) -> Column:
        starts = F.array_prepend(prefix_scan(sorted_spans["end"], F.greatest), 0)
        ends = F.array_append(sorted_spans["start"], F.length(text))
        gaps = F.zip_with(
            starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
        )
        return F.filter(
            gaps, lambda gap, i: (gap.end > gap.start) | i.isin(0, F.size(sorted_spans))
        )

    def extract_segment(utf32: Column, gap: Column) -> Column:
        # UTF-32 is fixed-width, so a position is found without scanning the text from its start.
        segment_bytes = F.substring(utf32, 4 * gap.start + 1, 4 * (gap.end - gap.start))
        return F.decode(
            F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), segment_bytes), "UTF-32"
        )

    segments = let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(
            let(spans, find_gaps), lambda gap: extract_segment(utf32, gap)
        ),
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, replacement)).otherwise(
        text
    )
