"""Built-in expressions for locating and cutting spans in near-linear time, within one row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.values import nested_literal, let

# Reaching a character of UTF-8 text means walking there, so long texts are read through blocks.
_BLOCK_CHARACTERS = 256


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, in a logarithmic number of sweeps."""

    def sweep(so_far: Column, gap: Column) -> Column:
        return F.transform(
            so_far,
            lambda value, at: F.when(
                at >= gap, combine(so_far[at - gap], value)
            ).otherwise(value),
        )

    gaps = nested_literal([1 << bit for bit in range(31)], "array<int>")
    return let(
        values,
        lambda all_: F.aggregate(
            F.filter(gaps, lambda g: g < F.size(all_)), all_, sweep
        ),
    )


def regex_matches(text: Column, pattern: Column) -> Column:
    """The leftmost non-overlapping matches as ``(start, end, value)``, counted in code points.

    The pattern must not match the empty text.
    """

    def match(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def located(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = prefix_scan(strides, lambda before, stride: before + stride)
        return F.when(F.size(values) > 0, F.zip_with(values, ends, match)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, pattern, 0), located)


def split_into_blocks(text: Column) -> Column:
    """A text in the form that ``excerpt`` reads."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}"), 0)


def substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """The code points ``[start, end)`` of a text, at a cost that does not grow with ``start``."""
    start = F.greatest(start, F.lit(0))
    first, last = ((at / _BLOCK_CHARACTERS).cast("int") for at in (start, end))
    around = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
    return F.substr(around, start % _BLOCK_CHARACTERS + 1, end - start)
