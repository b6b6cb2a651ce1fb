"""Match positions and prefix sums as plain column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A control character that brackets matches while their positions are worked out. Where a text
# holds it already, it counts as another control character of the same length.
MARK = "\u0001"
OTHER_MARK = "\u0002"

# Prefix sums are taken in blocks of this many elements, so that appending stays cheap for texts
# with a great many matches.
BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _sums(numbers: Column) -> Column:
    return F.aggregate(
        numbers,
        F.array().cast("array<bigint>"),
        lambda sums, n: F.concat(sums, F.array(F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0)) + n)),
    )


def running_sums(numbers: Column) -> Column:
    """Inclusive prefix sums of a non-empty array of numbers."""

    def blocked(values: Column) -> Column:
        count = F.ceil(F.size(values) / F.lit(BLOCK)).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), count - 1), lambda b: _sums(F.slice(values, b * BLOCK + 1, BLOCK)))
        return let(
            blocks,
            lambda inner: let(
                _sums(F.transform(inner, lambda sums: F.element_at(sums, -1))),
                lambda totals: F.flatten(
                    F.transform(
                        inner,
                        lambda sums, b: F.transform(
                            sums, lambda s: s + F.when(b > 0, F.get(totals, b - 1)).otherwise(F.lit(0))
                        ),
                    )
                ),
            ),
        )

    return let(numbers, blocked)


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of a pattern, as an array of (start, end, match).

    Positions count code points; the end is exclusive. The pattern must not match the empty
    string or the control characters U+0001 and U+0002.
    """
    marked = F.regexp_replace(F.translate(text, MARK, OTHER_MARK), pattern, f"{MARK}$0{MARK}")

    def spans(parts: Column) -> Column:
        return F.when(F.size(parts) == 1, F.array().cast("array<struct<start:bigint,end:bigint,match:string>>")).otherwise(
            let(
                running_sums(F.transform(parts, lambda part: F.length(part).cast("bigint"))),
                lambda ends: F.transform(
                    F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)),
                    lambda i: F.struct(
                        F.get(ends, i - 1).alias("start"), F.get(ends, i).alias("end"), F.get(parts, i).alias("match")
                    ),
                ),
            )
        )

    return let(F.split(marked, MARK), spans)
