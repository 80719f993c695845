"""Fixed-width text layout of the per-city report.

The first cell is left-aligned in 30 characters and every value cell is one
space plus the value right-aligned in 15.  ``format_string`` pads without
cutting longer values, unlike ``rpad``/``lpad``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Heading of the time column in the report's header line.
TIME_HEADING = "Czas"


def time_cell(text: Column) -> Column:
    return F.format_string("%-30s", text)


def value_cell(value: Column) -> Column:
    return F.format_string(" %15s", value.cast("string"))


def report_line(first: Column, values: Sequence[Column]) -> Column:
    return F.concat(time_cell(first), *[value_cell(v) for v in values])


def header_line(cities: Sequence[str]) -> Column:
    return report_line(F.lit(TIME_HEADING), [F.lit(c) for c in cities])
