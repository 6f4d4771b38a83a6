"""Unpivot a row of figures into financial statement lines."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct

from tallybridge.functions.arithmetic import Expr, to_column


def explode_statement_lines(names: Sequence[str], *lines: tuple[Expr, ...]) -> Column:
    """Generate one row per statement line, for use in ``select``. Requires no shuffle.

    Each line is a label followed by its values. ``names`` lists the output columns: the 1-based
    line number, the label, then the values.
    """
    rows = []
    for line_number, (label, *values) in enumerate(lines, start=1):
        cols = [lit(line_number), lit(label), *map(to_column, values)]
        rows.append(
            struct(*(col.alias(name) for col, name in zip(cols, names, strict=True)))
        )
    return inline(array(*rows))
