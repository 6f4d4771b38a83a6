"""String formatting for amounts and labels in financial statements."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, instr, lit, overlay, when

from tallybridge.functions.arithmetic import Expr, to_column


def format_money(amount: Expr, symbol: str = "$", suffix: str = "") -> Column:
    """Format the absolute amount in whole units with thousands separators, like ``$1,234``."""
    # Round first, because format_number rounds half to even.
    digits = format_number(F.round(F.abs(to_column(amount)), 0), 0)
    return concat(lit(symbol), digits, lit(suffix))


def format_accounting(amount: Expr, symbol: str = "$", suffix: str = "") -> Column:
    """Format like ``format_money``, with negative amounts in parentheses."""
    amount = to_column(amount)
    text = format_money(amount, symbol, suffix)
    return when(amount < 0, concat(lit("("), text, lit(")"))).otherwise(text)


def remove_first_occurrence(text: Expr, phrase: str) -> Column:
    """Remove only the first occurrence of ``phrase`` from ``text``."""
    text = to_column(text)
    position = instr(text, phrase)
    return when(position > 0, overlay(text, lit(""), position, len(phrase))).otherwise(
        text
    )
