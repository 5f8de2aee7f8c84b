"""Display text for figures: currency, signed deltas, report cells and delta labels.

Numbers round from their exact binary value, ties to even, with comma thousands
separators (``format_number``), so 2.5 gives '2' and 2.675 gives '2.67'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapfolio.functions.text import col_of


def _sign(v: Column) -> Column:
    return F.when(v < 0, F.lit("-")).otherwise(F.lit(""))


def plain(v: Column | str, decimals: int) -> Column:
    """'1,234.50' style; a negative value keeps its minus; null gives '-'."""
    v = col_of(v)
    return F.coalesce(F.concat(_sign(v), F.format_number(F.abs(v), decimals)), F.lit("-"))


def signed(v: Column | str, decimals: int) -> Column:
    """Always signed ('+1,200', '-3.50'); null gives '-'."""
    v = col_of(v)
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.coalesce(F.concat(sign, F.format_number(F.abs(v), decimals)), F.lit("-"))


def currency_whole(v: Column | str) -> Column:
    """Whole dollars with the sign first: -1234.6 gives '-$1,235'."""
    v = col_of(v)
    return F.concat(_sign(v), F.lit("$"), F.format_number(F.abs(v), 0))


def dollars(v: Column | str) -> Column:
    """'$' then the value with two decimals, a minus after the dollar ('$-20.00')."""
    v = col_of(v)
    return F.when(v.isNull(), F.lit("-")).otherwise(F.concat(F.lit("$"), plain(v, 2)))


def dollars_signed(v: Column | str) -> Column:
    """'$' then the signed value with two decimals ('$+650.00')."""
    v = col_of(v)
    return F.when(v.isNull(), F.lit("-")).otherwise(F.concat(F.lit("$"), signed(v, 2)))


def percent(v: Column | str) -> Column:
    """Two decimals then '%' ('5.20%')."""
    v = col_of(v)
    return F.when(v.isNull(), F.lit("-")).otherwise(F.concat(plain(v, 2), F.lit("%")))


def delta_direction(v: Column | str) -> Column:
    """'positive', 'negative' or 'neutral' by sign; null has no label."""
    v = col_of(v)
    return (
        F.when(v > 0, F.lit("positive"))
        .when(v < 0, F.lit("negative"))
        .when(v == 0, F.lit("neutral"))
    )
