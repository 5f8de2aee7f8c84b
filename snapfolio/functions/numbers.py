"""Accounting-style number text to doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapfolio.functions.text import col_of, utrim

# A plain decimal number: optional sign, digits with an optional fraction, optional
# exponent. Rejects the extra spellings a double cast would take (inf, nan, 1d, 0x1p3).
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def parse_number(c: Column | str) -> Column:
    """Trim, delete ',', '$', '%' and ')', turn '(' into '-', then read a plain decimal.

    '$1,234.50' gives 1234.5, '(1,000)' gives -1000 and '5.2%' gives 5.2 (a percent is
    not divided by 100). Empty or unparsable text gives null, so '(-5)' (which becomes
    '--5'), '--', 'N/A', 'inf' and '1_000' are null.
    """
    text = F.translate(utrim(col_of(c)), "(,$%)", "-")
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
