"""Strict parsing of numeric strings.

A plain number is an optional minus sign, digits, and an optional fractional part. A cast alone
would also accept padding, exponents, ``NaN`` and ``12d``, which indicate a corrupt trip record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

INTEGER_PATTERN = r"^-?\d+\z"
DECIMAL_PATTERN = r"^-?\d+(?:\.\d+)?\z"


def parse_plain_number(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``; return null if it is not a plain number or does not fit."""
    pattern = (
        INTEGER_PATTERN if isinstance(data_type, IntegralType) else DECIMAL_PATTERN
    )
    return F.when(text.rlike(pattern), text.try_cast(data_type))
