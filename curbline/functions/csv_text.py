"""Split CSV lines with an unknown number of fields, which ``from_csv`` does not support."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the following field. An unterminated quote extends to the end of the line.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted strings.

    Commas inside double quotes are literal, and a doubled quote inside them is an escaped quote.
    An opening quote at the end of a line is kept as text, matching Spark's CSV reader.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, r'^"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & (field != '"'), unquoted).otherwise(field)
