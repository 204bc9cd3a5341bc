"""CSV export checks that depend on line numbers.

The input is a line archive (``file_name``, ``line_no``, ``line``) in which line 1 is the header;
:func:`curbline.sources.text_files.read_numbered_lines` builds one from a directory. Lines are never
grouped by file. Each is validated in its own partition against a lookup of header column counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.csv_text import split_fields
from curbline.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from curbline.operators.cleaning import NUMERIC_TYPES, parse_numbers
from curbline.operators.joins import skew_aware_join
from curbline.operators.rows import block_filter_pushdown
from curbline.schema import TRIP_COLUMNS, TRIP_WIDTH
from curbline.sources.csv_exports import BAD_NUMBER, FILE_WIDTH, LINE_WIDTH
from curbline.storage.workspace import checkpoint

# Ordered narrowest to widest: each type can hold every value of the preceding types.
_CANDIDATE_TYPES = ("int", "bigint", "double", "string")


def build_header_mapping(lines: DataFrame) -> DataFrame:
    """Map each header field to its canonical column name by position, or null for rejected files."""
    is_accepted = F.array_size("fields") == TRIP_WIDTH
    return (
        _with_fields(lines.filter(F.col("line_no") == 1))
        .select("file_name", is_accepted.alias("accepted"), F.posexplode("fields"))
        .select(
            "file_name",
            (F.col("pos") + 1).alias("column_no"),
            _empty_to_null(F.col("col")).alias("source_name"),
            F.when(F.col("accepted"), F.get(F.lit(list(TRIP_COLUMNS)), "pos")).alias(
                "column_name"
            ),
            "accepted",
        )
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return malformed non-empty data lines, with the first failed check as ``reason``."""
    data_lines = lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    numeric_cols = {
        name: _empty_to_null(F.get("fields", TRIP_COLUMNS.index(name)))
        for name in NUMERIC_TYPES
    }
    fields_df = _with_fields(_with_header_width(data_lines, lines)).withColumns(
        numeric_cols
    )
    reason = (
        F.when(~F.col("header_width").eqNullSafe(TRIP_WIDTH), FILE_WIDTH)
        .when(F.array_size("fields") != TRIP_WIDTH, LINE_WIDTH)
        .when(F.col("corrupt"), BAD_NUMBER)
    )
    flagged_df = parse_numbers(fields_df, flag="corrupt").select(
        "file_name", "line_no", reason.alias("reason"), "line"
    )
    return block_filter_pushdown(flagged_df, "reason").filter(F.isnotnull("reason"))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the non-empty values for each file and column.

    Lines whose field count differs from the header's are ignored. The header contributes no
    values, but keeps empty columns in the result, typed as ``string``.
    """
    fields_df = _with_fields(_with_header_width(lines, lines))
    cells = fields_df.filter(F.array_size("fields") == F.col("header_width")).select(
        "file_name", "line_no", F.posexplode("fields")
    )
    is_value = (F.col("line_no") > 1) & (F.col("col") != "")
    type_index = F.max(F.when(is_value, _narrowest_type_index(F.col("col"))))
    return cells.groupBy("file_name", (F.col("pos") + 1).alias("column_no")).agg(
        F.coalesce(
            F.get(F.lit(list(_CANDIDATE_TYPES)), type_index), F.lit("string")
        ).alias("inferred_type"),
        F.count_if(is_value).alias("filled_count"),
    )


def _narrowest_type_index(text: Column) -> Column:
    """Return the index of the first type in ``_CANDIDATE_TYPES`` that can represent ``text``."""
    integer_value = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    # 0 for a 32-bit integer and 1 for a larger one; null for any other text.
    integer_index = (~F.shiftright(integer_value, 31).isin(0, -1)).cast("int")
    double_index = F.when(text.rlike(DECIMAL_PATTERN), _CANDIDATE_TYPES.index("double"))
    return F.coalesce(
        integer_index, double_index, F.lit(_CANDIDATE_TYPES.index("string"))
    )


def _with_header_width(df: DataFrame, lines: DataFrame) -> DataFrame:
    headers = _with_fields(lines.filter(F.col("line_no") == 1))
    header_widths = headers.select(
        "file_name", F.array_size("fields").alias("header_width")
    )
    return skew_aware_join(df, checkpoint(header_widths), ["file_name"], "left")


def _with_fields(lines: DataFrame) -> DataFrame:
    return block_filter_pushdown(
        lines.withColumn("fields", split_fields(F.col("line"))), "fields"
    )


def _empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))
