"""Schema inference over all values in a single aggregation.

Each value maps to a bitmask of compatible types; ``bit_and`` keeps the types common to a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    col,
    count,
    octet_length,
    posexplode,
    when,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from barcast.functions import csv_text
from barcast.functions.numbers import DECIMAL, INFINITY, INTEGER, is_spelled_as
from barcast.operators import ingest
from barcast.schemas import FILE_KEY
from barcast.sources.scratch import materialize

_INTEGER, _DOUBLE, _DATE = 1, 2, 4

# (bit flag, name in reports, Spark type), ordered from narrowest to widest.
_TYPES = (
    (_INTEGER, "integer", LongType()),
    (_DOUBLE, "double", DoubleType()),
    (_DATE, "date", DateType()),
)

_NO_LEADING_ZERO = "(?![+-]?0[0-9])"
_MAX_SAFE_DIGITS = 18


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Report each price file column's name, inferred type and present and missing value counts."""
    files = materialize(
        ingest.with_first_line_as_header(ingest.describe_files(lines), lines)
    )
    column_stats = (
        ingest.split_data_lines(lines, files)
        .select(
            *FILE_KEY,
            posexplode(F.slice("fields", 1, "n_fields")).alias("index", "value"),
        )
        .filter(~csv_text.is_missing_field(col("value")))
        .groupBy(*FILE_KEY, "index")
        .agg(
            count("*").alias("n_values"),
            bit_and(_compatible_type_mask(col("value"))).alias("fit"),
        )
    )
    columns = files.filter(ingest.is_price_file()).select(
        *FILE_KEY, "n_data_lines", posexplode("header").alias("index", "column_name")
    )
    inferred_type = when(col("n_values") == 0, "empty")
    for bit, type_name, _ in _TYPES:
        inferred_type = inferred_type.when(col("fit").bitwiseAND(bit) != 0, type_name)
    return (
        columns.join(column_stats, [*FILE_KEY, "index"], "left")
        .fillna(0, ["n_values"])
        .select(
            *FILE_KEY,
            (col("index") + 1).alias("column_no"),
            "column_name",
            inferred_type.otherwise("string").alias("inferred_type"),
            "n_values",
            (col("n_data_lines") - col("n_values")).alias("n_missing"),
        )
    )


def infer_schema(df: DataFrame) -> StructType:
    """Infer the narrowest lossless type for each column of an all-string DataFrame.

    Unlike Spark's built-in inference, this keeps codes such as ``007`` or ``7D`` and integers
    that overflow 64 bits as strings.
    """
    values = df.select(posexplode(array("*")).alias("index", "value"))
    type_masks = dict(
        values.groupBy("index")
        .agg(bit_and(_lossless_type_mask(col("value"))))
        .collect()
    )
    fields = []
    for index, name in enumerate(df.columns):
        compatible_types = [
            dtype for bit, _, dtype in _TYPES if (type_masks.get(index) or 0) & bit
        ]
        fields.append(
            StructField(name, compatible_types[0] if compatible_types else StringType())
        )
    return StructType(fields)


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast the columns of an all-string DataFrame to the types from ``infer_schema``."""
    schema = infer_schema(df)
    # Header names are arbitrary and may contain dots, so reference columns by position.
    positional_df = df.toDF(*map(str, range(len(schema))))
    cast_exprs = (
        positional_df[index].cast(field.dataType) for index, field in enumerate(schema)
    )
    return positional_df.select(*cast_exprs).toDF(*schema.names)


def _compatible_type_mask(
    value: Column, integer_pattern: str = INTEGER, decimal_pattern: str = DECIMAL
) -> Column:
    return (
        when(
            ~value.contains(".") & is_spelled_as(value, integer_pattern),
            _INTEGER | _DOUBLE,
        )
        .when(is_spelled_as(value, decimal_pattern, INFINITY), _DOUBLE)
        .when(csv_text.parse_date(value).isNotNull(), _DATE)
        .when(value.isNotNull(), 0)
    )


def _lossless_type_mask(value: Column) -> Column:
    may_overflow = octet_length(value) > _MAX_SAFE_DIGITS
    overflows = (
        may_overflow & is_spelled_as(value, INTEGER) & value.try_cast("bigint").isNull()
    )
    type_mask = _compatible_type_mask(
        value, _NO_LEADING_ZERO + INTEGER, _NO_LEADING_ZERO + DECIMAL
    )
    return when(overflows, 0).otherwise(type_mask)
