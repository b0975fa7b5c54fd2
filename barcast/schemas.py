"""Column names, keys and declared schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FILE_KEY = ("folder", "file_name")
INSTRUMENT_KEY = ("security_name", "series")
SESSION_KEY = (*INSTRUMENT_KEY, "trade_date")

# Tables are partitioned by these numeric columns when present. Bars with a null date use year 0.
YEAR_COLUMN = "bar_year"
DAY_COLUMN = "log_day"
PARTITION_COLUMNS = (YEAR_COLUMN, DAY_COLUMN)

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "adj_close")
NUMERIC_COLUMNS = (*PRICE_COLUMNS, "volume")

# Model features, ordered by feature index, and their rolling window size in bars.
FEATURE_COLUMNS = ("vol_moving_avg", "adj_close_rolling_med")
WINDOW_SIZE = 30

# Maps raw price file headers to column names.
RAW_COLUMNS = {
    "Date": "trade_date",
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Adj Close": "adj_close",
    "Volume": "volume",
}

# Maps each raw archive directory to the asset class of its files.
ASSET_CLASSES = {"stocks": "stocks", "etfs": "ETFs"}

# Columns that record load order; which one a table has depends on the job that wrote it.
SEQUENCE_COLUMNS = ("bar_id", "row_id", "row_no", "line_id")


def build_schema(*parents: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parents``, followed by one nullable field per keyword."""
    parent_fields = [field for parent in parents for field in parent]
    return StructType(
        parent_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


LINES_SCHEMA = build_schema(
    line_id=LongType(),
    folder=StringType(),
    file_name=StringType(),
    line_text=StringType(),
)
BAR_VALUES_SCHEMA = build_schema(
    security_name=StringType(),
    symbol=StringType(),
    series=StringType(),
    trade_date=DateType(),
    **dict.fromkeys(NUMERIC_COLUMNS, DoubleType()),
)
BARS_SCHEMA = build_schema(build_schema(bar_id=LongType()), BAR_VALUES_SCHEMA)
UPDATES_SCHEMA = build_schema(
    build_schema(update_id=LongType(), received_at=TimestampNTZType()),
    BAR_VALUES_SCHEMA,
)
# Storage schema for prices and features, shared by all jobs. ``origin`` is ``archive`` or
# ``resent`` for a file line, ``bar`` for an imported bar and ``update`` for a feed message.
# ``origin``, ``row_id`` and the instrument form the unique key. ``received_at`` is set only for
# updates, and ``delivery`` only for lines from a numbered file delivery.
STORED_BARS_SCHEMA = build_schema(
    build_schema(origin=StringType(), row_id=LongType()),
    BAR_VALUES_SCHEMA,
    received_at=TimestampNTZType(),
    delivery=IntegerType(),
    **{YEAR_COLUMN: IntegerType()},
)
METADATA_COLUMNS = ("received_at", "delivery", YEAR_COLUMN)
FEATURE_VALUES_SCHEMA = build_schema(**dict.fromkeys(FEATURE_COLUMNS, DoubleType()))
REQUESTS_SCHEMA = build_schema(
    request_id=LongType(), received_at=TimestampNTZType(), url=StringType()
)
SAVED_MODELS_SCHEMA = build_schema(
    model_id=LongType(),
    model_path=StringType(),
    saved_at=TimestampNTZType(),
    metadata_json=StringType(),
)
NODES_SCHEMA = build_schema(
    tree_no=IntegerType(),
    node_no=IntegerType(),
    feature_no=IntegerType(),
    threshold=DoubleType(),
    left_no=IntegerType(),
    right_no=IntegerType(),
    node_value=DoubleType(),
    impurity=DoubleType(),
    gain=DoubleType(),
    n_samples=LongType(),
)
FOREST_NODES_SCHEMA = build_schema(build_schema(model_id=LongType()), NODES_SCHEMA)


class SchemaError(ValueError):
    """Raised when an input's columns or data types do not match the required schema."""


def require_columns(df: DataFrame, schema: StructType, context: str) -> None:
    """Raise a ``SchemaError`` listing any required columns that are missing or of the wrong type."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{context}: {'; '.join(errors)}")


def require_exact_schema(df: DataFrame, schema: StructType, path: str) -> None:
    """Raise a ``SchemaError`` unless ``df`` has exactly the columns and types in ``schema``."""
    require_columns(
        df, schema, f"{path} was not stored by a load job or by import_bars"
    )
    if extra_columns := [name for name in df.columns if name not in schema.names]:
        raise SchemaError(
            f"{path}: this job could not keep {', '.join(extra_columns)} current"
        )


def get_sequence_column(bars_df: DataFrame) -> str:
    """Return the column that orders bars within a trading session and distinguishes duplicates."""
    for name in SEQUENCE_COLUMNS:
        if name in bars_df.columns:
            return name
    raise SchemaError(f"bars need one of the columns {', '.join(SEQUENCE_COLUMNS)}")
