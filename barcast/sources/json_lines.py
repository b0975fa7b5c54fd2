"""Read and write responses as JSON Lines, for applications that do not read Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import ArrayType, DoubleType, LongType

from barcast.schemas import FEATURE_VALUES_SCHEMA, FEATURE_COLUMNS, build_schema
from barcast.sources.publishing import published, publishing

RESPONSE_BODY_SCHEMA = build_schema(
    FEATURE_VALUES_SCHEMA,
    request_id=LongType(),
    predictions=ArrayType(ArrayType(DoubleType())),
)


def write_json_responses(responses_df: DataFrame, path: str) -> None:
    """Publish the ``response`` column, one JSON object per line."""
    with publishing(responses_df.sparkSession, path) as staging_dir:
        responses_df.select("response").write.text(str(staging_dir))


def read_json_responses(spark: SparkSession, path: str) -> DataFrame:
    """Return each exported JSON line with its parsed request ID, inputs and prediction."""
    lines_df = spark.read.schema("response string").text(str(published(spark, path)))
    return lines_df.withColumn(
        "body", from_json("response", RESPONSE_BODY_SCHEMA)
    ).select(
        *(f"body.{name}" for name in ("request_id", *FEATURE_COLUMNS)),
        col("body.predictions")[0][0].alias("prediction"),
        "response",
    )
