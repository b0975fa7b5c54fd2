"""DataFrame helpers to materialize results, join them back and collect rows in bounded blocks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from barcast.operators.joins import join_lookup
from barcast.sources.scratch import materialize, new_folder, scratch_scope

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: int>"


def row_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash")
    )


def pack_with_key(df: DataFrame, join_key: Column) -> DataFrame:
    """Select ``key`` and nest all columns in a ``row`` struct to avoid column name collisions."""
    return df.select(join_key.alias("key"), struct("*").alias("row"))


def join_results(df: DataFrame, join_key: Column, results: DataFrame) -> DataFrame:
    """Left join ``df`` to the materialized ``results`` on ``join_key == results.key``.

    Unmatched rows get nulls. The results are broadcast if their measured size is small enough;
    otherwise skewed keys are salted.
    """
    result_cols = [name for name in results.columns if name != "key"]
    input_cols = [
        col("row")[name].alias(name) for name in df.drop(*result_cols).columns
    ]
    return join_lookup(pack_with_key(df, join_key), results, ["key"], "left").select(
        *input_cols, *result_cols
    )


def anti_join(df: DataFrame, join_key: Column, excluded: DataFrame) -> DataFrame:
    """Return rows whose join key is not in the ``key`` column of the materialized ``excluded``."""
    return join_lookup(
        pack_with_key(df, join_key), excluded.select("key"), ["key"], "anti"
    ).select("row.*")


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and immediately delete its scratch data."""
    output_dir = new_folder(spark, "result")
    with scratch_scope():
        result = compute()
        result.write.mode("append").parquet(output_dir)
    return spark.read.schema(result.schema).parquet(output_dir)


def iter_hash_blocks(
    df: DataFrame, row_size: Column, block_size: int
) -> Iterator[pa.Table]:
    """Yield the distinct rows, hash-partitioned into blocks of total size about ``block_size``."""
    distinct_df = materialize(df.distinct())
    n_blocks = math.ceil(
        (distinct_df.agg(F.sum(row_size)).first()[0] or 0) / block_size
    )
    for block_index in range(n_blocks):
        block = distinct_df.filter(
            pmod(xxhash64("*"), lit(n_blocks)) == block_index
        ).toArrow()
        if block.num_rows:
            yield block
