"""Load the corpus tables in a data directory and the matching tokenizer vocabulary."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from barcast.llm.bpe import read_ranks
from barcast.sources.dataset import table_path

TABLES = ("documents", "labels", "benchmark", "embeddings")
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    """Load ``doc_id`` and ``label_col`` (aliased to ``label``), excluding held-out rows."""
    labels = load_table(spark, data_dir, "labels")
    return labels.filter(~held_out).select("doc_id", col(label_col).alias("label"))


def vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual token ranks from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
