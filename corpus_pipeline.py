"""Pipeline stages that prepare a training corpus, from raw documents to token IDs.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data folder with the labels and the benchmark. All stages but the last preserve
their input columns. Null and empty texts pass through unchanged and count as duplicates of each
other; repeated rows are deduplicated; empty input produces empty output. See the operators in
``barcast.llm`` for details.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barcast.llm import bpe, decontamination, pii, simhash, toxicity
from barcast.llm.dataset import load_table, load_training_labels, vocabulary
from barcast.llm.examples import is_held_out
from barcast.llm.frames import materialize_and_cleanup
from barcast.llm.queries import THRESHOLD, TOXICITY_FOLD, token_digests


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a weakly supervised classifier trained on this corpus."""
    labels = load_training_labels(spark, sf_dir, "toxic", is_held_out(*TOXICITY_FOLD))
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity_model(docs, labels), THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, load_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII in every document and update ``n_chars`` where the text changes."""
    return pii.redact_pii(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, token count and round-trip digests."""
    encoded_df = bpe.round_trip(
        docs.select("doc_id", "lang", "source", "text"), vocabulary()
    )
    return encoded_df.select("doc_id", "lang", "source", "token_ids", *token_digests())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each stage's output."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
