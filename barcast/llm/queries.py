"""Queries that run each operator on the full tables of a data directory.

Large outputs such as spans and token ids are reported as counts and SHA-256 digests, so that runs
are easy to compare. The classifiers train on all but one fold, which is flagged as ``held_out``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from barcast.llm import (
    bpe,
    decontamination,
    language,
    pii,
    quality,
    simhash,
    topk,
    toxicity,
)
from barcast.llm.dataset import load_table, load_training_labels, vocabulary
from barcast.llm.examples import is_held_out
from barcast.llm.passages import remove_repeated_passages
from barcast.llm.postings import build_index
from barcast.llm.sharding import assign_shards, make_shard_names

N_SHARDS = 256
THRESHOLD = 0.3

# (number of folds, index of the held-out fold)
QUALITY_FOLD = (5, 0)
TOXICITY_FOLD = (4, 2)
LANGUAGE_FOLD = (4, 2)


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot and shard by hashing its id."""
    return assign_shards(
        load_table(spark, data_dir, "documents"), make_shard_names(N_SHARDS)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base PII kinds."""

    def filter_by_kind(kind: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"] == kind)

    def serialize_spans(recognizers: tuple[pii.Recognizer, ...]) -> Column:
        spans = concat(*(filter_by_kind(recognizer.kind) for recognizer in recognizers))
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    return pii.find_pii(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(pii.BASE_RECOGNIZERS), 256).alias("base_sha256"),
        serialize_spans(pii.RECOGNIZERS).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled as high quality."""
    docs = load_table(spark, data_dir, "documents")
    held_out = is_held_out(*QUALITY_FOLD)
    model = quality.fit_quality_model(
        docs, load_training_labels(spark, data_dir, "quality", held_out)
    )
    return _select_predictions(quality.score_quality(docs, model), held_out)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    grouped = simhash.group_near_duplicates(load_table(spark, data_dir, "documents"))
    return grouped.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = bpe.round_trip(load_table(spark, data_dir, "documents"), vocabulary())
    return encoded.select("doc_id", *token_digests())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five matches by inner product for each embedding whose id is divisible by 50."""
    embeddings = load_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", topk.quantize("embedding", 256).alias("vector")
    )
    return topk.top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report the removed spans."""
    cleaned = remove_repeated_passages(load_table(spark, data_dir, "documents"))
    n_passages = size("removed_spans").cast("long").alias("n_passages")
    spans = transform(
        "removed_spans", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return cleaned.select(
        "doc_id",
        "text",
        "n_removed",
        n_passages,
        array_join(spans, ",").alias("removed_spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled as toxic."""
    docs = load_table(spark, data_dir, "documents")
    held_out = is_held_out(*TOXICITY_FOLD)
    model = toxicity.fit_toxicity_model(
        docs, load_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _select_predictions(toxicity.score_toxicity(docs, model), held_out)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the items they match."""
    index = build_index(load_table(spark, data_dir, "documents"))
    return decontamination.find_matches(
        index, load_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        size("hit_positions").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_positions") > 0).alias("contaminated"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language; ``rejected`` flags ambiguous predictions."""
    docs = load_table(spark, data_dir, "documents")
    held_out = is_held_out(*LANGUAGE_FOLD)
    dictionaries = language.fit_dictionaries(docs.filter(~held_out))
    return language.identify_language(docs, dictionaries).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_language").alias("lang_pred"),
        "score",
        "margin",
        (col("language") == language.UNDETERMINED).alias("rejected"),
    )


def token_digests() -> list[Column]:
    """Build ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` from ``bpe.round_trip`` output."""
    ids = array_join(col("token_ids").cast("array<string>"), ",")
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
