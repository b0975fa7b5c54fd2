"""Test the built-in queries and pipeline on the test datasets against reference implementations."""

import zlib
from collections import Counter
from hashlib import sha256
from statistics import fmean

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barcast.llm import queries, queries_sql
from barcast.llm.dataset import TABLES, load_table, vocabulary
from barcast.sources.dataset import table_path
from barcast.sources.scratch import materialize
from tests.llm.support import column, find_components_brute_force
from tests.llm.test_bpe import make_reference_encoder
from tests.llm.test_decontamination import decontaminate_brute_force
from tests.llm.test_passages import deduplicate_passages_brute_force
from tests.llm.test_pii import REFERENCE_RULES, plain_spans
from tests.llm.test_simhash import plain_fingerprint, make_hamming_predicate
from tests.support import assert_same_rows, collect_rows


def digest(parts):
    return sha256(",".join(map(str, parts)).encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return dict(
        sorted(
            collect_rows(
                load_table(spark, small_dir, "documents").select("doc_id", "text")
            )
        )
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    ],
    ids=["nearest_vectors", "benchmark_overlap"],
)
def test_query_matches_duckdb_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    result = query(spark, data_dir).toArrow()
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, expected)


def test_shards_are_balanced(spark, data_dir):
    sizes = Counter(column(queries.shard_placement(spark, data_dir), "shard"))
    assert sizes.total() == load_table(spark, data_dir, "documents").count()
    assert len(sizes) > 0.9 * queries.N_SHARDS and max(sizes.values()) < 5 * fmean(
        sizes.values()
    )


def test_personal_data(spark, small_dir, texts):
    expected = []
    for doc_id, spans in zip(texts, map(plain_spans, texts.values())):
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (doc_id, *counts, digest(":".join(map(str, span)) for span in spans))
        )
    assert_same_rows(queries.personal_data(spark, small_dir).drop("spans"), expected)


def test_near_duplicates(spark, small_dir, texts):
    ids = list(texts)
    fingerprints = [plain_fingerprint(text) for text in texts.values()]
    roots = find_components_brute_force(fingerprints, make_hamming_predicate(2))
    expected = [
        (doc_id, f"{fingerprint:016x}", ids[root])
        for doc_id, fingerprint, root in zip(ids, fingerprints, roots)
    ]
    assert_same_rows(queries.near_duplicates(spark, small_dir), expected)


def test_token_round_trip(spark, small_dir, texts):
    filled_texts = {doc_id: text or "" for doc_id, text in texts.items()}
    encoded = zip(
        filled_texts.items(),
        map(make_reference_encoder(vocabulary()), filled_texts.values()),
    )
    expected = [
        (doc_id, len(ids), digest(ids), digest([text]))
        for (doc_id, text), ids in encoded
    ]
    assert_same_rows(queries.token_round_trip(spark, small_dir), expected)


def test_repeated_passages(spark, small_dir, texts):
    cleaned = column(queries.repeated_passages(spark, small_dir), "text")
    assert (
        cleaned
        == deduplicate_passages_brute_force(texts.values())
        != list(texts.values())
    )


@pytest.mark.parametrize(
    ("query", "fold", "table", "is_right", "least"),
    [
        (queries.quality_scores, (5, 0), "labels", "predicted = quality", 0.97),
        (queries.toxicity_scores, (4, 2), "labels", "predicted = toxic", 0.94),
        (queries.languages, (4, 2), "documents", "lang_pred = lang", 0.99),
    ],
    ids=["quality", "toxicity", "language"],
)
def test_held_out_accuracy(spark, data_dir, query, fold, table, is_right, least):
    predictions = query(spark, data_dir).join(
        load_table(spark, data_dir, table), "doc_id"
    )
    rows = collect_rows(predictions.selectExpr("doc_id", "held_out", is_right))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % fold[0] == fold[1])
        for doc_id, held_out, _ in rows
    )
    assert fmean(is_correct for _, held_out, is_correct in rows if held_out) >= least


def test_each_stage_processes_previous_stage_output(spark, small_dir, texts):
    docs = load_table(spark, small_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, small_dir))
        stage_outputs.append(dict(sorted(collect_rows(docs.select("doc_id", "text")))))
    non_toxic, deduplicated, decontaminated, redacted = stage_outputs

    assert non_toxic.items() < texts.items() and len(non_toxic) > 0.8 * len(texts)
    roots = find_components_brute_force(
        list(map(plain_fingerprint, non_toxic.values())), make_hamming_predicate(2)
    )
    assert list(deduplicated) == [
        doc_id for i, doc_id in enumerate(non_toxic) if roots[i] == i
    ]
    items = collect_rows(pq.read_table(table_path(small_dir, "benchmark")))
    matches = decontaminate_brute_force(deduplicated.values(), items, 10)
    assert list(decontaminated) == [
        doc_id
        for doc_id, (*_, matched_ids) in zip(deduplicated, matches)
        if not matched_ids
    ]
    assert len(non_toxic) > len(deduplicated) > len(decontaminated) == len(redacted)
    assert all(
        (redacted[doc_id] == text) == (not plain_spans(text))
        for doc_id, text in decontaminated.items()
    )
    assert not any(map(plain_spans, redacted.values()))

    encode = make_reference_encoder(vocabulary())
    tokens = corpus_pipeline.run(spark, small_dir).select("doc_id", "token_ids")
    assert_same_rows(
        tokens, [(doc_id, encode(text)) for doc_id, text in redacted.items()]
    )
