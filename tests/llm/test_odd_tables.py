"""Test every document operator with empty tables, edge-case rows and column name collisions."""

import pytest
from pyspark.sql.functions import col, create_map, lit

import corpus_pipeline
from barcast.llm import bpe, decontamination, language, pii, quality, simhash, toxicity
from barcast.llm.passages import remove_repeated_passages
from barcast.llm.postings import build_index
from barcast.llm.sharding import assign_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.llm.test_bpe import BYTE_RANKS
from tests.support import collect_rows

EXTRA_COLUMNS = """key row label score shard slot leader keeper fingerprint changed count term
    segment token_ids decoded pii_spans removed_spans language _salt _n a.b c`d""".split()


def make_labels(docs):
    return docs.select("doc_id", (col("doc_id") % 2).cast("int").alias("label"))


def make_benchmark_items(docs):
    return docs.sparkSession.range(1).select(
        col("id").alias("item_id"), lit("a").alias("text")
    )


OPERATORS = {
    "shards": lambda docs: assign_shards(docs, ["a", "b"]),
    "find_pii": pii.find_pii,
    "quality": lambda docs: quality.score_quality(
        docs, quality.fit_quality_model(docs, make_labels(docs))
    ),
    "groups": simhash.group_near_duplicates,
    "tokens": lambda docs: bpe.round_trip(docs, BYTE_RANKS),
    "passages": remove_repeated_passages,
    "toxicity": lambda docs: toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, make_labels(docs))
    ),
    "matches": lambda docs: decontamination.find_matches(
        build_index(docs), make_benchmark_items(docs)
    ),
    "language": lambda docs: language.identify_language(
        docs, language.fit_dictionaries(docs)
    ),
}


@pytest.fixture(params=["empty", "null", "odd"])
def docs(request, spark):
    texts = {"empty": [], "null": [None], "odd": EDGE_CASE_TEXTS * 3}[request.param]
    ids = [*range(len(EDGE_CASE_TEXTS))] * 2 + [None] * len(EDGE_CASE_TEXTS)
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    extra_columns = {name: create_map(lit("was"), lit(name)) for name in EXTRA_COLUMNS}
    return documents(
        spark, texts, ids, ["aa", None, "bb"] * len(EDGE_CASE_TEXTS)
    ).withColumns(extra_columns)


def assert_extra_columns_preserved(result):
    assert len(set(result.column_names)) == result.num_columns
    for name in set(EXTRA_COLUMNS) & set(result.column_names):
        if "map" in str(result[name].type):
            assert result[name].to_pylist() == [[("was", name)]] * result.num_rows


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_row_count(docs, name):
    result = OPERATORS[name](docs).toArrow()
    assert result.num_rows == docs.count()
    assert_extra_columns_preserved(result)
    if name in ("quality", "toxicity", "language"):
        assert all(0 <= score <= 1 for score in result["score"].to_pylist())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_retains_clean_rows(spark, small_dir, docs, name, stage):
    result = stage(spark, docs, small_dir).toArrow()
    assert_extra_columns_preserved(result)
    if name == "near_duplicates":
        distinct_texts = {
            " ".join((text or "").split())
            for (text,) in collect_rows(docs.select("text"))
        }
        assert result.num_rows == len(distinct_texts)
    else:
        assert result.num_rows == docs.count()
    assert name == "tokens" or result.column_names == docs.columns
