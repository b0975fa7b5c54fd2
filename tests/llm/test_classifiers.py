"""Test the classifiers on held-out data. All texts, even toxic or corrupted ones, are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from barcast.llm import language, quality, toxicity
from barcast.llm.examples import sample_examples
from barcast.llm.label_model import fit_label_model
from barcast.llm.voters import SEED_VOTERS, cast_votes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TextGenerator,
    column,
    documents,
    labels,
)
from tests.support import assert_same_rows, collect_rows

TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(f"{word}$$$" for word in words),
    lambda words: " ".join(word for word in words[:4] for _ in range(20)),
]
TOXIC_WORDS = [f"grux{suffix}" for suffix in ("a", "el", "ing", "ot", "um")]


def make_toxic_text(text_gen, toxic_words):
    words = text_gen.draw(text_gen.rng.randrange(10, 150)) + text_gen.rng.choices(
        toxic_words, k=3
    )
    return " ".join(text_gen.rng.sample(words, len(words)))


def test_sample_is_bounded_deterministic_and_deduplicated(spark):
    text_gen = TextGenerator(0)
    shared_text = text_gen(200)
    texts = [text_gen(30) for _ in range(200)] + [
        f"{shared_text} {text_gen(1)}" for _ in range(100)
    ]
    docs = documents(spark, texts * 2, [*range(300)] * 2)
    labels_df = labels(
        spark, [(n, n // 200) for n in range(300)] + [(None, 1), (5, None), (999, 1)]
    )
    assert_same_rows(
        sample_examples(docs, labels_df, 999).groupBy("label").count(),
        [(0, 200), (1, 1)],
    )
    sample = collect_rows(sample_examples(docs, labels_df, 60))
    assert 20 < len(sample) <= 60
    assert_same_rows(
        sample_examples(docs.repartition(3), labels_df.repartition(2), 60), sample
    )


def test_quality_scores_are_accurate_and_match_brute_force_knn(spark):
    text_gen = TextGenerator(1)
    y_true = [int(n % 4 > 0) for n in range(400)]
    texts = [
        (" ".join if is_clean else TEXT_CORRUPTIONS[n % 3])(text_gen.draw(80))
        for n, is_clean in enumerate(y_true)
    ]
    docs = documents(spark, texts + EDGE_CASE_TEXTS)
    model = quality.fit_quality_model(docs, labels(spark, enumerate(y_true[:300])))
    scores = np.array(column(quality.score_quality(docs, model, 5), "score"))
    assert np.mean((scores[300:400] >= 0.5) == y_true[300:]) >= 0.98
    assert scores[400] == scores[401] == pytest.approx(model.labels.mean())

    for vector, score in zip(model.embed(pa.array(texts)), scores):
        similarities = model.examples @ vector
        is_neighbour = similarities >= np.sort(similarities)[-5] - 1e-9
        assert score == pytest.approx(
            np.average(model.labels[is_neighbour], weights=similarities[is_neighbour])
        )


def test_knn_weights_by_similarity_and_includes_ties():
    examples = np.array([[1, 0], [0.6, 0.8], [0.6, -0.8], [0, 1], [-1, 0]])
    embedding_params = pa.array(["east", "north"]), np.ones(2), np.eye(2)
    model = quality.QualityModel(*embedding_params, examples, np.array([1, 0, 1, 0, 0]))
    for n_neighbours, expected in {1: 1.0, 2: 1.6 / 2.2, 99: 1.6 / 2.2}.items():
        assert model.scores(pa.array(["east"]), n_neighbours) == pytest.approx(
            [expected]
        )


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    recalls = [0.8, 0.7, 0.6, 0.7, 0.5, 0.5]
    false_positive_rates = [0.01, 0.02, 0.05, 0.01, 0.02, 0.15]
    votes = rng.random((len(y_true), 6)) < np.where(
        y_true[:, None], recalls, false_positive_rates
    )
    votes = np.column_stack([votes, votes[:, 5] ^ (rng.random(len(y_true)) < 0.01)])
    vote_masks, counts = np.unique(votes @ (1 << np.arange(7)), return_counts=True)
    model = fit_label_model(vote_masks, counts, np.full(len(vote_masks), np.nan), 7)

    assert model.prior[1] == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [y_true[vote].mean() for vote in votes.T], abs=0.03
    )
    assert model.correlations[5, 6] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    correlated_posterior, independent_posterior = model.posterior(
        np.array([0b1100000, 0b0000011])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_each_seed_voter_matches_only_its_own_example():
    texts = [
        "what a Moron",
        "so useless",
        "vile stuff",
        "crap",
        "you really suck",
        "I'll hurt you",
    ]
    texts += ["oh SHUT UP", "f**k", "a classic assessment", "trash " + "fine " * 5000]
    assert cast_votes(pa.array(texts), SEED_VOTERS).tolist() == [
        *(1 << np.arange(8)),
        0,
        0,
    ]


def test_learns_toxic_words_from_labels_despite_many_near_duplicates(spark):
    text_gen = TextGenerator(2)
    y_true = [int(n % 7 == 0) for n in range(900)]
    texts = [
        make_toxic_text(text_gen, TOXIC_WORDS) if is_toxic else text_gen(80)
        for is_toxic in y_true
    ]
    near_duplicates = [f"{texts[0]} {text_gen(1)}" for _ in range(450)]
    docs = documents(spark, texts + near_duplicates + EDGE_CASE_TEXTS)
    labels_df = labels(
        spark, [*enumerate(y_true[:500]), *((n, 1) for n in range(900, 1350))]
    )
    model = toxicity.fit_toxicity_model(docs, labels_df)
    scores = np.array(column(toxicity.score_toxicity(docs, model), "score"))
    assert np.mean((scores[500:900] >= 0.3) == y_true[500:]) >= 0.99
    assert (scores[900:1350] > 0.5).all() and (scores[1350:] < 0.1).all()
    assert toxicity.drop_toxic(docs, model, 0.3).count() == (scores < 0.3).sum()


def test_toxicity_classifier_generalizes_beyond_voters_without_labels(spark):
    text_gen = TextGenerator(3)
    toxic_words = ["idiot", "stupid", "scum", "crap", "gruxa"]
    texts = [
        text_gen(80) if n % 5 else make_toxic_text(text_gen, toxic_words)
        for n in range(1000)
    ]
    model = toxicity.fit_toxicity_model(documents(spark, texts), labels(spark, []))
    held_out_texts = pa.array([f"gruxa {text_gen(30)} gruxa gruxa gruxa", text_gen(30)])
    assert cast_votes(held_out_texts, model.voters).tolist() == [0, 0]
    toxic_score, non_toxic_score = model.classifier.scores(held_out_texts).to_pylist()
    assert toxic_score > 0.3 > non_toxic_score


def test_identifies_languages_and_rejects_low_confidence_predictions(spark):
    generators = {lang: TextGenerator(4, lang) for lang in SYLLABLES}
    langs = [*SYLLABLES] * 40
    train_docs = documents(
        spark, [generators[lang](100) for lang in langs] + ["x"], langs=[*langs, None]
    )
    dictionaries = language.fit_dictionaries(train_docs)
    assert sorted(dictionaries) == [*SYLLABLES]

    word_counts = [5, 30, 300, 20_000]
    texts = [
        generators[lang](n_words).upper()
        for n_words in word_counts
        for lang in SYLLABLES
    ]
    texts += ["qqxw jjyz", None, "", "12 + 3 = 15 😀"]
    result = language.identify_language(documents(spark, texts), dictionaries)
    assert column(result, "language") == [*SYLLABLES] * 4 + ["und"] * 4
    assert column(result, "best_language")[-4:] == ["aa", "und", "und", "und"]
    assert min(column(result, "score")[:12]) > 0.8
    assert column(result, "score")[-4:] == pytest.approx([1 / 3, 0, 0, 0])


def test_identifies_languages_written_without_spaces(spark):
    generators = {lang: TextGenerator(5, lang) for lang in SYLLABLES}
    langs = [*SYLLABLES] * 20
    docs = documents(
        spark, ["".join(generators[lang].draw(200)) for lang in langs], langs=langs
    )
    result = language.identify_language(
        docs, language.fit_dictionaries(docs.filter("doc_id < 45"))
    )
    assert column(result, "language") == langs
