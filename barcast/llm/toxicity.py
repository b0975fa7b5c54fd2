"""A toxicity classifier trained by weak supervision (Ratner et al., VLDB 2017).

1. Lexicons mined from labelled examples are added to the built-in lexicon and pattern voters
   (labelling functions).
2. The voters are applied to every document, and a label model estimates their accuracies and
   correlations from the aggregated votes.
3. A sample of the corpus gets the posteriors as soft labels, or the true labels where known. A
   logistic regression over words and stems is fitted on that sample. It generalises to terms that
   no voter covers, and is the only component needed for scoring.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, log, when

from barcast.llm.batches import map_text, sizes_to_offsets
from barcast.llm.examples import sample_examples, compute_term_statistics
from barcast.llm.label_model import LabelModel, fit_label_model
from barcast.llm.voters import SEED_VOTERS, LexiconVoter, TextBatch, Voter, cast_votes
from barcast.llm.words import SparseTermMatrix
from barcast.sources.scratch import materialize

MAX_LABELLED = 20_000
MAX_EXAMPLES = 20_000
N_TERMS = 1024

# Bounds the size of the aggregated vote counts: there are at most 2**MAX_VOTERS vote patterns.
MAX_VOTERS = 20

_MINED_LEXICONS = 6
# Minimum toxic share of a term's occurrences for use in a lexicon and as a classifier feature.
_VOTER_PRECISION, _FEATURE_PRECISION = 0.6, 0.3
_MIN_LOG_LIKELIHOOD_RATIO = 6.0
# Repeated occurrences in a text add evidence, capped so that one text alone cannot select a term.
_WEIGHT_PER_USE, _MAX_WEIGHT = 1.5, 2.5
_L1, _L2, _FITTING_STEPS = 0.05, 0.01, 1000


@dataclass(frozen=True)
class LinearClassifier:
    """Logistic regression on length-normalized term counts."""

    vocabulary: pa.Array
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        rows, codes, values, _ = _extract_features(texts, self.vocabulary)
        margins = np.bincount(rows, values * self.weights[codes], len(texts))
        return pa.array(_sigmoid(margins + self.bias).round(9))


@dataclass(frozen=True)
class ToxicityModel:
    """The classifier, with the voters and label model used to train it."""

    classifier: LinearClassifier
    voters: Sequence[Voter]
    label_model: LabelModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = SEED_VOTERS,
    max_labelled: int = MAX_LABELLED,
    max_examples: int = MAX_EXAMPLES,
    n_terms: int = N_TERMS,
) -> ToxicityModel:
    """Fit a model on ``docs``, given 0/1 ``labels`` (doc_id, label) for any subset of them.

    Lexicons are mined from at most ``max_labelled`` labelled documents, and the classifier is
    fitted on at most ``max_examples`` weakly labelled ones. Votes are counted over all documents.
    """
    labelled = sample_examples(docs, labels, max_labelled)
    voters = (*voters, *_mine_lexicon_voters(labelled, n_terms))
    if len(voters) > MAX_VOTERS:
        raise ValueError(
            f"at most {MAX_VOTERS} voters can take part, the mined ones included"
        )

    unlabelled = docs.select("text", lit(None).cast("double").alias("label"))
    texts = unlabelled.union(labelled.select("text", "label"))
    vote_pattern = map_text(lambda batch: pa.array(cast_votes(batch, voters)), "long")
    vote_counts = (
        texts.select(vote_pattern.alias("ballot"), "label")
        .groupBy("ballot", "label")
        .count()
    )
    vote_counts = vote_counts.toArrow().sort_by(
        [("ballot", "ascending"), ("label", "ascending")]
    )
    columns = (vote_counts[name].to_numpy() for name in ("ballot", "count", "label"))
    label_model = fit_label_model(*columns, len(voters))

    def predict_soft_labels(batch: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(cast_votes(batch, voters)).round(2))

    sample = sample_examples(
        docs, docs.select("doc_id", lit(0).alias("label")), max_examples
    )
    with_labels = sample.drop("label").join(
        broadcast(labelled.drop("text")), "doc_id", "left"
    )
    label = coalesce("label", map_text(predict_soft_labels, "double"))
    examples = materialize(with_labels.select("text", label.alias("label")))
    return ToxicityModel(_fit_classifier(examples, n_terms), voters, label_model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic.

    Texts are never truncated. Null and empty texts score the same as any text with no vocabulary
    terms, and a model fitted on no documents scores everything low. Each row, including duplicates,
    is scored independently from its text alone. Empty input gives empty output, and an existing
    ``score`` column is replaced.
    """
    return docs.withColumn("score", map_text(model.classifier.scores, "double"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(map_text(model.classifier.scores, "double") < threshold)


def _mine_lexicon_voters(labelled: DataFrame, n_terms: int) -> list[Voter]:
    """Build lexicon voters from terms that predict toxicity.

    Words are split round-robin across several lexicons to decorrelate their errors. Two further
    voters, one for words and one for stems, require multiple matches.
    """
    terms = _select_toxic_terms(labelled, _VOTER_PRECISION, n_terms).to_pylist()
    words = [term for term in terms if ":" not in term]
    stems = [term for term in terms if ":" in term]
    return [
        *(
            LexiconVoter(f"mined {i}", words[i::_MINED_LEXICONS])
            for i in range(_MINED_LEXICONS)
        ),
        LexiconVoter("many mined words", words, min_hits=2, min_share=0.003),
        LexiconVoter("many mined stems", stems, min_hits=2, min_share=0.003),
    ]


def _select_toxic_terms(
    examples: DataFrame, min_precision: float, limit: int
) -> pa.Array:
    """Select terms that predict toxicity, ranked by log-likelihood ratio against the base rate."""

    def compute_partial_llr(count: Column, expected: Column) -> Column:
        return when(count > 0, count * log(count / expected)).otherwise(0.0)

    def compute_term_weights(texts: pa.Array) -> SparseTermMatrix:
        features = _extract_features(texts)
        return features._replace(
            values=np.minimum(_WEIGHT_PER_USE * features.values, _MAX_WEIGHT)
        )

    n_toxic, n_examples = examples.agg(F.sum("label"), F.count("*")).first()
    base_rate = ((n_toxic or 0) + 1) / (n_examples + 2)
    counts = compute_term_statistics(examples, compute_term_weights).groupBy("term")
    toxic = F.sum(col("label") * col("total"))
    total = F.sum("total")
    llr = compute_partial_llr(toxic, total * base_rate) + compute_partial_llr(
        total - toxic, total * (1 - base_rate)
    )
    terms = counts.agg(
        (toxic / total).alias("precision"), F.round(llr, 6).alias("ratio")
    )
    candidates = terms.filter(col("precision") >= max(min_precision, base_rate))
    ranked = candidates.filter(col("ratio") >= _MIN_LOG_LIKELIHOOD_RATIO).orderBy(
        desc("ratio"), "term"
    )
    return ranked.limit(limit).toArrow()["term"].combine_chunks()


def _extract_features(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> SparseTermMatrix:
    """Return length-normalized term counts.

    One toxic word can flag a short text; the number needed grows sublinearly with text length.
    """
    batch = TextBatch(texts)
    counts = (
        batch.terms if vocabulary is None else batch.terms.among(vocabulary)
    ).counted()
    return counts._replace(
        values=counts.values / np.sqrt(1 + batch.n_words[counts.rows] / 100)
    )


def _fit_classifier(examples: DataFrame, n_terms: int) -> LinearClassifier:
    vocabulary = _select_toxic_terms(examples, _FEATURE_PRECISION, n_terms)

    def vectorize(texts: pa.Array) -> pa.Array:
        rows, codes, values, _ = _extract_features(texts, vocabulary)
        entries = pa.StructArray.from_arrays([codes, values], ["code", "value"])
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(rows, minlength=len(texts))), entries
        )

    features = map_text(vectorize, "array<struct<code: bigint, value: double>>")
    table = examples.select(features.alias("cells"), "label").toArrow()
    sparse_vectors = table["cells"].combine_chunks()
    codes, values = (column.to_numpy() for column in sparse_vectors.flatten().flatten())
    rows = sparse_vectors.value_parent_indices().to_numpy()
    params = _fit_logistic_regression(
        rows, codes, values, table["label"].to_numpy(), len(vocabulary)
    )
    return LinearClassifier(vocabulary, params[:-1], params[-1])


def _fit_logistic_regression(
    rows: np.ndarray,
    codes: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    n_terms: int,
) -> np.ndarray:
    """Fit non-negative weights and a bias (last element) by accelerated projected gradient descent.

    A few non-toxic pseudo-examples with no terms keep the bias finite and low.
    """
    targets = np.r_[targets, np.full(4, 0.05)]
    rows = np.r_[rows, np.arange(len(targets))]
    codes = np.r_[codes, np.full(len(targets), n_terms)]
    values = np.r_[values, np.ones(len(targets))]
    is_weight = np.arange(n_terms + 1) < n_terms
    # A diagonal upper bound on the Hessian of the loss gives each parameter a safe step size.
    curvature = np.bincount(codes, values * np.bincount(rows, values)[rows]) / 4 + _L2

    params = lookahead = np.zeros(n_terms + 1)
    for step in range(_FITTING_STEPS):
        errors = _sigmoid(np.bincount(rows, values * lookahead[codes])) - targets
        gradient = np.bincount(codes, values * errors[rows]) + is_weight * (
            _L1 + _L2 * lookahead
        )
        updated = np.maximum(
            lookahead - gradient / curvature, np.where(is_weight, 0, -np.inf)
        )
        params, lookahead = updated, updated + step / (step + 3) * (updated - params)
    return params


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
