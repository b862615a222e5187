"""Multi-label toxicity classification with a classifier chain.

Each category has a linear model over a text's words and the probabilities of the preceding
categories. Later models are trained on out-of-fold probabilities, so they learn how reliable the
earlier ones are on unseen texts. See Read et al., "Classifier chains for multi-label
classification", 2011.

The chain is fitted on a bounded sample of the labelled rows. It is then applied to every row as
Spark SQL expressions, with no shuffle and no Python on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.llm.sparse_logistic import MIN_SUPPORT, LinearModel, Presence, fit
from munipanel.llm.tasks import MEGABYTE, text_bytes
from munipanel.operators.joins import LookupTable
from munipanel.operators.ranking import with_running_total
from munipanel.sources.scratch import StagedResult

FOLDS = 4
THRESHOLD = 0.5

# Maximum size of the training sample. Each row counts as at least ``MIN_ROW_BYTES``.
SAMPLE_BYTES = 64 * MEGABYTE
MIN_ROW_BYTES = 512

# Word prefixes of these lengths are also features, so that models generalize across inflections.
STEM_LENGTHS = (4, 6)

# Common English terms for two kinds of abuse, used by ``weak_labels_from_lexicon`` to refine a label.
LEXICON = {
    "insult": "bastard clown creep cretin dumb fool idiot imbecile jerk loser moron stupid",
    "contempt": "disgusting filthy garbage pathetic scum trash useless vermin vile worthless",
}

_ROWS_PER_BATCH = 1024

ClassifierChain = Mapping[str, LinearModel]


def weak_labels_from_lexicon(
    label: str, lexicon: Mapping[str, str] = LEXICON
) -> dict[str, Column]:
    """Derive weak category labels for ``train_chain`` from a single annotated overall ``label``.

    A toxic text belongs to every category with a term in the text. The overall label comes last, so
    its model can use all the categories and learn what they miss. The lexicon is used only for
    labelling and is not a model input.
    """
    is_toxic = F.col(label) != 0
    categories = {
        name: F.when(
            is_toxic, F.arrays_overlap(_words(), F.lit(terms.split()))
        ).otherwise(is_toxic)
        for name, terms in lexicon.items()
    }
    return categories | {label: is_toxic}


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column],
    sample_bytes: int = SAMPLE_BYTES,
) -> ClassifierChain:
    """Fit one model for each of the ``categories``, in order.

    ``labels`` has ``doc_id`` and label columns. A category is an expression over those and ``text``
    that is true or non-zero for positive rows, and null where unknown. If the labelled texts
    exceed ``sample_bytes``, whole documents are sampled by a hash of their ids, up to that size.

    Labels without a document are ignored, and null text has no words. Rows with identical text and
    labels are deduplicated and share a fold. A category without positive rows is never predicted.
    """
    targets = [value.cast("boolean").cast("double") for value in categories.values()]
    sample = (
        _sample_labelled_docs(docs, labels, sample_bytes)
        .select(
            F.xxhash64(text_bytes()).alias("hash"),
            F.array(*targets).alias("targets"),
            _hashed_features().alias("features"),
        )
        .distinct()
        .orderBy("hash")
        .toArrow()
    )
    label_matrix = (
        pc.list_flatten(sample["targets"]).to_numpy().reshape(-1, len(categories))
    )
    presence, hashes = _build_presence_matrix(
        sample["features"], (label_matrix == 1).any(axis=1)
    )
    models = fit_chain(presence, label_matrix, sample["hash"].to_numpy() % FOLDS)
    return {
        name: replace(
            model, weights={hashes[key]: value for key, value in model.weights.items()}
        )
        for name, model in zip(categories, models, strict=True)
    }


def fit_chain(
    presence: Presence, labels: np.ndarray, folds: np.ndarray
) -> list[LinearModel]:
    """Fit a model per ``labels`` column, using earlier models' out-of-fold probabilities."""
    oof_probs, models = np.empty((len(labels), 0)), []
    for target in labels.T:
        models.append(fit(presence, oof_probs, target))
        if len(models) < labels.shape[1]:
            oof_probs = np.column_stack(
                [oof_probs, predict_out_of_fold(presence, oof_probs, target, folds)]
            )
    return models


def predict_out_of_fold(
    presence: Presence, inputs: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with a model trained on the labels of the other folds."""
    probabilities = np.zeros(len(labels))
    for fold in np.unique(folds):
        held_out = folds == fold
        model = fit(presence, inputs, np.where(held_out, np.nan, labels))
        probabilities[held_out] = model.probabilities(presence, inputs)[held_out]
    return probabilities


def classify(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, with ``NAME_probability`` and ``NAME`` for every category.

    ``NAME`` is true if the probability exceeds ``threshold``. The full text is scored, and a null
    or empty one scores like a text with no model features. A null ``doc_id`` stays null.
    """
    model_features = sorted(
        {feature for model in chain.values() for feature in model.weights}
    )
    active_features = F.array_intersect(
        _hashed_features(), _array_literal(model_features, "int")
    )
    # The explode prevents Spark from recomputing the features for every category.
    rows = docs.select("doc_id", F.explode(F.array(active_features)).alias("features"))

    prob_columns: list[str] = []
    for name, model in chain.items():
        logit = _feature_log_odds(model) + sum(
            F.col(column) * slope
            for column, slope in zip(prob_columns, model.slopes, strict=True)
        )
        prob_columns.append(f"{name}_probability")
        rows = rows.withColumn(prob_columns[-1], 1 / (1 + F.exp(-logit)))
    predictions = [
        (F.col(f"{name}_probability") > threshold).alias(name) for name in chain
    ]
    return rows.select("doc_id", *prob_columns, *predictions)


def _words() -> Column:
    text = F.lower(F.coalesce(F.col("text"), F.lit("")))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def _hashed_features() -> Column:
    """Return the distinct hashes of a text's words and their stems."""

    def hash_word_and_stems(word: Column) -> Column:
        stems = [F.substring(word, 1, length) for length in STEM_LENGTHS]
        return F.array(*map(F.hash, [word, *stems]))

    return F.array_distinct(F.flatten(F.transform(_words(), hash_word_and_stems)))


def _feature_log_odds(model: LinearModel) -> Column:
    weights = F.map_from_arrays(
        _array_literal(list(model.weights), "int"),
        _array_literal(list(model.weights.values()), "double"),
    )
    return F.aggregate(
        "features",
        F.lit(model.bias),
        lambda acc, feature: acc
        + F.coalesce(F.try_element_at(weights, feature), F.lit(0.0)),
    )


def _array_literal(values: Sequence[float], kind: str) -> Column:
    # Parse a single JSON string, since a literal per value would cost one JVM call each.
    return F.from_json(F.lit(str(values)), f"array<{kind}>")


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_bytes: int
) -> DataFrame:
    """Sample whole documents up to ``sample_bytes`` in total, returning labels and ``text``."""
    distinct_labels = labels.drop("text").distinct()
    texts = docs.select("doc_id", "text")
    size = F.greatest(F.length(text_bytes()), F.lit(MIN_ROW_BYTES)).alias("size")
    doc_sizes = (
        texts.select("doc_id", size)
        .join(distinct_labels.select("doc_id"), "doc_id")
        .groupBy("doc_id")
        .agg(F.sum("size").alias("size"), F.xxhash64("doc_id").alias("lot"))
    )
    with StagedResult(doc_sizes) as stage:
        cumulative = with_running_total(stage.rows, [], ["lot"], F.col("size"))
    sampled_ids = cumulative.filter(
        F.col("before") + F.col("size") <= sample_bytes
    ).select("doc_id")
    return LookupTable(distinct_labels.join(sampled_ids, "doc_id"), "doc_id").join(
        texts, "inner"
    )


def _build_presence_matrix(
    features: pa.ChunkedArray, is_positive: np.ndarray
) -> tuple[Presence, list[int]]:
    """Return the matrix of features with enough positive support, and their hashes by index."""
    hashes, support = np.unique(
        pc.list_flatten(features.filter(is_positive)), return_counts=True
    )
    hashes = pa.array(hashes[support >= MIN_SUPPORT], pa.int32())

    def extract_pairs(start: int) -> tuple[np.ndarray, np.ndarray]:
        batch = features[start : start + _ROWS_PER_BATCH]
        feature_indices = (
            pc.index_in(pc.list_flatten(batch), hashes).fill_null(-1).to_numpy()
        )
        rows = start + np.repeat(np.arange(len(batch)), pc.list_value_length(batch))
        return rows[feature_indices >= 0], feature_indices[feature_indices >= 0]

    return (
        Presence.of(map(extract_pairs, range(0, len(features), _ROWS_PER_BATCH))),
        hashes.to_pylist(),
    )
