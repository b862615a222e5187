"""Language identification with hyperdimensional computing.

Each letter maps to a fixed random bipolar vector. A trigram is encoded by binding its letters:
each vector is rotated by its position and the three are multiplied elementwise. A text vector is
the bundle (sum) of its trigram vectors, and a language prototype is the bundle of its text vectors.
A text is assigned to the prototype with the highest cosine similarity. See Joshi, Halseth and
Kanerva, "Language geometry using random indexing", 2016.

Bipolar vectors are stored as packed bits, so binding is an XOR.
"""

import hashlib
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.llm.tasks import (
    MEGABYTE,
    Batches,
    decode_texts,
    slice_batches,
    limit_arrow_batch_size,
    sum_vectors,
    text_bytes,
)

UNDETERMINED = "und"

# Unrelated texts have a cosine similarity of about 1 / sqrt(DIMENSIONS), or 0.02.
DIMENSIONS = 2048
MIN_SCORE = 0.15

# Minimum held-out texts needed to calibrate a threshold from the 1 / CALIBRATION_TEXTS quantile.
CALIBRATION_TEXTS = 20

# Caps the model size (8 KB per language). More labels than this suggest the wrong column was used.
MAX_LANGUAGES = 2000

_CODE_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")
_CHARACTERS_AT_ONCE = 2**18
_TRIGRAMS_AT_ONCE = 2048
_FIXED_POINT = 2**16
_HELD_OUT, _LEARNED = "h", "l"

Prototypes = Mapping[str, np.ndarray]


class Encoder:
    """Encodes texts as hypervectors. Each letter's vector depends only on the letter itself."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        self._symbol = np.where(
            np.char.isalpha(code_points.view("<U1")), code_points, _SPACE_CODE_POINT
        )
        self._row = np.full(len(code_points), -1, dtype=np.int32)
        self._rotated = np.empty((3, 0, DIMENSIONS // 8), dtype=np.uint8)

    def trigrams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct trigrams of a text and their L2-normalized weights.

        The text is lowercased and each run of non-letters collapses to one space. Weights use the
        square root of the count so that a heavily repeated word doesn't dominate. Both arrays are
        empty if the text has no letters.
        """
        chunks = self._stretches(f"{text.lower()} ")
        chunk_counts = (np.unique(trigrams, return_counts=True) for trigrams in chunks)
        trigrams, counts = reduce(
            lambda *profiles: _merge_profiles(profiles), chunk_counts
        )
        return trigrams, np.sqrt(counts / max(counts.sum(), 1), dtype=np.float32)

    def bundle(self, trigrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the trigram vectors."""
        negative_sum = np.zeros(DIMENSIONS, dtype=weights.dtype)
        for start in range(0, len(trigrams), _TRIGRAMS_AT_ONCE):
            chunk = slice(start, start + _TRIGRAMS_AT_ONCE)
            bits = np.unpackbits(self._bind(trigrams[chunk]), axis=1)
            negative_sum += np.einsum("t,td->d", weights[chunk], bits)
        return weights.sum() - 2 * negative_sum

    def _stretches(self, text: str) -> Iterator[np.ndarray]:
        """Yield all trigrams of a text as packed integers, in chunks of bounded size."""
        symbols = np.array([_SPACE_CODE_POINT])
        for start in range(0, len(text), _CHARACTERS_AT_ONCE):
            encoded = text[start : start + _CHARACTERS_AT_ONCE].encode("utf-32-le")
            symbols = np.concatenate(
                [symbols[-2:], self._symbol[np.frombuffer(encoded, "<u4")]]
            )
            is_letter = symbols != _SPACE_CODE_POINT
            symbols = symbols[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]
            bigrams = symbols[:-2] << _CODE_POINT_BITS | symbols[1:-1]
            yield bigrams << _CODE_POINT_BITS | symbols[2:]

    def _bind(self, trigrams: np.ndarray) -> np.ndarray:
        shifts = _CODE_POINT_BITS * np.arange(3)[:, None]
        letters = trigrams >> shifts & (2**_CODE_POINT_BITS - 1)
        if (unseen := letters[self._row[letters] < 0]).size:
            self._add(np.unique(unseen))
        last, middle, first = (
            vectors.take(rows, axis=0)
            for vectors, rows in zip(self._rotated, self._row[letters], strict=True)
        )
        return first ^ middle ^ last

    def _add(self, letters: np.ndarray) -> None:
        self._row[letters] = self._rotated.shape[1] + np.arange(len(letters))
        vectors = np.stack([letter_bits(chr(letter)) for letter in letters])
        rotated = np.stack([np.roll(vectors, shift, axis=1) for shift in range(3)])
        self._rotated = np.concatenate([self._rotated, rotated], axis=1)


def letter_bits(letter: str) -> np.ndarray:
    """Return a letter's pseudorandom bipolar vector as packed bits, where a set bit means -1."""
    return np.frombuffer(
        hashlib.shake_128(letter.encode()).digest(DIMENSIONS // 8), np.uint8
    )


def learn_prototypes(docs: DataFrame) -> Prototypes:
    """Learn a unit-length prototype for each ``lang`` in ``docs`` in one pass over the texts.

    Texts are weighted equally regardless of length, and duplicate rows are each counted. Rows with
    a null ``lang`` or no letters are ignored. Empty input returns no prototypes.
    """
    return _build_prototypes(_sum_vectors_by_label(docs, F.lit(False)))


def learn_with_thresholds(docs: DataFrame) -> tuple[Prototypes, dict[str, float]]:
    """Learn prototypes from all of ``docs`` and calibrate a score threshold for each language.

    A quarter of the labelled texts is held out, keeping duplicates in the same split, and scored
    against prototypes learned from the rest. The threshold is the midpoint between ``MIN_SCORE``
    and a low quantile of the correctly classified texts' scores, since the quantile alone would
    reject some clean texts. Languages with fewer than ``CALIBRATION_TEXTS`` correctly classified
    held-out texts are omitted from the thresholds.
    """
    is_held_out = F.pmod(F.xxhash64("text"), 4) == 0
    vector_sums = _sum_vectors_by_label(docs, is_held_out)
    train_prototypes = _build_prototypes(
        {key: vector for key, vector in vector_sums.items() if key[0] == _LEARNED}
    )
    held_out_docs = docs.filter(is_held_out & F.col("lang").isNotNull())
    matches = held_out_docs.select(
        "lang", _best_match(docs, train_prototypes).alias("match")
    )
    # Round to limit the number of distinct values the exact percentile keeps in memory.
    correct_score = F.when(
        F.col("match.lang_pred") == F.col("lang"), F.round("match.score", 3)
    )
    score_stats = matches.groupBy("lang").agg(
        F.count(correct_score), F.percentile(correct_score, 1 / CALIBRATION_TEXTS)
    )
    return _build_prototypes(vector_sums), {
        lang: max((quantile + MIN_SCORE) / 2, MIN_SCORE)
        for lang, num_correct, quantile in score_stats.collect()
        if num_correct >= CALIBRATION_TEXTS
    }


def predict_language(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (cosine similarity, 0 to 1) for each row.

    Predictions use the full text and no other column. Null texts and texts without letters get
    ``und`` with score 0, as do all texts if there are no prototypes. Ties are broken by language
    name. Duplicate rows and null ``doc_id`` values are preserved. Empty input returns no rows.
    """
    predictions = docs.select("doc_id", _best_match(docs, prototypes).alias("match"))
    return predictions.select("doc_id", "match.lang_pred", "match.score")


def filter_by_language_score(
    docs: DataFrame,
    prototypes: Prototypes,
    min_score: float = MIN_SCORE,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Keep rows that score above their predicted language's threshold, preserving all columns.

    Languages missing from ``thresholds`` fall back to ``min_score``. Texts without letters are
    dropped. If there are no prototypes, nothing can be scored and ``docs`` is returned unchanged.
    """
    if not prototypes:
        return docs
    match = _best_match(docs, prototypes)
    threshold = F.lit(min_score)
    if thresholds:
        threshold_map = F.create_map(
            *(F.lit(item) for pair in thresholds.items() for item in pair)
        )
        threshold = F.coalesce(
            F.try_element_at(threshold_map, match["lang_pred"]), threshold
        )
    return docs.filter(match["score"] > threshold)


def _sum_vectors_by_label(
    docs: DataFrame, is_held_out: Column
) -> dict[str, np.ndarray]:
    """Sum the labelled texts' vectors, keyed by label prefixed with ``_HELD_OUT`` or ``_LEARNED``."""
    labelled_docs = docs.filter(F.col("lang").isNotNull())
    if (
        num_languages := labelled_docs.select("lang").distinct().count()
    ) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {num_languages} values; at most {MAX_LANGUAGES} can be learned"
        )

    def sum_partition(batches: Batches) -> dict[str, np.ndarray]:
        encoder, sums = Encoder(), defaultdict(float)
        for batch in slice_batches(batches, 4 * MEGABYTE):
            profiles_by_key = defaultdict(list)
            for key, text in zip(
                batch["name"].to_pylist(), decode_texts(batch["text"]), strict=True
            ):
                profiles_by_key[key].append(encoder.trigrams(text))
            # Bundling is linear, so sum the trigram weights first and bundle once per key.
            for key, profiles in profiles_by_key.items():
                sums[key] += encoder.bundle(*_merge_profiles(profiles))
        return {key: np.rint(vector * _FIXED_POINT) for key, vector in sums.items()}

    split_prefix = F.when(is_held_out, _HELD_OUT).otherwise(_LEARNED)
    keyed_texts = labelled_docs.select(
        F.concat(split_prefix, "lang").alias("name"), text_bytes()
    )
    return sum_vectors(keyed_texts, sum_partition)


def _build_prototypes(vector_sums: Mapping[str, np.ndarray]) -> Prototypes:
    sums_by_lang = defaultdict(int)
    for key, vector in vector_sums.items():
        sums_by_lang[key[1:]] += vector
    return {
        lang: (vector / np.linalg.norm(vector)).astype(np.float32)
        for lang, vector in sums_by_lang.items()
        if vector.any()
    }


def _merge_profiles(
    profiles: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge trigram profiles, summing the weights of each distinct trigram."""
    trigrams, weights = map(np.concatenate, zip(*profiles, strict=True))
    encoded = pa.array(trigrams).dictionary_encode()
    return encoded.dictionary.to_numpy(), np.bincount(
        encoded.indices.to_numpy(), weights
    ).astype(float)


def _best_match(docs: DataFrame, prototypes: Prototypes) -> Column:
    limit_arrow_batch_size(docs.sparkSession)
    languages = sorted(prototypes)
    prototype_matrix = docs.sparkSession.sparkContext.broadcast(
        np.array([*map(prototypes.get, languages)])
    )
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    def classify_text(encoder: Encoder, text: str) -> tuple[str, float]:
        vector = encoder.bundle(*encoder.trigrams(text))
        if not languages or not vector.any():
            return UNDETERMINED, 0.0
        similarities = (prototype_matrix.value * vector).sum(axis=1) / np.linalg.norm(
            vector
        )
        best_index = similarities.argmax()
        return languages[best_index], min(
            max(float(similarities[best_index]), 0.0), 1.0
        )

    @F.arrow_udf("lang_pred string, score double")
    def best_match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder()
        for texts in batches:
            yield pa.array(
                [classify_text(encoder, text) for text in decode_texts(texts)],
                result_type,
            )

    return best_match(text_bytes())
