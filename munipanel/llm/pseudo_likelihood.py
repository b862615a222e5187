"""Score documents by masked pseudo-likelihood using a model trained on the full corpus.

A document's score is the sum of the log-probabilities that a ``WindowNetwork`` assigns to each
token when that token is masked. See Salazar et al., "Masked language model scoring", 2020.

Texts are tokenized on ASCII whitespace without normalization. Frequent words get a dedicated id.
Other words are hashed into buckets by prefix and suffix, and share the bucket's probability in
proportion to their counts. Counts for every word in the corpus are stored in a Spark table.

Training uses local gradient descent with model averaging. The corpus is split by hash across
training steps. In each step, every task trains a copy of the network on its partition, and Spark
averages the copies weighted by token count.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munipanel.llm.tasks import (
    MEGABYTE,
    Batches,
    slice_batches,
    map_batches,
    share,
    sum_vectors,
    text_bytes,
)
from munipanel.llm.window_network import NetworkShape, WindowNetwork
from munipanel.sources.scratch import StagedResult, materialize

DEFAULT_SHAPE = NetworkShape()
STEPS_PER_EPOCH = 3
LEARNING_RATE = 0.15
BATCH_SIZE = 2048

# Size limit for broadcasting the most frequent words' counts, which keeps hot keys out of the join
# that looks up the remaining counts. It only affects where a count is looked up, not its value.
HOT_WORD_BYTES = 4 * MEGABYTE

_FIXED_POINT = 2**12
_LOG_FIXED_POINT = 2**24

# Knuth's multiplicative hash constant (2 ** 32 / golden ratio), which spreads similar keys evenly.
_HASH_MULTIPLIER = 2654435761


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to token ids: frequent ``words`` first, then hash buckets, then a boundary token.

    ``counts`` holds the number of occurrences of each id.
    """

    words: pa.Array
    buckets: int
    counts: np.ndarray

    def ids(self, words: pa.Array) -> np.ndarray:
        """Return the token id of each word."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        return np.where(
            indices >= 0,
            indices,
            len(self.words) + _hash_to_buckets(words, self.buckets),
        )


@dataclass(frozen=True)
class LanguageModel:
    """Model state needed for scoring. Only ``word_counts`` grows with the corpus."""

    vocabulary: Vocabulary
    network: WindowNetwork
    word_counts: DataFrame


class _Windows:
    """Context windows over a batch of texts, concatenated with boundary tokens between them."""

    def __init__(
        self, texts: pa.Array, vocabulary: Vocabulary, shape: NetworkShape
    ) -> None:
        self._shape = shape
        words, self.lengths = _words(texts)
        self.text_number = np.repeat(np.arange(len(texts)), self.lengths)
        self.words = words
        self.targets = vocabulary.ids(words)
        self._place = np.arange(len(words)) + shape.radius * (self.text_number + 1)
        self._tokens = np.full(
            len(words) + shape.radius * (len(texts) + 1), shape.tokens - 1
        )
        self._tokens[self._place] = self.targets
        self._around = np.delete(
            np.arange(-shape.radius, shape.radius + 1), shape.radius
        )

    def batches(
        self, masked_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield mini-batches of (indices, contexts, target ids), each sorted by target class."""
        for start in range(0, len(masked_indices), BATCH_SIZE):
            indices = masked_indices[start : start + BATCH_SIZE]
            classes = (self.targets[indices] // self._shape.class_size).astype(
                np.uint16
            )
            indices = indices[np.argsort(classes, kind="stable")]
            yield indices, self._tokens[
                self._place[indices, None] + self._around
            ], self.targets[indices]

    def counted(self, indices: np.ndarray) -> pa.ListArray:
        """Return each text's distinct words and their counts among the tokens at ``indices``."""
        encoded = self.words.take(indices).dictionary_encode()
        text_word_keys = self.text_number[indices] << 32 | encoded.indices.to_numpy()
        unique_keys, counts = np.unique(text_word_keys, return_counts=True)
        words = encoded.dictionary.take(unique_keys & (2**32 - 1))
        offsets = np.searchsorted(
            unique_keys >> 32, np.arange(len(self.lengths) + 1)
        ).astype(np.int32)
        entries = pa.StructArray.from_arrays(
            [words, pa.array(counts)], ["word", "repeats"]
        )
        return pa.ListArray.from_arrays(offsets, entries)


def count_words(docs: DataFrame, tokens: int) -> DataFrame:
    """Materialize a table of each ``word`` in ``docs`` with its ``bucket`` and exact count ``n``."""
    num_buckets = _bucket_count(tokens)

    def count_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, 8 * MEGABYTE):
            words, counts = pc.value_counts(_words(batch["text"])[0]).flatten()
            yield pa.record_batch(
                {
                    "word": words,
                    "bucket": _hash_to_buckets(words, num_buckets),
                    "n": counts,
                }
            )

    partial_counts = map_batches(
        docs.select(text_bytes()), count_partition, "word binary, bucket long, n long"
    )
    return materialize(
        partial_counts.groupBy("word", "bucket").agg(F.sum("n").alias("n"))
    )


def build_vocabulary(word_counts: DataFrame, tokens: int) -> Vocabulary:
    """Build a vocabulary from the output of ``count_words``.

    Three quarters of the ids go to the most frequent words, with ties broken by byte order.
    """
    num_buckets = _bucket_count(tokens)
    top_words = (
        word_counts.orderBy(F.desc("n"), "word")
        .limit(tokens - num_buckets - 1)
        .collect()
    )

    counts = np.zeros(tokens)
    for bucket, occurrences in word_counts.groupBy("bucket").agg(F.sum("n")).collect():
        counts[len(top_words) + bucket] = occurrences
    for token_id, (_, bucket, occurrences) in enumerate(top_words):
        counts[token_id] = occurrences
        counts[len(top_words) + bucket] -= occurrences
    return Vocabulary(
        pa.array([bytes(row.word) for row in top_words], pa.binary()),
        num_buckets,
        counts,
    )


def train(
    docs: DataFrame, shape: NetworkShape = DEFAULT_SHAPE, epochs: int = 1
) -> LanguageModel:
    """Train a language model on the full text of every row in ``docs`` for ``epochs`` epochs.

    Each epoch masks every token once. Null and empty texts are ignored, and duplicate rows are each
    counted. Empty input leaves the network untrained. The weights depend on input partitioning.
    """
    word_counts = count_words(docs, shape.tokens)
    vocabulary = build_vocabulary(word_counts, shape.tokens)
    network = WindowNetwork.untrained(shape, vocabulary.counts)
    assigned_step = F.pmod(F.xxhash64("doc_id"), STEPS_PER_EPOCH)
    for step in range(epochs * STEPS_PER_EPOCH):
        texts = docs.filter(assigned_step == step % STEPS_PER_EPOCH).select(
            text_bytes()
        )
        network = _train_step(network, vocabulary, texts, step)
    return LanguageModel(vocabulary, network, word_counts)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row of ``docs`` by masking its tokens one at a time.

    Returns ``doc_id``, ``n_tokens``, the total ``pseudo_log_likelihood`` in nats and
    ``pseudo_perplexity``, which is comparable across text lengths. Null texts and texts without
    words score 0 with a null perplexity. Duplicate rows and null ``doc_id`` values are preserved.
    Empty input returns no rows. Words unseen in training are treated as having a count of 1.
    """
    hot_counts, cold_counts = _split_hot_cold_words(model.word_counts)
    with StagedResult(
        _partial_scores(docs, model.vocabulary, model.network, hot_counts)
    ) as partial_scores:
        cold_words = partial_scores.rows.select("row", F.inline("cold"))
        # Fixed-point integers make the sums order-independent. Skip counts of 1, as log(1) is 0.
        log_count = (
            (F.log("n") * _LOG_FIXED_POINT + 0.5).cast("long").alias("log_count")
        )
        cold_scores = (
            cold_words.join(
                cold_counts.filter(F.col("n") > 1).select("word", log_count), "word"
            )
            .groupBy("row")
            .agg(
                (F.sum(F.col("repeats") * F.col("log_count")) / _LOG_FIXED_POINT).alias(
                    "rest"
                )
            )
        )
        log_likelihood = F.col("sum") + F.zeroifnull("rest")
        return materialize(
            partial_scores.rows.join(cold_scores, "row", "left").select(
                "doc_id",
                F.col("n").alias("n_tokens"),
                log_likelihood.alias("pseudo_log_likelihood"),
                F.exp(-F.try_divide(log_likelihood, "n")).alias("pseudo_perplexity"),
            )
        )


def _split_hot_cold_words(word_counts: DataFrame) -> tuple[pa.Table, DataFrame]:
    """Split word counts into the most frequent that fit in ``HOT_WORD_BYTES`` and the rest."""
    # Arrow uses 12 bytes per word for its offset and count.
    sizes_by_count = (
        word_counts.groupBy("n").agg(F.sum(F.length("word") + 12)).collect()
    )
    remaining_bytes = HOT_WORD_BYTES
    max_cold_count = 0
    for count, size in sorted(sizes_by_count, reverse=True):
        if (remaining_bytes := remaining_bytes - size) < 0:
            max_cold_count = count
            break
    is_hot = F.col("n") > max_cold_count
    return word_counts.filter(is_hot).select("word", "n").toArrow(), word_counts.filter(
        ~is_hot
    )


def _partial_scores(
    docs: DataFrame,
    vocabulary: Vocabulary,
    network: WindowNetwork,
    hot_counts: pa.Table,
) -> DataFrame:
    """Compute token count ``n`` and score ``sum`` per ``row``, excluding ``cold`` word log-counts."""
    hot_lookup = share(
        docs.sparkSession,
        (hot_counts["word"].combine_chunks(), np.log(hot_counts["n"].to_numpy())),
    )
    log_id_counts = np.log(np.maximum(vocabulary.counts, 1))

    def score_partition(batches: Batches) -> Batches:
        hot_words, log_hot_counts = hot_lookup.value
        for batch in slice_batches(batches, 2 * MEGABYTE):
            windows = _Windows(batch["text"], vocabulary, network.shape)
            scores = np.zeros(len(windows.targets))
            for indices, contexts, targets in windows.batches(np.arange(len(scores))):
                scores[indices] = network.log_probabilities(contexts, targets)

            bucketed_indices = np.flatnonzero(windows.targets >= len(vocabulary.words))
            hot_indices = (
                pc.index_in(windows.words.take(bucketed_indices), hot_words)
                .fill_null(-1)
                .to_numpy()
            )
            scores[bucketed_indices] -= log_id_counts[windows.targets[bucketed_indices]]
            scores[bucketed_indices[hot_indices >= 0]] += log_hot_counts[
                hot_indices[hot_indices >= 0]
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n": windows.lengths,
                    "sum": np.bincount(windows.text_number, scores, len(batch)).astype(
                        float
                    ),
                    "cold": windows.counted(bucketed_indices[hot_indices < 0]),
                }
            )

    schema = "doc_id long, n long, sum double, cold array<struct<word: binary, repeats: long>>"
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
    return map_batches(texts, score_partition, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _train_step(
    initial_network: WindowNetwork, vocabulary: Vocabulary, texts: DataFrame, step: int
) -> WindowNetwork:
    shape = initial_network.shape
    initial_weights = initial_network.weights
    learning_rate = LEARNING_RATE / (1 + step) ** 0.5

    def train_partition(batches: Batches) -> dict[str, np.ndarray]:
        network = WindowNetwork(shape, initial_weights.copy())
        rng = np.random.default_rng(step)
        num_tokens = 0
        squared_grad_sum = np.ones_like(initial_weights)
        for batch in slice_batches(batches, 2 * MEGABYTE):
            windows = _Windows(batch["text"], vocabulary, shape)
            masked_indices = rng.permutation(len(windows.targets))
            for _, contexts, targets in windows.batches(masked_indices):
                gradient = network.gradient(contexts, targets)
                squared_grad_sum += gradient**2
                network.weights[:] -= (
                    learning_rate * gradient / np.sqrt(squared_grad_sum)
                )
            num_tokens += len(masked_indices)
        weighted_delta = np.rint(
            (network.weights - initial_weights).astype(float)
            * num_tokens
            * _FIXED_POINT
        )
        return (
            {"change": weighted_delta, "seen": np.array([num_tokens])}
            if num_tokens
            else {}
        )

    sums = sum_vectors(texts, train_partition)
    mean_delta = sums["change"] / sums["seen"] / _FIXED_POINT if sums else 0
    return WindowNetwork(shape, (initial_weights + mean_delta).astype(np.float32))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace; return the flattened words and the word count per text."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = parts.flatten().view(pa.binary())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    text_indices = pc.list_parent_indices(parts).to_numpy()[is_nonempty]
    return words.filter(is_nonempty), np.bincount(text_indices, minlength=len(texts))


def _bucket_count(tokens: int) -> int:
    return tokens // 4 - 1


def _hash_to_buckets(words: pa.Array, num_buckets: int) -> np.ndarray:
    """Hash each word by its last two bytes and its first byte's class (e.g. uppercase or digit)."""
    if len(words) == 0:
        return np.zeros(0, dtype=np.int64)
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset)
    data = np.frombuffer(data, np.uint8)
    first = bounds[:-1]
    last = bounds[1:] - 1
    suffix = data[np.maximum(last - 1, first)].astype(np.uint32) << 8 | data[last]
    hashes = (suffix << 3 | data[first] >> 5) * np.uint32(_HASH_MULTIPLIER)
    return hashes.astype(np.int64) * num_buckets >> 32
