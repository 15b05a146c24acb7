"""Language identification with sparse multinomial logistic regression.

The features are hashed character n-grams, weighted by TF-IDF with the document frequencies of all
labelled documents. The weights are learned by follow-the-regularised-leader (FTRL-Proximal,
McMahan et al. 2013), whose elastic net penalty leaves most of them at exactly zero. In each pass,
every shard trains independently from the broadcast state, and the shards' updates are averaged.
Probabilities are then calibrated by temperature scaling on held-out examples.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.llm.tables import store, hash_uniform, text_or_empty
from lakeline.llm.workers import (
    Batches,
    map_batches,
    map_values,
    iter_rows,
    slice_batches,
)

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4

# N-grams are counted in chunks of this many characters.
PIECE_CHARS = 1 << 18

# Upper limit on features times languages, which bounds the data broadcast and collected.
MAX_WEIGHTS = 1 << 25

# Training uses SHARDS partitions. One in every CALIBRATING examples is held out for calibration.
SHARDS, CALIBRATING = 4, 5

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class FtrlParams:
    """Per-coordinate learning rate ``alpha / (beta + sqrt(n))``, and the L1 and L2 penalties."""

    alpha: float = 8.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        thresholded = z.clip(-self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` (``z`` and ``n`` per feature and language) in place with one example."""
        z, n = state[features].transpose(1, 0, 2)
        weights = self.weights(z, n)
        errors = _softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        updated_n = n + gradient**2
        z = z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        state[features] = np.stack([z, updated_n], axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``weights`` has one row per feature in ``active``, the features with a non-zero weight.
    ``offsets`` restore each language's prior in the corpus, which downsampling has balanced out.
    """

    languages: list[str]
    idf: np.ndarray
    active: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: Iterable[str]) -> np.ndarray:
        """Return uncalibrated logits, with one row per text and one column per language."""
        feature_to_row = np.full(len(self.idf), len(self.active))
        feature_to_row[self.active] = np.arange(len(self.active))
        weights = np.pad(self.weights, [(0, 1), (0, 0)])
        vectors = (tf_idf(text, self.idf) for text in texts)
        logits = [
            values @ weights.take(feature_to_row[features], axis=0)
            for features, values in vectors
        ]
        return np.array(logits, np.float64).reshape(len(logits), len(self.languages))

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability. Ties go to the first."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = [
            i for i, text in enumerate(texts) if self.languages and has_letter(text)
        ]
        if valid_indices:
            logits = (
                self.logits(texts[i] for i in valid_indices) / self.temperature
                + self.offsets
            )
            predictions[valid_indices] = np.array(self.languages, object)[
                logits.argmax(axis=1)
            ]
            scores[valid_indices] = _softmax(logits).max(axis=1)
        return predictions, scores


def fit_language_model(
    docs: DataFrame,
    max_per_language: int = 5_000,
    feature_bits: int = 18,
    passes: int = 3,
    optimiser: FtrlParams = FtrlParams(),
) -> LanguageModel:
    """Train a language classifier on the full ``text`` and the ``lang`` label of ``docs``.

    Rows with a null language or no letters are ignored. Document frequencies are computed over all
    other rows, including duplicates. Weights and temperature are fitted on at most
    ``max_per_language`` distinct rows per language, whose texts stay on the executors. The model
    does not depend on how ``docs`` is partitioned. With no usable rows, it has no languages.
    """
    sc = docs.sparkSession.sparkContext
    num_features = 1 << feature_bits
    labelled_df = docs.select("doc_id", "text", F.col("lang").cast("string"))
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    max_languages = MAX_WEIGHTS // num_features
    counts = dict(
        labelled_df.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {feature_bits} feature bits"
        )
    languages = sorted(counts)
    if not languages:
        return LanguageModel(
            [], np.ones(num_features), np.zeros(0, int), np.zeros((0, 0)), np.zeros(0)
        )

    idf = _compute_idf(labelled_df, num_features, sum(counts.values()))
    examples_df = _sample_examples(labelled_df, counts, max_per_language)
    state = np.zeros((num_features, 2, len(languages)), np.float32)
    for epoch in range(passes):
        broadcast_state = sc.broadcast((optimiser, idf, state))
        state = state + _run_training_pass(
            examples_df.filter("NOT calibrates"), broadcast_state, epoch
        )
        broadcast_state.unpersist()

    weights = optimiser.weights(state[:, 0], state[:, 1])
    active = np.flatnonzero(weights.any(axis=1))
    offsets = np.log([max(counts[lang] / max_per_language, 1) for lang in languages])
    model = LanguageModel(languages, idf, active, weights[active], offsets)
    return _calibrate_model(model, examples_df.filter("calibrates"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred`` column of ``docs`` and its probability, ``score``.

    Both depend only on the text, which is never truncated. A null text or one with no letters gets
    ``und`` and a score of 0, as does every text if the model has no languages. All rows are
    returned, including duplicates, with other columns unchanged. Empty input returns no rows.
    """
    spark = docs.sparkSession
    predict = partial(_predict_batch, spark.sparkContext.broadcast(model))
    prediction = map_values(spark, predict, "struct<lang_pred: string, score: double>")(
        text_or_empty()
    )
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def has_letter(text: str) -> bool:
    """Return whether ``text`` contains a letter in any script."""
    return any(map(str.isalpha, text))


def count_ngrams(text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash lowercased n-grams into ``size`` buckets; return the sorted indices and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    shift = np.uint32(33 - size.bit_length())

    def hash_chunk(start: int) -> np.ndarray:
        chunk = code_points[start : start + PIECE_CHARS + MAX_NGRAM_LENGTH - 1]
        hashes = _HASH_MULTIPLIER
        ngram_hashes = []
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes ^ chunk[offset:]) * _HASH_MULTIPLIER
            ngram_hashes.append(hashes[:PIECE_CHARS])
            hashes = hashes[:-1]
        return np.concatenate(ngram_hashes) >> shift

    if len(code_points) <= PIECE_CHARS:
        return np.unique(hash_chunk(0), return_counts=True)
    starts = range(0, len(code_points), PIECE_CHARS)
    counts = sum(np.bincount(hash_chunk(start), minlength=size) for start in starts)
    return np.flatnonzero(counts), counts[counts > 0]


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices of ``text`` and their L2-normalised, sublinear TF-IDF values."""
    features, counts = count_ngrams(text, len(idf))
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / np.sqrt(values @ values)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature in [0.01, 100] that minimises the log loss of ``logits``.

    Uses Platt's label smoothing to avoid overconfidence on a small, perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    label_logits = logits[np.arange(len(labels)), labels]
    observed = ((1 - smoothing) * label_logits + smoothing * logits.mean(axis=1)).sum()
    # The loss is minimal where the expected logit equals the observed one. The expected logit
    # decreases as the temperature rises, so bisection finds that point.
    low, high = 0.01, 100.0
    while high > 1.000001 * low:
        middle = np.sqrt(low * high)
        expected = (_softmax(logits / middle) * logits).sum()
        low, high = (middle, high) if expected > observed else (low, middle)
    return float(high)


def _compute_idf(labelled_df: DataFrame, size: int, num_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Batches) -> Batches:
        doc_freqs = np.zeros(size, np.int64)
        for (text,) in iter_rows(slice_batches(batches, "text")):
            doc_freqs[count_ngrams(text, size)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    partial_counts_df = map_batches(
        labelled_df.select("text"), count_doc_freqs, "feature bigint, n bigint"
    )
    total_counts = (
        partial_counts_df.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    )
    doc_freqs = np.zeros(size)
    doc_freqs[total_counts["feature"].to_numpy()] = total_counts["n"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _sample_examples(
    labelled_df: DataFrame, counts: dict[str, int], most: int
) -> DataFrame:
    """Sample at most ``most`` distinct rows per language, with the language index as ``label``.

    The sampled rows with the highest ``draw`` (a uniform hash) in each language are held out for
    calibration and flagged with ``calibrates``.
    """
    languages = sorted(counts)
    label = F.col("label")
    sample_key = F.col("draw")
    lang_index = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    fractions = F.lit([(1.1 * most + 50) / counts[lang] for lang in languages])
    sampled_df = labelled_df.withColumns(
        {"label": lang_index, "draw": hash_uniform("doc_id", "text")}
    )
    sampled_df = sampled_df.filter(sample_key < fractions[label]).dropDuplicates(
        ["label", "draw"]
    )
    sampled_df = store(sampled_df.select("text", "label", "draw"), "language-examples")

    keys_by_label = [[] for _ in languages]
    for row in sorted(sampled_df.select(label, sample_key).collect()):
        keys_by_label[row.label].append(row.draw)
    selected_keys = [keys[:most] or [0.0] for keys in keys_by_label]
    sample_cutoffs = F.lit([keys[-1] for keys in selected_keys])
    train_cutoffs = F.lit(
        [keys[-1 - len(keys) // CALIBRATING] for keys in selected_keys]
    )
    return sampled_df.filter(sample_key <= sample_cutoffs[label]).withColumn(
        "calibrates", sample_key > train_cutoffs[label]
    )


def _run_training_pass(
    examples_df: DataFrame, broadcast_state: Broadcast, number: int
) -> np.ndarray:
    """Run training pass ``number`` on each shard and return the mean state update."""

    def train_shard(batches: Batches) -> Batches:
        optimiser, idf, initial_state = broadcast_state.value
        state = initial_state.copy()
        for text, label in iter_rows(slice_batches(batches, "text")):
            optimiser.learn(state, *tf_idf(text, idf), label)
        delta = (state - initial_state).ravel()
        yield pa.record_batch({"cell": np.flatnonzero(delta), "by": delta[delta != 0]})

    sharded_df = examples_df.repartitionById(SHARDS, F.hash("draw"))
    sharded_df = sharded_df.sortWithinPartitions(
        F.xxhash64("label", "draw", F.lit(number))
    )
    deltas_df = map_batches(
        sharded_df.select("text", "label"), train_shard, "cell bigint, by float"
    )
    delta_sums = (
        deltas_df.groupBy("cell").agg(F.sum("by").cast("float").alias("by")).toArrow()
    )
    mean_delta = np.zeros_like(broadcast_state.value[-1])
    mean_delta.flat[delta_sums["cell"].to_numpy()] = (
        delta_sums["by"].to_numpy() / SHARDS
    )
    return mean_delta


def _calibrate_model(model: LanguageModel, examples_df: DataFrame) -> LanguageModel:
    spark = examples_df.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def compute_logits(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(broadcast_model.value.logits(texts.to_pylist())),
            pa.list_(pa.float64()),
        )

    logits = map_values(spark, compute_logits, "array<double>")("text").alias("logits")
    rows = sorted(examples_df.select("label", "draw", logits).collect())
    labels = np.array([row.label for row in rows])
    temperature = fit_temperature(np.array([row.logits for row in rows]), labels)
    return replace(model, temperature=temperature)


def _predict_batch(model: Broadcast, texts: pa.Array) -> pa.Array:
    predictions, scores = model.value.predict(texts.to_pylist())
    fields = [pa.array(predictions, pa.string()), pa.array(scores)]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
