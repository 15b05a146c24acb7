"""Detect toxic documents by comparing compression under two zstandard dictionaries.

Each dictionary is built from the windows with the highest document frequency in its class. A
window's gain is its compressed length under the ordinary (non-toxic) dictionary minus its length
under the toxic one: positive if it resembles toxic text, negative if it resembles ordinary text.
Toxic documents consist mostly of ordinary windows, so the toxic dictionary is retrained on only the
windows that it compresses better.

A held-out set of labelled documents is then used to map gains to log-likelihood ratios, select the
toxic dictionary size, and calibrate the score of a document's most toxic span of windows.
"""

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.llm.tables import bounded_sample, select_id_and_text, text_or_empty
from lakeline.llm.workers import kept_between_tasks, map_values

# Documents scoring at or above this threshold are classified as toxic.
THRESHOLD = 0.5

# A window is a space-delimited word, split into chunks of this size if longer. Compressed lengths
# are whole bytes, and in a longer window chance matches on other words would mask a toxic term.
WINDOW_BYTES = 32

# Minimum document frequency and gain for a window to be used in retraining the toxic dictionary.
MIN_DOCUMENTS, MIN_GAIN = 2, 2

# Candidate sizes for the toxic dictionary, in bytes.
TOXIC_DICTIONARY_SIZES = tuple(1 << bits for bits in range(4, 16))

# One in this many examples is held out for calibration and excluded from the dictionaries.
CALIBRATION_MODULUS = 4

# Maximum number of window gains cached per process.
WINDOW_CACHE_SIZE = 500_000

# Translation table that maps every non-alphanumeric ASCII character to a space.
PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)

# Pad each window: zstandard doesn't match the last input bytes or compress input that barely shrinks.
WINDOW_TEMPLATE = b" %b " + bytes(24)

Windows = list[bytes]


@dataclass(frozen=True)
class ToxicityModel:
    """The toxic and ordinary compression dictionaries and their calibration parameters.

    ``gain_evidence`` has ascending gains in its first row and their log-likelihood ratios in the
    second. ``weights`` holds the slope and intercept that convert a document's evidence into the
    log-odds that it is toxic.
    """

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    gain_evidence: np.ndarray
    weights: np.ndarray

    def scores(self, texts: Iterable[str]) -> np.ndarray:
        """Return the probability that each text is toxic. A text with no words scores zero."""
        gains = window_gains(self.toxic_dictionary, self.ordinary_dictionary)
        slope, intercept = self.weights

        def compute_log_odds(windows: Windows) -> float:
            if not windows:
                return -np.inf
            return (
                slope * _compute_evidence(gains.of(windows), self.gain_evidence)
                + intercept
            )

        return _sigmoid(
            np.array([compute_log_odds(split_windows(text)) for text in texts])
        )


class WindowGains(dict):
    """Cache of the bytes saved per window by the ``toxic`` dictionary over the ``ordinary`` one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self._toxic = build_compressor(toxic).compress
        self._ordinary = build_compressor(ordinary).compress

    def __missing__(self, window: bytes) -> int:
        if len(self) >= WINDOW_CACHE_SIZE:
            self.clear()
        padded = WINDOW_TEMPLATE % window
        self[window] = gain = len(self._ordinary(padded)) - len(self._toxic(padded))
        return gain

    def of(self, windows: Windows) -> np.ndarray:
        """Return the gain of each window."""
        return np.fromiter(map(self.__getitem__, windows), np.int64, len(windows))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 2_000,
    max_chars: int = 30_000,
    dictionary_bytes: int = 1 << 19,
) -> ToxicityModel:
    """Fit a model on the ``docs`` labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    To bound the data collected to the driver, at most ``max_per_class`` documents are sampled per
    class, and those longer than ``max_chars`` characters are skipped. Null labels are ignored, a
    document with both labels is treated as toxic, and duplicates count once. If no window
    distinguishes the toxic examples (e.g. a class has too few), the model scores every text zero.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    class_counts = dict(labels.groupBy("toxic").count().collect())
    ordinary_ids, toxic_ids = (
        bounded_sample(labels.filter(F.col("toxic") == label), "doc_id", max_per_class)
        for label in (0, 1)
    )
    examples = (
        select_id_and_text(docs)
        .join(F.broadcast(ordinary_ids.union(toxic_ids)), "doc_id")
        .filter(F.length("text") <= max_chars)
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .collect()
    )
    training, calibration = ([], []), ([], [])
    for label, text in sorted({(example.toxic, example.text) for example in examples}):
        if windows := split_windows(text):
            is_held_out = zlib.crc32(text.encode()) % CALIBRATION_MODULUS == 0
            (calibration if is_held_out else training)[label].append(windows)

    ordinary_dictionary = _build_dictionary_content(
        _find_frequent_windows(training[0], 1), dictionary_bytes
    )
    toxic_windows = _rank_toxic_windows(
        training[1], ordinary_dictionary, dictionary_bytes
    )
    if not (toxic_windows and all(training) and all(calibration)):
        return ToxicityModel(b"", b"", np.zeros((2, 1)), np.array([0, -np.inf]))
    candidates = dict.fromkeys(
        _build_dictionary_content(toxic_windows, size)
        for size in TOXIC_DICTIONARY_SIZES
    )
    return _select_best_model(
        candidates,
        ordinary_dictionary,
        *calibration,
        class_counts[1] / sum(class_counts.values()),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the toxicity of each text, replacing any existing one.

    Scores range from 0 to 1 and depend only on the text. Null texts and texts with no words score
    0, and long texts are never truncated. All rows are returned, including duplicates, with their
    other columns unchanged. Empty input produces empty output.
    """
    return docs.withColumn("score", _make_scoring_udf(docs, model)(text_or_empty()))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows of ``docs`` that score below ``THRESHOLD``, with all columns unchanged.

    Rows are scored as in :func:`score_toxicity`, so null and empty texts are kept.
    """
    return docs.filter(_make_scoring_udf(docs, model)(text_or_empty()) < THRESHOLD)


def split_windows(text: str) -> Windows:
    """Lowercase ``text``, replace ASCII punctuation with spaces, and split it into windows."""
    normalised = text.lower().encode().translate(PUNCTUATION_TO_SPACE)
    words = normalised.split()
    if max(map(len, words), default=0) > WINDOW_BYTES:
        return re.findall(rb"[^ ]{1,%d}" % WINDOW_BYTES, normalised)
    return words


@kept_between_tasks
def window_gains(toxic: bytes, ordinary: bytes) -> WindowGains:
    """Return this process's gain cache for the two dictionaries, reused across tasks."""
    return WindowGains(toxic, ordinary)


def build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that uses ``content`` as its dictionary and ignores very short matches."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=6,
        window_log=21,
        hash_log=19,
        chain_log=20,
        search_log=6,
        write_content_size=0,
    )
    dictionary = zstandard.ZstdCompressionDict(
        b"\1" * 8 + content + b"\1" * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _make_scoring_udf(docs: DataFrame, model: ToxicityModel) -> Callable:
    spark = docs.sparkSession
    return map_values(
        spark, partial(_scores, spark.sparkContext.broadcast(model)), "double"
    )


def _scores(model: Broadcast, texts: pa.Array) -> pa.Array:
    return pa.array(model.value.scores(texts.to_pylist()), pa.float64())


def _find_frequent_windows(documents: list[Windows], min_doc_freq: int) -> Windows:
    """Return the windows found in at least ``min_doc_freq`` documents, most frequent first."""
    doc_freq = Counter(chain.from_iterable(map(set, documents)))
    frequent = (window for window, count in doc_freq.items() if count >= min_doc_freq)
    return sorted(frequent, key=lambda window: (-doc_freq[window], len(window), window))


def _rank_toxic_windows(
    documents: list[Windows], ordinary: bytes, max_bytes: int
) -> Windows:
    """Rank the high-gain windows under an initial dictionary of toxic ``documents``, best first.

    Each document splits one vote evenly among its high-gain windows. An insult that is one of a few
    such windows in many documents therefore outranks the many rare words of a near-duplicated text.
    """
    frequent = _find_frequent_windows(documents, MIN_DOCUMENTS)
    gains = WindowGains(_build_dictionary_content(frequent, max_bytes), ordinary)
    high_gain = {window for window in frequent if gains[window] >= MIN_GAIN}
    votes = Counter()
    for doc_windows in map(high_gain.intersection, documents):
        votes.update({window: 1 / len(doc_windows) for window in doc_windows})
    return sorted(votes, key=lambda window: (-votes[window], window))


def _build_dictionary_content(windows: Windows, max_bytes: int) -> bytes:
    """Join as many leading ``windows`` as fit, reversed because matches at the end are cheapest."""
    num_windows = np.searchsorted(
        np.cumsum([len(window) + 1 for window in windows]), max_bytes
    )
    return b" %b " % b" ".join(reversed(windows[:num_windows]))


def _select_best_model(
    toxic_dictionaries: Iterable[bytes],
    ordinary_dictionary: bytes,
    ordinary: list[Windows],
    toxic: list[Windows],
    toxic_prior: float,
) -> ToxicityModel:
    """Calibrate a model for each toxic dictionary and return the one with the lowest loss."""
    window_ids: dict[bytes, int] = {}
    documents = [
        np.array([window_ids.setdefault(window, len(window_ids)) for window in windows])
        for windows in toxic + ordinary
    ]
    is_toxic = np.arange(len(documents)) < len(toxic)
    # The classes were sampled separately, so reweight them to match the label distribution.
    sample_weights = np.where(
        is_toxic, toxic_prior / len(toxic), (1 - toxic_prior) / len(ordinary)
    )

    def get_compressed_lengths(dictionary: bytes) -> np.ndarray:
        compress = build_compressor(dictionary).compress
        return np.array(
            [len(compress(WINDOW_TEMPLATE % window)) for window in window_ids]
        )

    ordinary_lengths = get_compressed_lengths(ordinary_dictionary)
    models = []
    for dictionary in toxic_dictionaries:
        gain_by_id = ordinary_lengths - get_compressed_lengths(dictionary)
        gains = [gain_by_id[document] for document in documents]
        evidence = _fit_gain_evidence(
            *map(np.concatenate, (gains[: len(toxic)], gains[len(toxic) :]))
        )
        features = np.array(
            [(_compute_evidence(doc_gains, evidence), 1.0) for doc_gains in gains]
        )
        weights, loss = _fit_logistic_regression(
            features, is_toxic, sample_weights * len(gains)
        )
        models.append(
            (loss, ToxicityModel(dictionary, ordinary_dictionary, evidence, weights))
        )
    return min(models, key=lambda candidate: candidate[0])[1]


def _fit_gain_evidence(toxic: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Fit a log-likelihood ratio to each gain by isotonic regression (pool adjacent violators)."""
    smoothing, pools = 0.5 / len(ordinary), []

    def likelihood_ratio(pool: np.ndarray) -> float:
        return (pool[0] + smoothing) / (pool[1] + smoothing)

    gains = np.union1d(toxic, ordinary)
    for gain in gains:
        pools.append(np.array([np.mean(toxic == gain), np.mean(ordinary == gain), 1]))
        while len(pools) > 1 and likelihood_ratio(pools[-2]) >= likelihood_ratio(
            pools[-1]
        ):
            pools.append(pools.pop() + pools.pop())
    return np.array(
        [
            gains,
            np.log(
                [likelihood_ratio(pool) for pool in pools for _ in range(int(pool[2]))]
            ),
        ]
    )


def _compute_evidence(gains: np.ndarray, gain_evidence: np.ndarray) -> float:
    """Return how far the most toxic span of windows exceeds chance, on a log-like (arcsinh) scale.

    Among n ordinary windows, some span reaches a log-likelihood ratio of log n by chance alone.
    """
    prefix_sums = np.concatenate([[0], np.interp(gains, *gain_evidence).cumsum()])
    max_span_sum = (prefix_sums - np.minimum.accumulate(prefix_sums)).max()
    return np.arcsinh(max_span_sum - np.log1p(len(gains)))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression by Newton's method with step halving; return (weights, loss)."""
    ridge, weights = 0.1, np.zeros(features.shape[1])

    def loss(w: np.ndarray) -> float:
        logits = features @ w
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + ridge * w @ w / 2
        )

    while True:
        p = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (p - labels)) + ridge * weights
        hessian = features.T * (
            sample_weights * p * (1 - p)
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights - step) < 1e-9:
            return weights - step, loss(weights - step)
        weights = weights - step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
