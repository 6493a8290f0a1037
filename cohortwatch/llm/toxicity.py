"""Toxicity scoring for text, using the recurrent network in ``gru``.

Each text is split into overlapping word windows, and every window is scored. The text's score is
its maximum window score, with a learned adjustment for the number of windows that look toxic.
A window that scores above those of the clean examples flags a text regardless of its length. Scores
depend only on the text, and there is no built-in word list.

Labels are document-level, so training uses multiple-instance learning (Andrews, Tsochantaridis and
Hofmann, 2002), alternating between fitting and reselecting windows. Toxic documents supply the
windows predicted to be toxic; clean documents supply any window, but mostly hard negatives. Only
frequent words, and words and character n-grams whose counts differ significantly between classes,
get an embedding. This keeps the network from overfitting to the few toxic documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from cohortwatch.llm import gru
from cohortwatch.llm.arrays import lengths_to_offsets, pack, spread, unpack_strings
from cohortwatch.llm.tasks import slices, make_text_udf
from cohortwatch.llm.words import NO_PUNCTUATION, Words, hash_ranges

WINDOW = 48
STRIDE = 40
THRESHOLD = 0.3

_NGRAM_SIZES = range(3, 7)
# A feature is a 32-bit hash, bucketed by its high bits for counting and lookup.
_BUCKET_SHIFT = 10
_NUM_BUCKETS = 1 << (32 - _BUCKET_SHIFT)
_WINDOWS_PER_BATCH = 512
_SLICE_BYTES = 1024 * 1024
_CEILING_MARGIN = 1.0
_MAX_POOLING_WEIGHTS = (0.0, 1.0, 0.0, 0.0)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_documents`` and ``max_bytes`` cap the sample per class."""

    max_documents: int = 3000
    max_bytes: int = 10 * 1024 * 1024
    telling_features: int = 20_000
    frequent_words: int = 500
    min_significance: float = 10
    phases: int = 3
    steps: int = 80
    batch: int = 48
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the feature hash per embedding row, network weights and pooling weights.

    ``pooling`` holds the coefficients for a text's ``summary``. ``clean_ceiling`` is a log-odds
    threshold that almost no window of a clean example exceeds.
    """

    features: np.ndarray
    weights: gru.Weights
    pooling: tuple[float, ...] = _MAX_POOLING_WEIGHTS
    clean_ceiling: float = np.inf

    def __reduce__(self) -> tuple:
        return ToxicityModel, (
            self.features,
            self.weights,
            self.pooling,
            self.clean_ceiling,
        )

    def column(self, spark: SparkSession, text: Column | str) -> Column:
        """Score a text column from 0 to 1. Null and empty texts count as one blank window."""
        broadcast_model = spark.sparkContext.broadcast(self)
        return make_text_udf(
            spark, lambda texts: broadcast_model.value.score(texts), "double"
        )(text)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score of each text."""
        summary = self.summary(_Windows(texts))
        log_odds = np.maximum(
            summary @ self.pooling, summary[:, 1] - self.clean_ceiling
        )
        return pa.array(gru.sigmoid(log_odds))

    def summary(self, windows: "_Windows") -> np.ndarray:
        """Return the pooling features of each text.

        The columns are an intercept, the maximum log-odds, and ``log1p`` of both the soft count of
        toxic windows and the total window count.
        """
        log_odds = self.log_odds(windows).astype(np.float64)
        offsets = windows.bounds[:-1]
        max_log_odds = np.maximum.reduceat(log_odds, offsets)
        counts = np.add.reduceat(gru.sigmoid(log_odds) ** 2, offsets), np.diff(
            windows.bounds
        )
        return np.column_stack(
            [np.ones_like(max_log_odds), max_log_odds, *np.log1p(counts)]
        )

    def log_odds(self, windows: "_Windows") -> np.ndarray:
        """Return the log-odds of every window."""
        embeddings = gru.embed(self.weights, self.spellings(windows))
        return np.concatenate(
            [gru.log_odds(self.weights, embeddings, batch) for batch in windows]
        )

    def spellings(self, windows: "_Windows") -> gru.WordFeatures:
        """Look up the embedding rows of each distinct word. Unknown words map to row 0."""
        ngram_rows, ngram_word_ids = [], []
        for features, word_ids in windows.grams():
            rows = self._rows_of(features)
            in_vocab = np.flatnonzero(rows)
            ngram_rows.append(rows[in_vocab])
            ngram_word_ids.append(word_ids[in_vocab])
        word_rows = self._rows_of(windows.word_features())
        return gru.WordFeatures(
            word_rows, np.concatenate(ngram_rows), np.concatenate(ngram_word_ids)
        )

    def _rows_of(self, features: np.ndarray) -> np.ndarray:
        rows = self._row_of_bucket.take(features >> _BUCKET_SHIFT)
        return rows * (self.features.take(rows) == features)

    @cached_property
    def _row_of_bucket(self) -> np.ndarray:
        rows = np.zeros(_NUM_BUCKETS, np.min_scalar_type(len(self.features)))
        rows[self.features >> _BUCKET_SHIFT] = np.arange(len(self.features))
        return rows


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the network on a seeded sample of whole labelled texts, capped by ``config``.

    ``docs`` has ``doc_id`` and ``text``, and ``labels`` has ``doc_id`` and ``toxic``. Labels other
    than 0 and 1 are ignored, conflicting labels resolve to 1, and near-duplicates are dropped. If
    either class has no examples, nothing can be learned and every text scores 0.
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.max("toxic").alias("toxic")).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sort_keys = [xxhash64(lit(config.seed), "doc_id"), "doc_id"]
    clean, toxic = (
        valid_labels.filter(col("toxic") == label)
        .orderBy(*sort_keys)
        .limit(config.max_documents)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    candidates = texts.join(broadcast(clean.union(toxic)), "doc_id")
    running_bytes = F.sum(octet_length("text") + 1).over(
        Window.partitionBy("toxic").orderBy(*sort_keys)
    )
    eligible = candidates.filter(octet_length("text") < config.max_bytes // 4)
    sample = eligible.withColumn("bytes", running_bytes).filter(
        col("bytes") <= config.max_bytes
    )
    rows = sample.toArrow().sort_by([("bytes", "ascending"), ("text", "ascending")])
    texts_by_class = (
        rows.filter(pc.field("toxic") == label)["text"].unique() for label in (0, 1)
    )
    return train(*texts_by_class, config)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and ``score`` without a shuffle, keeping duplicate and null ids."""
    return docs.select(id_col, model.column(docs.sparkSession, text_col).alias("score"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return docs.filter(model.column(docs.sparkSession, text_col) < threshold)


def train(
    clean: pa.Array, toxic: pa.Array, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the network on clean and toxic texts."""
    rng = np.random.default_rng(config.seed)
    if not (len(clean) and len(toxic)):
        weights = gru.init_weights(np.zeros(1), rng)
        return ToxicityModel(np.zeros(1, np.uint32), weights, (-np.inf, 0, 0, 0))

    datasets = [_Examples(_drop_near_duplicates(texts)) for texts in (clean, toxic)]
    features, evidence = _select_features(datasets, config)
    model = ToxicityModel(features, gru.init_weights(evidence, rng))
    learning_rates = dict.fromkeys(model.weights, 0.02) | {
        "words": 0.004,
        "grams": 0.001,
    }
    optimiser = gru.Adam(model.weights, learning_rates)
    group_size = config.batch // 3
    labels = np.repeat(np.float32([0, 0, 1]), group_size)

    for phase in range(config.phases):
        # The network is untrained in the first phase, so rank windows by feature evidence alone.
        hard_negative_cdf, positive_cdf = (
            dataset.judge(model, by_evidence=not phase) for dataset in datasets
        )
        for step in range(config.steps):
            texts = datasets[0].draw(rng, group_size) + datasets[0].draw(
                rng, group_size, hard_negative_cdf
            )
            windows = _Windows(
                pa.array(texts + datasets[1].draw(rng, group_size, positive_cdf))
            )
            word_features = _apply_dropout(model.spellings(windows), rng)
            word_ids = windows.places(slice(None))
            _, gradients = gru.loss_and_gradients(
                model.weights, word_features, word_ids, labels
            )
            optimiser.step(
                gradients, pace=1 - (phase + step / config.steps) / config.phases
            )
    summaries = [dataset.summary(model) for dataset in datasets]
    ceiling = (
        max(np.quantile(summaries[0][:, 1], 0.999), _CEILING_MARGIN) + _CEILING_MARGIN
    )
    return replace(model, pooling=_fit_pooling(*summaries), clean_ceiling=ceiling)


class _Windows:
    """Sliding word windows over a batch of texts. Each text's last window is aligned to its end.

    Texts shorter than a window are padded with a blank token, the last entry in the vocabulary.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts, NO_PUNCTUATION)
        encoded = pack(words.stream, words.bounds).dictionary_encode()
        self._distinct = pa.concat_arrays(
            [encoded.dictionary, pa.array([b" "], pa.large_binary())]
        )
        self._codes = np.append(
            encoded.indices.to_numpy(), np.int32(len(encoded.dictionary))
        )

        last_start = np.maximum(words.counts - WINDOW, 0)
        windows_per_text = -(-last_start // STRIDE) + 1
        text_idx, window_idx = spread(windows_per_text)
        self.bounds = lengths_to_offsets(windows_per_text)
        self._starts = words.first[text_idx] + np.minimum(
            window_idx * STRIDE, last_start[text_idx]
        )
        self._text_ends = words.first[text_idx + 1]

    def __iter__(self) -> Iterator[np.ndarray]:
        for start in range(0, len(self._starts), _WINDOWS_PER_BATCH):
            yield self.places(slice(start, start + _WINDOWS_PER_BATCH))

    def places(self, window_slice: slice) -> np.ndarray:
        """Return the word id at each position of the selected windows."""
        word_idx = self._starts[window_slice] + np.arange(WINDOW)[:, None]
        return self._codes[
            np.where(word_idx < self._text_ends[window_slice], word_idx, -1)
        ]

    def text(self, window: int) -> bytes:
        """Return the text of a single window."""
        words = self._distinct.take(self.places(slice(window, window + 1)).ravel())
        return unpack_strings(words)[0].tobytes()

    def texts_per_word(self) -> np.ndarray:
        """Return the document frequency of each distinct word."""
        ends = self._text_ends[self.bounds[:-1]]
        text_idx = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        pairs = np.sort(text_idx * len(self._distinct) + self._codes[:-1])
        unique_pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return np.bincount(
            unique_pairs % len(self._distinct), minlength=len(self._distinct)
        )

    def word_features(self) -> np.ndarray:
        """Return the feature hash of each distinct word."""
        data, offsets = unpack_strings(self._distinct)
        hashes = hash_ranges(data.tobytes(), offsets[:-1], np.diff(offsets))
        return hashes.astype(np.uint32)

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per size, the character n-gram hashes of space-padded words and their word ids."""
        padded = " " + unpack_strings(self._distinct)[0].tobytes().decode(
            errors="replace"
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        word_ids = np.cumsum(code_points == ord(" "), dtype=np.int32) - 1
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for size in range(1, _NGRAM_SIZES.stop):
            hashes = hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[size - 1 :]
            hashes *= np.uint32(0x9E3779B1)
            if size in _NGRAM_SIZES:
                within_word = np.flatnonzero(
                    word_ids[: len(hashes)] == word_ids[size - 2 : -1]
                )
                yield hashes[within_word], word_ids[within_word]


class _Examples:
    """The sampled texts of one class, split into windows that are indexed across all texts."""

    def __init__(self, texts: pa.Array) -> None:
        self._parts = [_Windows(texts[chunk]) for chunk in slices(texts, _SLICE_BYTES)]
        self._part_bounds = lengths_to_offsets(
            np.array([part.bounds[-1] for part in self._parts])
        )
        self._per_text = np.concatenate([np.diff(part.bounds) for part in self._parts])

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield feature hashes, the document frequencies of their words, and a whole-word flag."""
        for part in self._parts:
            doc_freqs = part.texts_per_word().astype(np.int32)
            yield part.word_features(), doc_freqs, True
            yield from (
                (features, doc_freqs[word_ids], False)
                for features, word_ids in part.grams()
            )

    def summary(self, model: ToxicityModel) -> np.ndarray:
        """Return the model's pooling features for every text."""
        return np.vstack([model.summary(part) for part in self._parts])

    def judge(self, model: ToxicityModel, by_evidence: bool) -> np.ndarray:
        """Return an unnormalised sampling CDF over each text's top-scoring windows.

        Unless ``by_evidence`` is set, every window predicted to be toxic is also included.
        """
        score_fn = _window_evidence if by_evidence else ToxicityModel.log_odds
        scores = np.concatenate([score_fn(model, part) for part in self._parts])
        offsets = lengths_to_offsets(self._per_text)[:-1]
        max_scores = np.repeat(np.maximum.reduceat(scores, offsets), self._per_text)
        selected = scores >= (max_scores if by_evidence else np.minimum(max_scores, 0))
        selected_per_text = np.add.reduceat(selected, offsets, dtype=np.int64)
        return np.cumsum(selected / np.repeat(selected_per_text, self._per_text))

    def draw(
        self, rng: np.random.Generator, size: int, cdf: np.ndarray | None = None
    ) -> list[bytes]:
        """Sample window texts with replacement, uniformly unless ``cdf`` is given."""
        if cdf is None:
            window_idx = rng.integers(self._part_bounds[-1], size=size)
        else:
            window_idx = np.searchsorted(cdf, rng.random(size) * cdf[-1], side="right")
        part_idx = np.searchsorted(self._part_bounds, window_idx, side="right") - 1
        return [
            self._parts[p].text(w - self._part_bounds[p])
            for p, w in zip(part_idx, window_idx)
        ]


def _drop_near_duplicates(
    texts: pa.Array, width: int = 5, sketch_size: int = 8
) -> pa.Array:
    """Drop each text that shares most of its bottom-k MinHash sketch with earlier texts.

    Near-duplicates of one toxic text would make all its rare words look toxic.
    """
    seen, keep_mask = set(), []
    for chunk in slices(texts, _SLICE_BYTES):
        words = Words(texts[chunk], NO_PUNCTUATION)
        starts, hashes = words.windows(width)
        for text_hashes in np.split(hashes, np.searchsorted(starts, words.first[1:-1])):
            sketch = set(np.sort(text_hashes)[:sketch_size].tolist())
            keep_mask.append(2 * len(sketch & seen) <= len(sketch))
            seen |= sketch
    return texts.filter(keep_mask)


def _window_evidence(model: ToxicityModel, windows: _Windows) -> np.ndarray:
    word_evidence = gru.embed(model.weights, model.spellings(windows)).sum(axis=1)
    return np.concatenate([word_evidence[word_ids].max(axis=0) for word_ids in windows])


def _select_features(
    datasets: list[_Examples], config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hash for each embedding row and its toxicity evidence, from 0 to 1."""
    counts = np.zeros((3, _NUM_BUCKETS), np.int32)
    top_features = np.zeros(_NUM_BUCKETS, np.int64)
    for label, dataset in enumerate(datasets):
        for features, doc_freqs, is_whole_word in dataset.features():
            buckets = features >> _BUCKET_SHIFT
            np.maximum.at(
                top_features, buckets, doc_freqs.astype(np.int64) << 32 | features
            )
            for row in (label, 2) if is_whole_word else (label,):
                np.add.at(counts[row], buckets, doc_freqs)
    candidates = np.flatnonzero(counts[0] + counts[1] > 1)
    n_clean, n_toxic, word_counts = counts[:, candidates]
    base_rate = (n_toxic.sum() + 1) / (n_toxic.sum() + n_clean.sum() + 2)
    toxic_rate = n_toxic / (n_clean + n_toxic)
    # Likelihood-ratio (G-test) statistic of each feature's toxic rate against the base rate.
    significance = 2 * (
        n_toxic * np.log(np.maximum(toxic_rate, 1e-9) / base_rate)
        + n_clean * np.log(np.maximum(1 - toxic_rate, 1e-9) / (1 - base_rate))
    )
    discriminative = np.argsort(-significance, kind="stable")[: config.telling_features]
    discriminative = discriminative[
        significance[discriminative] >= config.min_significance
    ]
    frequent = np.argsort(-word_counts, kind="stable")[: config.frequent_words]
    selected = np.union1d(discriminative, frequent[word_counts[frequent] > 0])
    smoothed_rate = (n_toxic[selected] + 4 * base_rate) / (
        n_clean[selected] + n_toxic[selected] + 4
    )
    evidence = np.maximum((smoothed_rate - base_rate) / (1 - base_rate), 0) ** 3
    return np.append(0, top_features[candidates[selected]]).astype(
        np.uint32
    ), np.append(0, evidence)


def _fit_pooling(
    clean: np.ndarray, toxic: np.ndarray, reg_param: float = 0.3
) -> tuple[float, ...]:
    """Fit a logistic regression on the pooling features, L2-regularised towards max pooling."""
    signed_features = np.vstack([-clean, toxic])
    prior = np.array(_MAX_POOLING_WEIGHTS)
    weights = prior
    for _ in range(50):
        errors = gru.sigmoid(-signed_features @ weights)
        hessian = (
            signed_features.T * errors * (1 - errors)
        ) @ signed_features + reg_param * np.eye(len(prior))
        step = np.linalg.solve(
            hessian, signed_features.T @ errors - reg_param * (weights - prior)
        )
        weights = weights + step / max(1, np.linalg.norm(step))
    return tuple(weights.tolist())


def _apply_dropout(
    word_features: gru.WordFeatures, rng: np.random.Generator
) -> gru.WordFeatures:
    """Randomly mask features so the network learns to recognise a word from any of them."""
    word_rows, ngram_rows, ngram_word_ids = word_features
    ngram_mask = rng.random(len(ngram_rows)) > 0.2
    word_mask = rng.random(len(word_rows)) > 0.3
    return gru.WordFeatures(
        word_rows * word_mask, ngram_rows[ngram_mask], ngram_word_ids[ngram_mask]
    )
