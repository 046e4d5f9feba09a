"""Two document quality models, both fitted to labelled documents.

The quality rules reject very short or highly repetitive texts. To catch what these fixed limits miss, an isolation
forest computes an anomaly score from the combined rule statistics, with a rejection threshold calibrated on the
labels. See Liu, Ting and Zhou, "Isolation Forest" (2008).

The quality classifier is a logistic regression on hashed word n-grams. It is trained with the FTRL-Proximal updates
of McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Shards train in parallel and their states
are averaged after every epoch. Scoring is one sparse dot product per text and requires no shuffle.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakledger.llm.batches import (
    WHITESPACE_TRANSLATION,
    HASH_MULTIPLIER,
    WHITESPACE,
    Columns,
    TokenizedTexts,
    apply_text_udf,
    initialize_workers,
    iter_text_chunks,
)
from peakledger.llm.texts import sanitize_text
from peakledger.sources.scratch import new_scratch_path, scratch_folder

REPEAT_WINDOW = 8
SHORT_WORD_BYTES = 3
SYMBOLS = b"#*$%&|<>"

# The scoring job holds out one in FOLDS documents and predicts good quality for scores of at least MIN_QUALITY_SCORE.
FOLDS = 5
MIN_QUALITY_SCORE = 0.3

_COUNTED_CHARACTERS = {
    "n_symbols": SYMBOLS,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_STATISTICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_capitals long, n_punctuation long, n_short_words long, n_echo_words long"
)
# Forest features are ratios so that length alone is not anomalous. Duplicate lines count as repeated words.
_RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_short_words", "n_words"),
    ("n_echo_words", "n_words"),
)
# Round scores to this many decimal places to bound the size of the histogram used for threshold selection.
_SCORE_PLACES = 4


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``(doc_id, label)`` row per document from the 0/1 column ``label_col``.

    Null ids, invalid labels and documents with conflicting labels are dropped.
    """
    parsed = labels.select("doc_id", F.col(label_col).try_cast("int").alias("label"))
    valid = parsed.filter(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    label_ranges = valid.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter(F.col("label") == F.col("highest")).drop("highest")


def sample_training_rows(labelled: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest ``doc_id`` hashes.

    Rows are counted first so that hashes too high to be sampled can be filtered out before the shuffle. The sample
    is independent of input order and partitioning.
    """
    uniform_hash = F.xxhash64(F.lit(seed), "doc_id") / 2.0**64 + 0.5
    oversample_fraction = (2 * max_rows + 100) / max(labelled.count(), 1)
    return (
        labelled.filter(uniform_hash <= oversample_fraction)
        .orderBy(uniform_hash, *labelled.columns)
        .limit(max_rows)
    )


# Quality rules


@dataclass(frozen=True)
class QualityRules:
    """Fixed quality limits and isolation forest hyperparameters.

    The forest is fitted unsupervised on at most ``max_training_rows`` labelled documents. The threshold is calibrated
    on all labelled documents, with a false rejection costing ``false_rejection_cost`` times a false acceptance.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    trees: int = 200
    rows_per_tree: int = 128
    max_training_rows: int = 20_000
    false_rejection_cost: float = 2.0
    seed: int = 0

    def broken_by(self, statistics: Column) -> Column:
        """Return whether the statistics violate a fixed limit."""
        n_words = statistics["n_words"]
        n_repeat_words = statistics["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    starts, hashes = words.ngrams(REPEAT_WINDOW)
    window_keys = hashes * HASH_MULTIPLIER + words.texts[starts].astype(np.uint64)
    _, window_ids, occurrences = np.unique(
        window_keys, return_inverse=True, return_counts=True
    )
    repeated_starts = starts[occurrences[window_ids] > 1]
    mask = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask


def _compute_text_statistics(texts: list[bytes]) -> Columns:
    words = TokenizedTexts(texts, WHITESPACE_TRANSLATION)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    is_short = np.array(
        [len(word) <= SHORT_WORD_BYTES and word.isalpha() for word in words.vocabulary],
        bool,
    )
    is_consecutive_repeat = (words.ids[1:] == words.ids[:-1]) & (
        words.texts[1:] == words.texts[:-1]
    )
    char_counts = {
        name: [len(text) - len(text.translate(None, chars)) for text in texts]
        for name, chars in _COUNTED_CHARACTERS.items()
    }
    return {
        **char_counts,
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, WHITESPACE + _UTF8_CONTINUATION_BYTES))
            for text in texts
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": words.count_per_text(_repeated_window_mask(words)),
        "n_short_words": words.count_per_text(is_short[words.ids]),
        "n_echo_words": words.count_per_text(np.flatnonzero(is_consecutive_repeat)),
    }


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``statistics`` struct for each row. All counts are zero for null or empty text.

    - ``n_words`` and ``word_chars``: words, split on ASCII whitespace, and the code points they contain
    - ``n_symbols``, ``n_capitals`` and ``n_punctuation``: characters in ``SYMBOLS``, A to Z, and ASCII punctuation
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by an eight-word window that occurs more than once
    - ``n_short_words`` and ``n_echo_words``: words of up to three ASCII letters, and repeats of the previous word
    """
    return docs.select(
        "doc_id",
        apply_text_udf("text", _compute_text_statistics, _STATISTICS_SCHEMA).alias(
            "statistics"
        ),
    )


def _ratio_features(statistics: Column) -> Column:
    return F.array(
        *(
            statistics[num] / F.greatest(statistics[denom], F.lit(1))
            for num, denom in _RATIOS
        )
    )


def expected_path_length(n_points: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``n_points`` points."""
    return (
        2 * sum(1 / k for k in range(1, n_points)) - 2 * (n_points - 1) / n_points
        if n_points
        else 0.0
    )


@dataclass(frozen=True)
class IsolationForest:
    """Anomaly detector based on path length: random splits isolate outliers in fewer steps than normal points.

    Each array row is a complete binary tree in which node ``k`` has children ``2k + 1`` and ``2k + 2``. Unsplit
    nodes have an infinite threshold and route every point left, so all paths end on the last level, where
    ``path_lengths`` stores their actual length.
    """

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    height: int
    usual_path: float

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, points_per_tree: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on an independent random subsample of the rows of ``points``."""
        size = min(points_per_tree, len(points))
        height = max(size - 1, 0).bit_length()
        shape = (trees, 2 ** (height + 1) - 1)
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            height,
            expected_path_length(size),
        )
        rng = np.random.default_rng(seed)
        for tree in range(trees):
            forest._split(
                tree, 0, 0, points[rng.choice(len(points), size, replace=False)], rng
            )
        return forest

    def _split(
        self,
        tree: int,
        node: int,
        depth: int,
        points: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        varying_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if depth == self.height or not varying_features.size:
            leftmost_leaf = ((node + 1) << (self.height - depth)) - 1
            self.path_lengths[tree, leftmost_leaf] = depth + expected_path_length(
                len(points)
            )
            return
        feature = rng.choice(varying_features)
        values = points[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        self.features[tree, node], self.thresholds[tree, node] = feature, threshold
        self._split(tree, 2 * node + 1, depth + 1, points[values <= threshold], rng)
        self._split(tree, 2 * node + 2, depth + 1, points[values > threshold], rng)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Score each row from 0 to 1; about 0.5 or less is normal. Returns 0.5 if fitted on fewer than two points."""
        if not self.usual_path:
            return np.full(len(points), 0.5)
        rows = np.arange(len(points))
        total_length = np.zeros(len(points))
        for features, thresholds, lengths in zip(
            self.features, self.thresholds, self.path_lengths, strict=True
        ):
            nodes = np.zeros(len(points), np.intp)
            for _ in range(self.height):
                nodes = (
                    2 * nodes + 1 + (points[rows, features[nodes]] > thresholds[nodes])
                )
            total_length += lengths[nodes]
        return 2.0 ** (-total_length / len(self.features) / self.usual_path)


def _anomaly_score(forest: IsolationForest, features: Column) -> Column:
    @F.arrow_udf("double")
    def score_batch(points: pa.Array) -> pa.Array:
        return pa.array(
            forest.scores(points.flatten().to_numpy().reshape(len(points), -1)).round(
                _SCORE_PLACES
            )
        )

    return score_batch(features)


@dataclass(frozen=True)
class QualityModel:
    """Quality rules, a fitted isolation forest and the maximum accepted anomaly score."""

    rules: QualityRules
    forest: IsolationForest
    max_score: float

    def keeps(self, statistics: Column, anomaly_score: Column) -> Column:
        """Return whether a text passes both the fixed limits and the anomaly score threshold."""
        return ~self.rules.broken_by(statistics) & (anomaly_score <= self.max_score)


def _find_min_cost_threshold(scored: DataFrame, false_rejection_cost: float) -> float:
    """Return the lowest-cost rejection threshold, midway between adjacent scores. Ties favour fewer rejections."""
    gain = F.sum(F.when(F.col("label") == 1, -false_rejection_cost).otherwise(1.0))
    histogram = sorted(
        scored.groupBy("score").agg(gain, F.max("label")).collect(), reverse=True
    )
    if not any(has_positive for _, _, has_positive in histogram):
        return math.inf
    scores = [math.inf, *(score for score, _, _ in histogram), 0.0]
    cutoff_index = int(np.argmax(np.cumsum([0.0, *(gain for _, gain, _ in histogram)])))
    return (scores[cutoff_index] + scores[cutoff_index + 1]) / 2


def fit_quality_model(
    doc_stats: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> QualityModel:
    """Fit and calibrate the forest on :func:`compute_rule_statistics` output and ``(doc_id, quality)`` labels.

    Label 1 means good. Calibration uses only documents within the fixed limits, since the rest are already rejected.
    Unless those documents include both classes, the forest rejects nothing. Null and conflicting labels are ignored,
    and rows are deduplicated by ``doc_id``.
    """
    spark = doc_stats.sparkSession
    statistics = F.col("statistics")
    point = F.struct(
        rules.broken_by(statistics).alias("failed"),
        _ratio_features(statistics).alias("rates"),
    )
    labelled = (
        doc_stats.groupBy("doc_id")
        .agg(F.min(point).alias("point"))
        .join(get_consistent_labels(labels, "quality"), "doc_id")
        .select("doc_id", "point.*", "label")
    )
    with scratch_folder(spark, "calibration") as labelled_path:
        labelled.write.parquet(labelled_path)
        labelled = spark.read.parquet(labelled_path)

        sample = sample_training_rows(
            labelled.select("doc_id", "rates"), rules.max_training_rows, rules.seed
        )
        features = np.array([row.rates for row in sample.collect()])
        forest = IsolationForest.grow(
            features, rules.trees, rules.rows_per_tree, rules.seed
        )

        scored = labelled.filter(~F.col("failed")).withColumn(
            "score", _anomaly_score(forest, F.col("rates"))
        )
        return QualityModel(
            rules, forest, _find_min_cost_threshold(scored, rules.false_rejection_cost)
        )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, statistics, ``base_failed`` (fixed limit violated), ``kept`` and ``anomaly_score``.

    Each text is read once, in full. Null and empty texts fail the limits, and identical texts get identical results.
    Duplicate rows and null ids are preserved, empty input yields no rows, and extra columns are ignored.
    """
    spark = docs.sparkSession
    statistics = F.col("statistics")
    stats_path = new_scratch_path(spark, "rule-statistics")
    compute_rule_statistics(docs).write.parquet(stats_path)
    doc_stats = spark.read.parquet(stats_path)

    model = fit_quality_model(doc_stats, labels, rules)
    return doc_stats.withColumn(
        "anomaly_score", _anomaly_score(model.forest, _ratio_features(statistics))
    ).select(
        "doc_id",
        "statistics.*",
        rules.broken_by(statistics).alias("base_failed"),
        model.keeps(statistics, F.col("anomaly_score")).alias("kept"),
        "anomaly_score",
    )


def drop_rejected(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows the model accepts, unchanged. Rows are scored within their partition, so no text is shuffled."""

    # Scoring in a separate UDF would start a second Python worker for every task.
    def compute_statistics_and_score(texts: list[bytes]) -> Columns:
        counts = _compute_text_statistics(texts)
        features = np.column_stack(
            [counts[num] / np.maximum(counts[denom], 1) for num, denom in _RATIOS]
        )
        return {
            **counts,
            "anomaly_score": model.forest.scores(features).round(_SCORE_PLACES),
        }

    scored = apply_text_udf(
        "text",
        compute_statistics_and_score,
        f"{_STATISTICS_SCHEMA}, anomaly_score double",
    )
    return (
        docs.select(F.struct("*").alias("row"), scored.alias("statistics"))
        .filter(model.keeps(F.col("statistics"), F.col("statistics.anomaly_score")))
        .select("row.*")
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the fixed limits and the isolation forest."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(docs, labels).select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


# Quality classifier


@dataclass(frozen=True)
class TrainingSettings:
    """Classifier hyperparameters. N-grams of up to ``max_ngram`` words are hashed to ``2 ** hash_bits`` features.

    ``alpha`` and ``beta`` control the per-feature learning rate, and ``l1`` and ``l2`` the regularisation. The model
    is fitted on at most ``max_training_rows`` labelled documents, sampled by id hash. The number of ``shards`` is
    independent of the sample size, and each shard trains in its own task.
    """

    max_ngram: int = 2
    hash_bits: int = 18
    alpha: float = 8.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.001
    epochs: int = 3
    shards: int = 8
    max_training_rows: int = 50_000
    seed: int = 0


def _extract_features(
    texts: list[bytes], settings: TrainingSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram features as a sparse COO matrix ``(rows, features, values)``, sorted by row.

    Each value is the square root of the n-gram's relative frequency, giving unit L2 norm for any text length.
    For each n > 1, all n-grams made of one repeated word share a hash, so their weight generalises to unseen
    words. The intercept is an extra feature after the hashed ones.
    """
    words = TokenizedTexts(texts, WHITESPACE_TRANSLATION)
    bits = settings.hash_bits
    n_features = 2**bits + 1
    run_ids = np.cumsum(np.diff(words.ids, prepend=-1) != 0)
    indices = [np.arange(len(texts)) * n_features + 2**bits]
    for n in range(1, settings.max_ngram + 1):
        starts, hashes = words.ngrams(n)
        if n > 1:
            hashes[run_ids[starts] == run_ids[starts + n - 1]] = n
        indices.append(
            words.texts[starts] * n_features
            + ((hashes * HASH_MULTIPLIER) >> (64 - bits)).astype(np.int64)
        )
    indices, counts = np.unique(np.concatenate(indices), return_counts=True)
    rows, features = np.divmod(indices, n_features)
    n_ngrams = np.maximum(np.bincount(rows, counts) - 1, 1)
    return (
        rows,
        features,
        np.where(features == 2**bits, 1.0, np.sqrt(counts / n_ngrams[rows])),
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    """Return weights minimising the cumulative regularised loss, from linear terms ``z`` and squared gradients ``n``."""
    soft_thresholded = z - z.clip(-settings.l1, settings.l1)
    return -soft_thresholded / (
        (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    )


def _iter_feature_vectors(
    texts: pa.Array, settings: TrainingSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in iter_text_chunks(texts):
        rows, features, values = _extract_features(chunk, settings)
        for start, end in pairwise(np.searchsorted(rows, np.arange(len(chunk) + 1))):
            yield features[start:end], values[start:end]


def _apply_ftrl_updates(
    state: np.ndarray, examples: pa.Table, settings: TrainingSettings
) -> np.ndarray:
    """Apply one FTRL update per example, in order, and return the new ``(z, n)`` state."""
    z, n = state = state.astype(np.float64)
    vectors = _iter_feature_vectors(examples["text"], settings)
    labels = examples["label"].to_pylist()
    for (features, values), label in zip(vectors, labels, strict=True):
        old_n = n[features]
        weights = _compute_ftrl_weights(z[features], old_n, settings)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[features] = new_n = old_n + gradient**2
        z[features] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / settings.alpha * weights
        )
    return state.astype(np.float32)


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression model with one weight per hashed feature, followed by the intercept."""

    settings: TrainingSettings
    weights: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each UTF-8 text."""
        rows, features, values = _extract_features(texts, self.settings)
        return _sigmoid(np.bincount(rows, self.weights[features] * values))


def _train_epoch(
    examples: DataFrame, state: np.ndarray, settings: TrainingSettings, epoch: int
) -> np.ndarray:
    """Train each shard from ``state`` on its examples in an epoch-specific order, and return the mean state."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        updated_state = _apply_ftrl_updates(
            broadcast_state.value, shard.sort_by("draw"), settings
        )
        return pa.table(
            {"shard": shard["shard"][:1], "state": [updated_state.tobytes()]}
        )

    hashed = examples.withColumn("draw", F.xxhash64("doc_id", F.lit(epoch)))
    results = sorted(
        hashed.groupBy("shard")
        .applyInArrow(train_shard, "shard int, state binary")
        .collect()
    )
    broadcast_state.destroy()
    states = [
        np.frombuffer(result.state, np.float32).reshape(state.shape)
        for result in results
    ]
    return np.mean(states or [state], axis=0)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    label_col: str = "quality",
) -> QualityClassifier:
    """Fit a text classifier on the documents labelled 0 or 1 in the ``label_col`` column of ``labels``.

    Words are split on ASCII whitespace, preserving case and punctuation. Null and conflicting labels are ignored.
    Rows are deduplicated by ``doc_id``, keeping the first text in sort order. With no training examples, all
    weights stay zero. The result is independent of input partitioning.
    """
    spark = docs.sparkSession
    initialize_workers(spark)
    labelled = get_consistent_labels(labels, label_col).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    with scratch_folder(spark, "classifier") as labelled_path:
        labelled.write.parquet(labelled_path)
        labelled = spark.read.parquet(labelled_path)

        # The sample has at most max_training_rows (doc_id, label) pairs, so it is small enough to broadcast.
        sample = sample_training_rows(
            labelled, settings.max_training_rows, settings.seed
        )
        examples = (
            docs.select("doc_id", sanitize_text("text").alias("text"))
            .join(F.broadcast(sample), "doc_id")
            .withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(settings.shards)))
            .repartitionById(settings.shards, "shard")
            .groupBy("shard", "doc_id", "label")
            .agg(F.min("text").alias("text"))
            .persist()
        )
        state = np.zeros((2, 2**settings.hash_bits + 1), np.float32)
        try:
            for epoch in range(settings.epochs):
                state = _train_epoch(examples, state, settings, epoch)
        finally:
            examples.unpersist()
    return QualityClassifier(settings, _compute_ftrl_weights(*state, settings))


def score_documents(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``. Scores depend only on the full text, so identical texts score equally.

    Null or empty texts are scored using only the intercept. Duplicate rows and null ids are preserved, empty input
    yields no rows, and extra columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(classifier)
    scored = apply_text_udf(
        "text", lambda texts: {"score": model.value.scores(texts)}, "score double"
    )
    return docs.select("doc_id", scored["score"].alias("score"))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained with one in five documents held out.

    The holdout split uses a checksum of ``doc_id``, so ``held_out`` is null for null ids.
    """
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")

    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    classifier = train_classifier(docs, labels.filter(~held_out))
    return score_documents(docs, classifier).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )
