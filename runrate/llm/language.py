"""Language identification by sparse multinomial logistic regression on character n-grams.

Document frequencies are computed over all labelled texts. The classifier is trained on a bounded
sample using follow-the-regularised-leader (FTRL) with an elastic-net penalty (McMahan et al.,
2013). Shards are trained independently, and their optimizer states are averaged after each epoch.
Temperature scaling on a holdout set calibrates the scores as probabilities.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, isnotnull, lit, row_number, xxhash64

from runrate.llm.batches import broadcast_with_code, make_text_udf, iter_slices
from runrate.sources.scratch import materialize

UNDETERMINED = "und"
MOST_LANGUAGES = 256
CHARS_AT_ONCE = 2**20
# Fibonacci hashing constant: the odd number nearest to 2**32 divided by the golden ratio.
MULTIPLIER = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class CharNgrams:
    """Lowercase character n-grams of length 1 to ``longest``, hashed to ``2 ** bits`` features."""

    longest: int = 4
    bits: int = 18

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices and their counts for the full text."""
        codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        # Digits, punctuation and whitespace carry little signal, so collapse each run to one space.
        is_sep = (codes < ord("a")) | (codes > ord("z")) & (codes < ord("À"))
        codes = np.where(is_sep, 32, codes)[
            np.append(True, ~(is_sep[1:] & is_sep[:-1]))
        ]
        if len(codes) <= CHARS_AT_ONCE:
            return np.unique(self._features(codes, 0), return_counts=True)
        chunks = (self._features(codes, i) for i in range(0, len(codes), CHARS_AT_ONCE))
        totals = sum(
            np.bincount(features, minlength=2**self.bits) for features in chunks
        )
        return np.flatnonzero(totals), totals[totals > 0]

    def _features(self, codes: np.ndarray, start: int) -> np.ndarray:
        """Return the feature indices of the n-grams that begin in the chunk at ``start``."""
        hashes = np.ones(min(CHARS_AT_ONCE, len(codes) - start), np.uint32)
        features = []
        for offset in range(start, start + self.longest):
            next_codes = codes[offset : offset + len(hashes)]
            hashes = (hashes[: len(next_codes)] ^ next_codes) * MULTIPLIER
            features.append(hashes >> (32 - self.bits))
            hashes ^= hashes >> 15
        return np.concatenate(features)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training.

    At most ``texts_per_language`` labelled texts per language are sampled by hash. They are split
    into ``n_shards`` training shards plus one holdout shard for temperature scaling. ``alpha`` and
    ``beta`` set the learning rates, and ``l1`` and ``l2`` are the regularisation strengths.
    """

    texts_per_language: int = 2000
    n_shards: int = 6
    n_passes: int = 3
    alpha: float = 1.0
    beta: float = 0.01
    l1: float = 0.005
    l2: float = 0.01
    grams: CharNgrams = CharNgrams()

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute FTRL weights from accumulated gradients ``z`` and squared gradients ``n``.

        A weight is 0 wherever ``abs(z)`` is at most ``l1``.
        """
        thresholded = z - np.clip(z, -self.l1, self.l1)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. Its size depends only on the number of features and languages."""

    languages: list[str]
    grams: CharNgrams
    idf: np.ndarray
    weights: np.ndarray | None = None
    temperature: float = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's feature indices and their L2-normalised TF-IDF values."""
        features, counts = self.grams.counts(text)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(features)
        return features, values / np.linalg.norm(values)

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated logit for each language."""
        features, values = self.vector(text)
        return values @ self.weights.take(features, axis=0)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language of a text and its probability."""
        if not (self.languages and text and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0
        probs = _softmax(self.logits(text).astype(float) / self.temperature)
        return self.languages[probs.argmax()], probs.max()


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, predicted only from each row's full ``text``.

    Returns "und" and 0 for text that is null or has no letters, and for every row if the model has
    no languages. Ties are broken by language name. Existing output columns are overwritten.
    Duplicate rows are preserved, and empty input returns no rows.
    """
    model_bc = broadcast_with_code(docs.sparkSession, model)
    predict_udf = make_text_udf(
        lambda text: model_bc.value.predict(text), "struct<lang string, score double>"
    )
    prediction = predict_udf("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def train_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on ``labelled_df`` (text, lang), skipping null labels and letterless texts."""
    labelled_df = labelled_df.select("text", "lang").where(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    lang_counts = dict(
        labelled_df.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MOST_LANGUAGES:
        raise ValueError(f"the labels name more than {MOST_LANGUAGES} languages")
    frequencies = _document_frequencies(labelled_df, config.grams)
    idf = 1 + np.log((1 + sum(lang_counts.values())) / (1 + frequencies))
    model = LanguageModel(sorted(lang_counts), config.grams, idf.astype(np.float32))
    if not lang_counts:
        return model
    sample_df = materialize(_sample_training_texts(labelled_df, lang_counts, config))
    is_holdout = col("shard") == config.n_shards
    state = np.zeros((2, len(idf), len(lang_counts)), np.float32)
    for _ in range(config.n_passes):
        state = _train_averaged_epoch(
            sample_df.where(~is_holdout), model, state, config
        )
    model = replace(model, weights=config.weights(*state))
    return replace(
        model, temperature=_fit_temperature(sample_df.where(is_holdout), model)
    )


def _document_frequencies(docs: DataFrame, grams: CharNgrams) -> np.ndarray:
    """Count the texts containing each feature. Tasks pre-aggregate to one row per feature."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2**grams.bits, np.int64)
        for texts in (
            chunk for batch in batches for chunk in iter_slices(batch["text"])
        ):
            features = np.concatenate(
                [grams.counts(text)[0] for text in texts.to_pylist()]
            )
            totals += np.bincount(features, minlength=len(totals))
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "feature long, n long"
    )
    feature_counts = (
        partial_counts_df.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    )
    frequencies = np.zeros(2**grams.bits)
    frequencies[feature_counts["feature"].to_numpy()] = feature_counts["n"].to_numpy()
    return frequencies


def _sample_training_texts(
    labelled_df: DataFrame, lang_counts: dict[str, int], config: TrainingConfig
) -> DataFrame:
    """Sample texts per language and assign each a shard and a pseudorandom sort key.

    Rows are downsampled during the scan, before the shuffle.
    """
    max_texts = config.texts_per_language
    count_by_lang = create_map(
        *(lit(item) for pair in lang_counts.items() for item in pair)
    )
    # Only text and lang remain, so duplicates get the same sample key and are deduplicated.
    sample_key = xxhash64("text") / 2.0**64 + 0.5
    rank = row_number().over(Window.partitionBy("lang").orderBy("place")) - 1
    return (
        labelled_df.withColumn("place", sample_key)
        .where(col("place") * count_by_lang[col("lang")] <= 2 * max_texts)
        .distinct()
        .withColumn("rank", rank)
        .where(col("rank") < max_texts)
        .withColumn("shard", col("rank") % (config.n_shards + 1))
        .select("text", "lang", "shard", F.hash("text").alias("order"))
    )


def _train_averaged_epoch(
    train_df: DataFrame, model: LanguageModel, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Train each shard for one epoch from ``state``, and return ``state`` plus the mean update."""
    model_state_bc = broadcast_with_code(train_df.sparkSession, (model, state))

    def train_shard(shard: pa.Table) -> pa.Table:
        local_model, initial_state = model_state_bc.value
        z, n = local_state = initial_state.copy()
        shard = shard.sort_by([("order", "ascending"), ("lang", "ascending")])
        for text, lang in zip(shard["text"], shard["lang"].to_pylist()):
            features, values = local_model.vector(text.as_py())
            prev_z = z.take(features, axis=0)
            prev_n = n.take(features, axis=0)
            weights = config.weights(prev_z, prev_n)
            errors = _softmax(values @ weights)
            errors[local_model.languages.index(lang)] -= 1
            gradient = np.outer(values, errors)
            n[features] = new_n = prev_n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(prev_n)) / config.alpha
            z[features] = prev_z + gradient - sigma * weights
        delta = (local_state - initial_state).ravel()
        return pa.table({"cell": np.flatnonzero(delta), "change": delta[delta != 0]})

    deltas_df = train_df.groupBy("shard").applyInArrow(
        train_shard, "cell long, change float"
    )
    totals = deltas_df.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
    model_state_bc.destroy()
    state = state.copy()
    state.ravel()[totals["cell"].to_numpy()] += (
        totals["change"].to_numpy() / config.n_shards
    )
    return state


def _fit_temperature(holdout_df: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises cross-entropy on ``holdout_df``, or 1 if it is empty.

    Labels are Laplace-smoothed so that an error-free holdout set does not cause overconfidence.
    """
    logits_col = make_text_udf(model.logits, "array<float>")("text").alias("logits")
    scored = holdout_df.select(logits_col, "lang").toArrow()
    if not len(scored):
        return 1.0
    logits = np.array(scored["logits"].to_pylist())
    one_hot = scored["lang"].to_numpy()[:, None] == np.array(model.languages, object)
    targets = (one_hot * len(scored) + 1) / (len(scored) + len(model.languages))
    # Cross-entropy is convex in 1 / temperature, so bisection finds the root of its derivative.
    low, high = 0.01, 100.0
    while high / low > 1.0001:
        mid = math.sqrt(low * high)
        is_overconfident = ((_softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
