"""Document-level toxicity scoring with a text CNN and per-language decision thresholds."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from floorledger.llm.columns import batch_udf
from floorledger.llm.lookups import join_sparse
from floorledger.llm.text_cnn import TextCnn, hashed_words, train_cnn, init_cnn
from floorledger.llm.training import sigmoid, collect_training_sample

_PROFILE_BUCKETS = 1 << 14
_CALIBRATION_SAMPLE_INTERVAL = 5
# Bins are finer than the threshold grid, and extend far enough past it that clipping logits does not affect the result.
_LOGIT_BIN, _MAX_LOGIT = 0.05, 20.0


class Example(NamedTuple):
    """A labelled training text, represented by its word hashes."""

    hashed: np.ndarray
    toxic: bool
    lang: str | None
    text_hash: int


@dataclass(frozen=True)
class StemProfiles:
    """Per-language stem frequencies, used to detect a text's language and select its threshold."""

    languages: Sequence[str]
    log_shares: np.ndarray

    @classmethod
    def counted(cls, examples: Sequence[Example]) -> "StemProfiles":
        """Build profiles from the stem counts of the examples that have a language label."""
        languages = sorted({example.lang for example in examples} - {None})
        counts = np.full((_PROFILE_BUCKETS, len(languages)), 0.1)
        for hashed, _, language, _ in examples:
            if language is not None:
                np.add.at(
                    counts[:, languages.index(language)],
                    hashed[1] % _PROFILE_BUCKETS,
                    1,
                )
        return cls(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))

    def guess(self, hashed: np.ndarray) -> str | None:
        """Return the most likely language, or None if the text has no words or no languages are known."""
        if not (hashed.size and self.languages):
            return None
        stems, counts = np.unique(hashed[1] % _PROFILE_BUCKETS, return_counts=True)
        return self.languages[(counts @ self.log_shares[stems]).argmax()]


@dataclass(frozen=True)
class ToxicityModel:
    """A text CNN with per-language logit thresholds, at or above which a text is classified as toxic."""

    network: TextCnn
    profiles: StemProfiles
    thresholds: dict[str | None, float]

    def score(self, text: str | None) -> tuple[float, str | None]:
        """Return the toxicity score and the detected language. The score is 0.5 at that language's threshold."""
        hashed = hashed_words(text)
        language = self.profiles.guess(hashed)
        return (
            float(
                sigmoid(self.network.logit(hashed) - self.thresholds.get(language, 0.0))
            ),
            language,
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
    kernel_widths: Sequence[int] = (1, 2, 3),
    size: int = 8,
    steps: int = 200,
    seed: int = 1,
) -> ToxicityModel:
    """Train on a sample of at most ``max_rows`` rows and ``max_bytes`` of text.

    ``labels`` contains ``doc_id`` and ``toxic`` (0 or 1). The ``lang`` column of ``docs`` is nullable and is only used
    to train language detection. Near-duplicates are removed from the sample.

    Thresholds are calibrated on all labelled rows, sampled or not, whose text was not used for gradient updates.
    Every fifth sampled text is held out, so calibration data remains even if the sample covers every label. Because
    the minority class is oversampled, calibration rows are reweighted to match the class distribution of all labels.

    Rows missing an id, text or label are dropped; if none remain, every text gets the same low score.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    docs = docs.select("doc_id", "text", "lang", F.xxhash64("text").alias("text_hash"))
    sample = collect_training_sample(docs, valid_labels, "toxic", max_rows, max_bytes)
    examples = list(_deduplicate_examples(sample))
    profiles = StemProfiles.counted(examples)
    texts = [example.hashed for example in examples]
    targets = np.array([example.toxic for example in examples], int)
    train_idx = np.flatnonzero(np.arange(len(examples)) % _CALIBRATION_SAMPLE_INTERVAL)

    rng = np.random.default_rng(seed)
    network = init_cnn(texts, targets, kernel_widths, size, rng)
    train_cnn(network, [texts[i] for i in train_idx], targets[train_idx], steps, rng)

    counts = _collect_logit_histogram(
        docs,
        valid_labels,
        [examples[i].text_hash for i in train_idx],
        network,
        profiles,
    )
    histograms = defaultdict(list)
    class_weights = _compute_class_weights(valid_labels, counts)
    for language, toxic, logit, row_count in counts:
        histograms[language].append((logit, toxic, row_count * class_weights[toxic]))
    thresholds = {
        language: calibrated_threshold(*np.array(bins).T)
        for language, bins in histograms.items()
    }
    return ToxicityModel(network, profiles, thresholds)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` (1 if score >= 0.5) and ``threshold_lang`` for each row of ``docs``.

    Texts are never truncated. A row's score depends only on its text, since the language that selects the
    threshold is also detected from the text. Null, empty and wordless texts get a null language and the same
    score as a text with no known words.
    """

    def score_batch(texts: pa.Array) -> list[tuple]:
        return [model.score(text) for text in texts.to_pylist()]

    score_col = batch_udf("score double, threshold_lang string", lambda: score_batch)(
        F.make_valid_utf8("text")
    )
    return docs.select("doc_id", score_col.alias("s")).selectExpr(
        "doc_id",
        "s.score",
        "CAST(s.score >= 0.5 AS INT) AS predicted",
        "s.threshold_lang",
    )


def calibrated_threshold(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray | float = 1.0
) -> float:
    """Return the threshold that minimizes a weighted sigmoid loss, which favours a margin from both classes.

    A small L2 penalty pulls the threshold towards 0 where the data is inconclusive.
    """
    candidates = np.linspace(-10, 10, 201)
    losses = (
        weights * sigmoid((candidates[:, None] - logits) * (2 * labels - 1) * 2)
    ).sum(axis=1)
    return float(candidates[np.argmin(losses + 0.1 * candidates**2)])


def _collect_logit_histogram(
    docs: DataFrame,
    labels: DataFrame,
    train_hashes: Sequence[int],
    network: TextCnn,
    profiles: StemProfiles,
) -> list[Row]:
    """Count the held-out labelled ``rows`` by detected ``language``, ``toxic`` and binned ``logit``.

    Scoring and aggregation run in Spark, so the collected size is bounded by languages and bins, not the label count.
    """

    def predict_batch(texts: pa.Array) -> list[tuple]:
        return [
            (profiles.guess(hashed), network.logit(hashed))
            for hashed in map(hashed_words, texts.to_pylist())
        ]

    holdout = docs.filter(F.octet_length("text") > 0)
    if train_hashes:
        holdout = holdout.filter(
            f"text_hash NOT IN ({', '.join(map(str, train_hashes))})"
        )
    prediction = batch_udf("language string, logit double", lambda: predict_batch)(
        F.make_valid_utf8("text")
    )
    labelled = join_sparse(
        holdout.select("doc_id", "text"), labels.distinct(), "doc_id"
    )
    scored = labelled.select("toxic", prediction.alias("outcome"))
    clipped_logit = F.greatest(
        F.least("outcome.logit", F.lit(_MAX_LOGIT)), F.lit(-_MAX_LOGIT)
    )
    binned_logit = (F.rint(clipped_logit / _LOGIT_BIN) * _LOGIT_BIN).alias("logit")
    counts = scored.groupBy("outcome.language", "toxic", binned_logit).agg(
        F.count("*").alias("rows")
    )
    return sorted(counts.collect(), key=lambda row: (row.toxic, row.logit))


def _compute_class_weights(
    labels: DataFrame, histogram: Sequence[Row]
) -> dict[bool, float]:
    """Return each class's proportion of all labels divided by its proportion of the holdout histogram."""
    overall = dict(labels.groupBy("toxic").count().collect())
    holdout = Counter()
    for row in histogram:
        holdout[row.toxic] += row.rows
    return {
        toxic: overall[toxic] / sum(overall.values()) * holdout.total() / count
        for toxic, count in holdout.items()
    }


def _deduplicate_examples(sample: Sequence[Row]) -> Iterator[Example]:
    """Drop near-duplicates: skip a text if most of its word-trigram sketch was already seen with the same label.

    Otherwise the model would learn every rare word in a heavily duplicated toxic text as toxic.
    """
    seen: set[tuple[bool, int]] = set()
    for row in sample:
        hashed = hashed_words(row.text)
        trigrams = (
            hashed[0, :-2] * np.uint32(0x9E3779B1) + hashed[0, 1:-1]
        ) * np.uint32(0x9E3779B1) + hashed[0, 2:]
        sketch = {(row.toxic, trigram) for trigram in np.unique(trigrams)[:16].tolist()}
        if 2 * len(sketch & seen) <= len(sketch):
            yield Example(hashed, row.toxic, row.lang, row.text_hash)
        seen |= sketch
