"""Document-level language identification using a byte-level recurrent network."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorledger.llm.byte_gru import ByteGru, split_into_windows
from floorledger.llm.columns import batch_udf
from floorledger.llm.training import Adam, collect_training_sample
from floorledger.sources.scratch import materialize

UNDETERMINED = "und"
WINDOW_BYTES = 128
_INFERENCE_BATCH_SIZE = 512
_TRAIN_BATCH_SIZE = 48
_PREDICTION_SCHEMA = "lang_pred string, score double, agreement double"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the mapping from its label indices to languages."""

    languages: Sequence[str]
    network: ByteGru

    def predict(self, texts: Sequence[bytes | None]) -> list[tuple[str, float, float]]:
        """Return each text's top language by mean probability, that mean, and the fraction of bytes with that label."""
        if not self.languages:
            return [(UNDETERMINED, 0.0, 0.0)] * len(texts)
        windows, text_indices = split_into_windows(
            [text or b"" for text in texts], WINDOW_BYTES
        )
        prob_sums, votes = np.zeros((2, len(texts), len(self.languages)))
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(start, start + _INFERENCE_BATCH_SIZE)
            probs = self.network.probabilities(windows[batch_slice])
            is_top_label = (probs == probs.max(axis=1, keepdims=True)) & (probs > 0)
            np.add.at(prob_sums, text_indices[batch_slice], probs.sum(axis=0).T)
            np.add.at(votes, text_indices[batch_slice], is_top_label.sum(axis=0).T)
        return [
            (
                (
                    self.languages[top_label],
                    prob_sums[i, top_label] / prob_sums[i].sum(),
                    votes[i, top_label] / len(text),
                )
                if text
                else (UNDETERMINED, 0.0, 0.0)
            )
            for i, (text, top_label) in enumerate(zip(texts, prob_sums.argmax(axis=1)))
        ]


def fit_language_model(
    labelled_docs: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 16 << 20,
    n_hidden: int = 8,
    steps: int = 150,
    seed: int = 1,
) -> LanguageModel:
    """Train on a sample of at most ``max_rows`` rows and ``max_bytes`` of text, with ``lang`` as the label.

    Rows missing an ID, text or language are excluded; if none remain, the model has no languages. The sample
    favours rare languages. Each step trains on random windows from it, weighting each language by the square root
    of its sample frequency. The defaults suit a few languages; increase ``n_hidden`` and ``steps`` for more.
    """
    docs = labelled_docs.select("doc_id", "text", "lang")
    eligible_docs = materialize(docs.filter("text != ''").drop("text"))
    sample = collect_training_sample(docs, eligible_docs, "lang", max_rows, max_bytes)
    texts = [row.text.encode() for row in sample]
    languages, labels, counts = np.unique(
        [row.lang for row in sample], return_inverse=True, return_counts=True
    )
    rng = np.random.default_rng(seed)
    network = ByteGru.untrained(n_hidden, len(languages), rng)
    optimizer = Adam(network.weights, rate=0.08, steps=steps)
    sampling_weights = counts[labels] ** -0.5
    for _ in range(steps if texts else 0):
        batch_indices = rng.choice(
            len(texts), _TRAIN_BATCH_SIZE, p=sampling_weights / sampling_weights.sum()
        )
        starts = rng.integers(
            [max(len(texts[i]) - WINDOW_BYTES, 0) + 1 for i in batch_indices]
        )
        excerpts = [
            texts[i][start : start + WINDOW_BYTES]
            for i, start in zip(batch_indices, starts)
        ]
        optimizer.step(
            network.gradients(
                split_into_windows(excerpts, WINDOW_BYTES)[0], labels[batch_indices]
            )
        )
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``agreement`` for each row of ``docs``.

    The network classifies every byte of a text in windows of ``WINDOW_BYTES``. ``score`` is the mean probability
    of the predicted language. ``agreement`` is the fraction of bytes with that label, and is low for mixed-language
    text. Ties go to the language that sorts first. Text that is null or has no letters gets ``und`` with both
    metrics at 0, as does all text if the model has no languages. Each prediction depends only on the row's text.
    """
    return docs.select("doc_id", _predict_language(model).alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with a score of at least ``min_score``, preserving all columns.

    ``languages`` defaults to all of the model's languages. Texts with no letters are always dropped. If the model
    has no languages, it cannot classify the remaining texts, so they are all kept.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    is_allowed = F.col("prediction.lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    scored = docs.filter(_has_letter()).select(
        F.struct("*").alias("row"), _predict_language(model).alias("prediction")
    )
    return scored.filter(is_allowed & (F.col("prediction.score") >= min_score)).select(
        "row.*"
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    def predict(texts: pa.Array) -> list[tuple]:
        return model.predict(texts.to_pylist())

    return batch_udf(_PREDICTION_SCHEMA, lambda: predict)(
        F.when(_has_letter(), F.col("text").cast("binary"))
    )
