"""Training utilities shared by the two classifiers: size-bounded sampling and an optimizer."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from floorledger.llm.lookups import materialize_lookup
from floorledger.sources.scratch import materialize


def collect_training_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> list[Row]:
    """Collect distinct labelled rows of ``docs``, up to ``max_rows`` rows and ``max_bytes`` of ``text``.

    ``labels`` contains ``doc_id`` and ``label_col``. The sample is stratified in proportion to the square root of each
    class's full count (``class_rows``), so a class with 1 row in 10,000 makes up about 1% of the sample. Within a
    class, rows are sampled by a hash of ``doc_id``, so the result does not depend on how the tables are partitioned.

    Only the sampled labels are broadcast for the join. Texts that exceed the remaining byte budget are skipped, never
    truncated. Rows missing an id, text or label are dropped. Select only the columns you need before calling.
    """
    labels = labels.select("doc_id", label_col).dropna()
    class_counts = materialize_lookup(
        labels.groupBy(label_col).agg(F.count("*").alias("class_rows"))
    )
    sampled = (
        labels.distinct()
        .join(class_counts, label_col)
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    sampled = sampled.withColumn(
        "turn", (F.col("draw") / 2.0**64 + 0.5) * F.sqrt("class_rows")
    )
    sampled = materialize(sampled.orderBy("turn", "doc_id", label_col).limit(max_rows))
    join_keys = [name for name in labels.columns if name in docs.columns]
    candidates = docs.filter(F.octet_length("text") > 0).join(
        F.broadcast(sampled), join_keys
    )
    candidates = materialize(
        candidates.withColumn("version", F.xxhash64(*candidates.columns)).distinct()
    )

    selected_hashes, remaining_bytes = [], max_bytes
    sizes = (
        candidates.select("turn", "version", F.octet_length("text"))
        .orderBy("turn", "version")
        .limit(max_rows)
    )
    for _, row_hash, text_bytes in sizes.collect():
        if text_bytes <= remaining_bytes:
            selected_hashes.append(row_hash)
            remaining_bytes -= text_bytes
    rows = (
        candidates.filter(
            f"version IN ({', '.join(map(str, selected_hashes))})"
        ).collect()
        if selected_hashes
        else []
    )
    return sorted(rows, key=lambda row: (row.draw, row.version))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function element-wise."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


class Adam:
    """Adam (Kingma and Ba, 2015) with in-place updates. The learning rate decays linearly to zero over ``steps``."""

    def __init__(self, weights: Sequence[np.ndarray], rate: float, steps: int):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._means = [np.zeros_like(param) for param in weights]
        self._squares = [np.zeros_like(param) for param in weights]
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient update to the weights."""
        lr = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for param, exp_avg, exp_avg_sq, grad in zip(
            self._weights, self._means, self._squares, gradients, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**self._taken)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._taken)) + 1e-6)
            )
