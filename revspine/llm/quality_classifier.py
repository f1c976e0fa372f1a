"""Quality classifier by attention-based multiple-instance learning.

Only whole documents carry labels, but what spoils a document may be one
passage. Every passage is encoded by its mix of characters; gated attention
decides how much each passage weighs, and the weighted encoding is scored. The
attention is learned together with the score from document labels alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspine.llm.texts import flat, text_udf

PASSAGE_BYTES = 400
# The classifier is fitted on this many labelled documents at most (the ones
# with the smallest hashed ids), in the driver's memory.
MAX_FITTED = 8000
UNITS, GATES = 16, 8
EPOCHS, BATCH, RATE = 30, 256, 0.01

# Character classes: lower, upper, digit, non-ASCII, other controls, then one
# for every ASCII blank and punctuation mark.
MARKS = [9, 10, 32, *[b for b in range(33, 127) if not chr(b).isalnum()]]
CLASS = np.full(256, 4, np.int64)
CLASS[97:123], CLASS[65:91], CLASS[48:58], CLASS[128:] = 0, 1, 2, 3
CLASS[MARKS] = 5 + np.arange(len(MARKS))
FEATURES = 5 + len(MARKS)


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Square-rooted character shares of each passage, and each text's first passage (one more at the end).

    An empty text is one empty passage.
    """
    data, bounds = flat(texts)
    sizes = np.diff(bounds)
    passages = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(passages)])
    at = np.arange(len(data)) - np.repeat(bounds[:-1], sizes)
    owner = np.repeat(first[:-1], sizes) + at // PASSAGE_BYTES
    counts = np.bincount(owner * FEATURES + CLASS[data], minlength=first[-1] * FEATURES).reshape(-1, FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32), first


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(model: dict[str, np.ndarray], passages: np.ndarray, first: np.ndarray):
    """Each text's score, with the intermediate values that training needs."""
    at, sizes = first[:-1], np.diff(first)
    units = np.tanh(passages @ model["encode"] + model["offset"])
    value, gate = np.tanh(units @ model["value"]), sigmoid(units @ model["gate"])
    heed = (value * gate) @ model["heed"]
    heed = np.exp(heed - np.repeat(np.maximum.reduceat(heed, at), sizes))
    heed /= np.repeat(np.add.reduceat(heed, at), sizes)
    pooled = np.add.reduceat(heed[:, None] * units, at)
    return sigmoid(pooled @ model["score"] + model["bias"]), units, value, gate, heed, pooled


def gradients(model: dict[str, np.ndarray], passages: np.ndarray, first: np.ndarray, labels: np.ndarray):
    """Gradients of the mean logistic loss."""
    score, units, value, gate, heed, pooled = forward(model, passages, first)
    sizes = np.diff(first)
    error = (score - labels) / len(labels)
    d_pooled = np.repeat(error, sizes)[:, None] * model["score"]
    d_heed = (d_pooled * units).sum(1)
    d_logit = heed * (d_heed - np.repeat(np.add.reduceat(heed * d_heed, first[:-1]), sizes))
    d_mixed = d_logit[:, None] * model["heed"]
    d_value, d_gate = d_mixed * gate * (1 - value ** 2), d_mixed * value * gate * (1 - gate)
    d_units = heed[:, None] * d_pooled + d_value @ model["value"].T + d_gate @ model["gate"].T
    d_inner = d_units * (1 - units ** 2)
    return {"encode": passages.T @ d_inner, "offset": d_inner.sum(0), "value": units.T @ d_value,
            "gate": units.T @ d_gate, "heed": (value * gate).T @ d_logit, "score": pooled.T @ error,
            "bias": error.sum(keepdims=True)}


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> dict[str, np.ndarray]:
    """Adam on mini-batches of documents; with no labels at all every score is one half."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, UNITS), "offset": (UNITS,), "value": (UNITS, GATES), "gate": (UNITS, GATES),
              "heed": (GATES,), "score": (UNITS,), "bias": (1,)}
    model = {k: rng.normal(0, 0.3, s) if len(bags) else np.zeros(s) for k, s in shapes.items()}
    mean, square, step = ({k: np.zeros(s) for k, s in shapes.items()}, {k: np.zeros(s) for k, s in shapes.items()}, 0)
    for _ in range(EPOCHS if len(bags) else 0):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), BATCH):
            own = order[at:at + BATCH]
            first = np.concatenate([[0], np.cumsum([len(bags[i]) for i in own])])
            step += 1
            for k, g in gradients(model, np.concatenate([bags[i] for i in own]), first, labels[own]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                model[k] = model[k] - RATE * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, most: int = MAX_FITTED) -> dict[str, np.ndarray]:
    """Fit on the documents that ``labels`` (``doc_id, quality``) marks with 0 or 1, ``most`` at most."""
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def encode(texts: pa.Array) -> pa.Array:
        passages, first = encode_passages(texts)
        return pa.array([passages[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "label", text_udf(encode, "binary")("text").alias("passages")).toPandas().sort_values("doc_id")
    bags = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows["passages"]]
    return fit(bags, rows["label"].to_numpy(np.float64))


def quality(text: str | Column, model: dict[str, np.ndarray]) -> Column:
    """Chance, from 0 to 1, that a text is of good quality; null counts as empty."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(forward(model, *encode_passages(texts))[0], pa.float64()) if len(texts) else pa.array([], pa.float64())

    return text_udf(score, "double")(text)


def keep_good(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    return documents.where(quality("text", learn_quality(documents, labels)) >= least)
