"""Text quality from labelled documents by attention over passages.

A document is a bag of passages, and only the bag has a label.  Each passage is
described by how classes of characters follow each other and by how often its words
repeat, and encoded by a small layer.  Gated attention weighs the passages, and the
weighted sum of their codes is scored, so a document can be judged by the few passages
that matter.  All weights are learned together from the document labels.

The model is fitted on the driver from a bounded sample of labelled rows; scoring runs
over all rows and whole texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lmframe.llm.common import batched, rows
from lmframe.sources.tables import read_table

#: Labelled documents that a model is fitted on, at most.
SAMPLE = 4_000
#: Bytes in a passage; the last one of a text may be longer by half.
PASSAGE = 600
#: Score from which a document counts as good.
GOOD = 0.3
_CODES, _GATES = 24, 12

#: Characters told apart, each class by its members; the rest are letters beyond ASCII.
_CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:'\"?-",
            b"!", b"|", b"#$%&*+=@^_`~/\\<>()[]{}")
_N = len(_CLASSES) + 1
FEATURES = _N * _N + 3


def _class_table() -> np.ndarray:
    table = np.full(256, _N - 1, np.int64)
    for i, members in enumerate(_CLASSES):
        table[list(members)] = i
    return table


def passage_features(text: str | None) -> np.ndarray:
    """One row of features for each passage of the whole text; one zero row for none."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    n = max(1, round(len(data) / PASSAGE))
    out = np.zeros((n, FEATURES), np.float32)
    if len(data) < 2:
        return out
    kind = _class_table()[data]
    passage = np.minimum(np.arange(len(data) - 1) // PASSAGE, n - 1)
    pairs = np.bincount((passage * _N + kind[:-1]) * _N + kind[1:], minlength=n * _N * _N).reshape(n, -1)
    out[:, :-3] = np.sqrt(pairs / pairs.sum(axis=1, keepdims=True))
    # Words are compared by sums of powers, which subtraction takes out of running sums.
    power = np.cumprod(np.full(len(data), 0x9E3779B97F4A7C15, np.uint64))
    inverse = np.cumprod(np.full(len(data), pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64))
    total = np.concatenate([[np.uint64(0)], np.cumsum(power * data)])
    space = np.concatenate([[True], (kind == 3) | (kind == 4), [True]])
    start, end = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
    if not len(start):
        return out
    word = (total[end] - total[start]) * inverse[start]
    of = np.minimum(start // PASSAGE, n - 1)
    words = np.maximum(np.bincount(of, minlength=n), 1)
    order = np.lexsort((word, of))
    again = (word[order][1:] == word[order][:-1]) & (of[order][1:] == of[order][:-1])
    out[:, -3] = np.bincount(of[order][1:], again, n) / words
    out[:, -2] = np.bincount(of[1:], word[1:] == word[:-1], n) / words
    out[:, -1] = np.bincount(of, end - start, n) / words / 10
    return out


@dataclass
class AttentionModel:
    """Weights of the encoder, the gated attention and the score."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for bags that lie one after another in ``x`` and begin at ``starts``."""
        w, bag = self.weights, np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        view, gate = np.tanh(code @ w["view"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        raw = (view * gate) @ w["attend"]
        raw = np.exp(raw - np.maximum.reduceat(raw, starts)[bag])
        share = raw / np.add.reduceat(raw, starts)[bag]
        pooled = np.add.reduceat(share[:, None] * code, starts)
        score = 1 / (1 + np.exp(-(pooled @ w["score"] + w["score_bias"])))
        return {"bag": bag, "code": code, "view": view, "gate": gate, "share": share, "pooled": pooled, "score": score}

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        starts = np.cumsum([0, *map(len, bags[:-1])])
        return self.forward(np.concatenate(bags), starts)["score"]

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss."""
        w, f = self.weights, self.forward(x, starts)
        error = (f["score"] - labels) / len(labels)
        to_code = f["share"][:, None] * (error[:, None] * w["score"])[f["bag"]]
        to_share = (error[:, None] * w["score"])[f["bag"]]
        to_share = (to_share * f["code"]).sum(axis=1)
        to_raw = f["share"] * (to_share - np.add.reduceat(f["share"] * to_share, starts)[f["bag"]])
        to_view = to_raw[:, None] * w["attend"] * f["gate"] * (1 - f["view"] ** 2)
        to_gate = to_raw[:, None] * w["attend"] * f["view"] * f["gate"] * (1 - f["gate"])
        to_code = (to_code + to_view @ w["view"].T + to_gate @ w["gate"].T) * (1 - f["code"] ** 2)
        return {"encode": x.T @ to_code, "encode_bias": to_code.sum(axis=0), "view": f["code"].T @ to_view,
                "gate": f["code"].T @ to_gate, "attend": (f["view"] * f["gate"]).T @ to_raw,
                "score": f["pooled"].T @ error, "score_bias": error.sum()}


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 60, batch: int = 100) -> AttentionModel:
    """Learn a model with Adam steps; without labelled rows it scores everything 0.5."""
    rng = np.random.default_rng(3)
    size = {"encode": (FEATURES, _CODES), "encode_bias": (_CODES,), "view": (_CODES, _GATES), "gate": (_CODES, _GATES),
            "attend": (_GATES,), "score": (_CODES,), "score_bias": ()}
    model = AttentionModel({k: rng.normal(0, 0.2, s) * (len(s) > 0) for k, s in size.items()})
    if not len(labels):
        model.weights["score"] = np.zeros(_CODES)
        return model
    mean, spread, step = {k: 0.0 for k in size}, {k: 0.0 for k in size}, 0
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        for begin in range(0, len(order), batch):
            chosen = [bags[i] for i in order[begin:begin + batch]]
            slopes = model.gradients(np.concatenate(chosen), np.cumsum([0, *map(len, chosen[:-1])]),
                                     labels[order[begin:begin + batch]])
            step += 1
            for k, slope in slopes.items():
                slope = slope + 1e-5 * model.weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                spread[k] = 0.999 * spread[k] + 0.001 * slope ** 2
                change = mean[k] / (1 - 0.9 ** step) / (np.sqrt(spread[k] / (1 - 0.999 ** step)) + 1e-8)
                model.weights[k] = model.weights[k] - 0.01 * (1 - epoch / epochs) * change
    return model


def is_held_out(id_: Column) -> Column:
    """A fixed fifth of the ids, never used for training."""
    return F.crc32(id_.cast("string")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> AttentionModel:
    """Fit a model on at most ``sample`` labelled documents outside the held-out fifth.

    The sample is taken by a hash of the id.  Labels other than 0 and 1 are left out.
    """
    known = (labels.where(F.col(label_col).isin(0, 1) & ~is_held_out(F.col(id_col)))
             .select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("label"))
             .dropDuplicates(["label_id"]).orderBy(F.xxhash64("label_id")).limit(sample))
    texts = (docs.select(F.col(id_col).alias("text_id"), F.col(text_col).alias("text"))
             .join(F.broadcast(known), F.col("text_id") == F.col("label_id")).select("label_id", "label", "text"))
    schema = pa.schema([("id", pa.int64()), ("label", pa.int32()), ("bag", pa.binary())])

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batched(((id_, label, passage_features(text).tobytes()) for id_, label, text in rows(batches)), schema, 100)

    found = texts.mapInArrow(describe, "id long, label int, bag binary").toArrow().sort_by("id")
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in found["bag"].to_pylist()]
    return fit(bags, found["label"].to_numpy())


def score_texts(docs: DataFrame, model: AttentionModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add a column with the score of each whole text, from 0 (poor) to 1 (good).

    Null and empty texts get the score that the model gives to no features.
    """
    @F.pandas_udf("double")
    def score(texts):
        found = []
        for start in range(0, len(texts), 100):
            found.extend(model.score([passage_features(t) for t in texts.iloc[start:start + 100]]))
        return type(texts)(found, dtype="float64")

    return docs.withColumn(name, score(F.col(text_col)))


def drop_poor_texts(docs: DataFrame, labels: DataFrame, good: float = GOOD) -> DataFrame:
    """Keep the documents that a model trained on ``labels`` scores at least ``good``."""
    score = "_".join(["score", *docs.columns])  # no column has this name
    return score_texts(docs, train(docs, labels), name=score).where(F.col(f"`{score}`") >= good).drop(score)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole ``documents`` table with a model learned from ``labels``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, folder, "labels"))
    return score_texts(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                                           (F.col("score") >= GOOD).cast("int").alias("predicted"))
