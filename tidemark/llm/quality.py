"""A quality classifier that learns from document labels which passages matter.

Labels belong to whole documents, yet often a few passages decide them. This is attention-based multiple-instance
learning: every passage of a text is encoded, a gated attention weighs the passages, and the weighted mean of their
codes is scored. The weights are learned together with the score, from document labels alone.

A passage is described by how it is written, not by which words it uses: the shares of punctuation marks, digits,
small and capital letters, the length of its words and how often they repeat. So the score carries over to other
topics and languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import slices, texts, with_columns, without

#: Words in a passage.
PASSAGE = 64
#: Labelled documents a classifier is fitted on at most; scoring always covers all documents.
MAX_LABELLED = 4000
THRESHOLD = 0.3


def _byte_kinds() -> np.ndarray:
    """A number for each byte: one for small letters, capitals, digits and bytes beyond ASCII each, one for every
    other character."""
    kind = np.zeros(256, np.int64)
    for i, group in enumerate((range(97, 123), range(65, 91), range(48, 58), range(128, 256))):
        kind[list(group)] = i
    rest = [b for b in range(128) if not chr(b).isalnum()]
    kind[rest] = np.arange(4, 4 + len(rest))
    return kind


_KIND = _byte_kinds()
_KINDS = int(_KIND.max()) + 1
FEATURES = _KINDS + 3


def passages(text: bytes) -> np.ndarray:
    """One row of features for each passage of a text; a text without words has one passage of zeros."""
    words = text.split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    b = np.frombuffer(text, np.uint8)
    space = (b == 32) | ((b >= 9) & (b <= 13))
    begins = ~space
    begins[1:] &= space[:-1]
    n = (len(words) - 1) // PASSAGE + 1
    passage = np.maximum(np.cumsum(begins) - 1, 0) // PASSAGE
    count = np.bincount(passage * _KINDS + _KIND[b], minlength=n * _KINDS).reshape(n, _KINDS)
    parts = [words[i:i + PASSAGE] for i in range(0, len(words), PASSAGE)]
    size = np.array([len(p) for p in parts])
    distinct = np.array([len(set(p)) for p in parts])
    more = np.stack([distinct / size, np.minimum(count.sum(1) / size / 20, 2), size / PASSAGE], 1)
    return np.hstack([np.sqrt(count / count.sum(1, keepdims=True)), more]).astype(np.float32)


@dataclass
class Classifier:
    """Weights of the encoder, the gated attention and the score."""

    encode: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    score: np.ndarray

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores documents whose passages lie in ``x`` from ``starts`` on, with all steps between."""
        doc = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(x)))
        h = np.tanh(x @ self.encode[:-1] + self.encode[-1])
        t, g = np.tanh(h @ self.content), 1 / (1 + np.exp(-h @ self.gate))
        e = (t * g) @ self.attend
        a = np.exp(e - np.maximum.reduceat(e, starts)[doc])
        a /= np.add.reduceat(a, starts)[doc]
        z = np.add.reduceat(a[:, None] * h, starts)
        p = 1 / (1 + np.exp(-(z @ self.score[:-1] + self.score[-1])))
        return {"doc": doc, "h": h, "t": t, "g": g, "a": a, "z": z, "p": p}

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, in the order of the weights."""
        s = self.forward(x, starts)
        doc, h, t, g, a = s["doc"], s["h"], s["t"], s["g"], s["a"]
        error = (s["p"] - labels) / len(labels)
        to_h = (error[:, None] * self.score[:-1])[doc]
        to_a = (h * to_h).sum(1)
        to_e = a * (to_a - np.add.reduceat(a * to_a, starts)[doc])
        to_t = to_e[:, None] * self.attend * g * (1 - t * t)
        to_g = to_e[:, None] * self.attend * t * g * (1 - g)
        to_code = (a[:, None] * to_h + to_t @ self.content.T + to_g @ self.gate.T) * (1 - h * h)
        return [np.vstack([x.T @ to_code, to_code.sum(0)]), h.T @ to_t, h.T @ to_g, (t * g).T @ to_e,
                np.append(s["z"].T @ error, error.sum())]

    def weights(self) -> list[np.ndarray]:
        return [self.encode, self.content, self.gate, self.attend, self.score]


def fit(bags: list[np.ndarray], labels: np.ndarray, codes: int = 16, steps: int = 2500, batch: int = 64,
        rate: float = 0.01, decay: float = 1e-4, seed: int = 0) -> Classifier:
    """Fits a classifier to documents, each given by its passages, with Adam. Needs one document at least."""
    rng = np.random.default_rng(seed)

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    model = Classifier(draw(FEATURES + 1, codes), draw(codes, codes), draw(codes, codes), draw(codes), draw(codes + 1))
    weights = model.weights()
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    order = np.zeros(0, int)
    for step in range(steps):
        if not len(order):
            order = rng.permutation(len(bags))
        chosen, order = order[:batch], order[batch:]
        sizes = np.array([len(bags[i]) for i in chosen])
        found = model.gradients(np.concatenate([bags[i] for i in chosen]), np.cumsum(sizes) - sizes, labels[chosen])
        for w, m, v, g in zip(weights, mean, square, found, strict=True):
            g = g + decay * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (1 - step / steps) * (m / (1 - 0.9**(step + 1))) / (np.sqrt(v / (1 - 0.999**(step + 1))) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, seed: int = 0) -> Classifier:
    """Fits a classifier to ``docs(doc_id, text)`` and ``labels(doc_id, quality)``.

    Labels other than 0 and 1 are ignored. Of more than ``max_labelled`` labelled documents a random sample is
    used, the same one for the same seed. Without any label every document scores 0.5.
    """
    sample = (labels.where("quality IN (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "quality").limit(max_labelled))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("quality"), pa.array([passages(t).tobytes() for t in texts(b)], pa.binary())],
                ["doc_id", "quality", "passages"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "quality", "text")
            .mapInArrow(describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                  f"quality {labels.schema['quality'].dataType.simpleString()}, passages binary"))
    rows = sorted((r.doc_id, r.quality, bytes(r.passages)) for r in rows.collect())
    if not rows:
        return Classifier(*(np.zeros(s) for s in ((FEATURES + 1, 1), (1, 1), (1, 1), 1, 2)))
    return fit([np.frombuffer(p, np.float32).reshape(-1, FEATURES) for _, _, p in rows],
               np.array([q for _, q, _ in rows], float), seed=seed)


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """Adds ``score``, from 0 to 1: how likely a text is of good quality. Empty and NULL texts are scored, too."""
    docs = without(docs, "score")
    schema = with_columns(docs.schema, T.StructField("score", T.DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            bags = [passages(t) for t in texts(b)]
            sizes = np.array([len(x) for x in bags])
            found = model.forward(np.concatenate(bags), np.cumsum(sizes) - sizes)["p"]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(found)], schema.names)

    return docs.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that is never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train_on_labels(spark, root: str) -> Classifier:
    """A classifier fitted to the labelled documents outside the held-out fifth."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out(F.col("doc_id")))
    return train(spark.read.parquet(f"{root}/documents.parquet"), labels)


def document_quality(spark, root: str) -> DataFrame:
    """Scores every document and says which ones are good enough to keep."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = score(docs, train_on_labels(spark, root))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
