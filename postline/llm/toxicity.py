"""Toxicity of documents by a subsequence string-kernel support vector machine.

The kernel of two words sums over the three-letter subsequences they share,
weighted down for every gap. An insult with letters inserted, or with an unseen
ending, stays close to the insult. A few landmark words (Nyström's method) turn
the kernel into short vectors: a text is described by how close its words come
to each landmark, and a linear support vector machine separates these vectors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.tables import stored, table
from postline.llm.worker import kept

#: At most so many labelled documents of each class are learned from.
SAMPLE = 6000
LANDMARKS = 96
CANDIDATES = 1500
#: Each letter skipped multiplies a subsequence's weight by this, and one spread
#: over more than SPREAD letters has no weight.
DECAY = 0.6
SPREAD = 6
#: Standard errors by which toxic texts must hold a landmark word more often.
TELLING = 4
#: Longer words are compared in overlapping parts of this length.
PART = 20
#: Kernel values below this are taken as 0: nearly all words are near no landmark.
NEAR = 0.3
#: Words are remembered up to this many, then forgotten together; longer ones than
#: ``LONGEST_KEPT`` aren't kept, so a worker holds some 60 MB at most.
MOST_WORDS = 150_000
LONGEST_KEPT = 40
SPELLED = re.compile(r"(?<!\w)(?:\w[\W_]{1,2}){3,}\w(?!\w)")
INNER = re.compile(r"[\W_]+")


def _subsequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all three-letter subsequences of a word, and their weights."""
    at = np.array(list(combinations(range(length), 3)), dtype=np.int64).reshape(-1, 3)
    at = at[at[:, 2] - at[:, 0] < SPREAD]
    return at, DECAY ** (at[:, 2] - at[:, 0] - 2.0)


class Landmarks:
    """The kernel between any words and the landmark words."""

    def __init__(self, words: list[str]):
        self.words = words
        letters = sorted(set("".join(words)))
        self.codes = {c: i + 1 for i, c in enumerate(letters)}
        self.base = len(letters) + 1
        self.shapes = {n: _subsequences(n) for n in range(3, PART + 1)}
        self.norms = {n: float(np.sqrt((w**2).sum())) for n, (_, w) in self.shapes.items()}
        found: dict[int, int] = {}
        entries = []
        for row, word in enumerate(words):
            for code, weight in zip(*self._coded([word]), strict=True):
                for c, w in zip(code.tolist(), weight.tolist(), strict=True):
                    entries.append((row, found.setdefault(c, len(found)), w / self.norms[len(word)]))
        self.known = np.full(self.base**3, -1, dtype=np.int32)
        self.known[list(found)] = list(found.values())
        self.weights = np.zeros((len(found) + 1, len(words)), dtype=np.float32)
        for row, column, w in entries:
            self.weights[column, row] += w

    def _coded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Subsequence codes of words of one length; unknown letters give code 0."""
        at, weight = self.shapes[len(words[0])]
        letters = np.array([[self.codes.get(c, 0) for c in w] for w in words], dtype=np.int64)[:, at]
        code = (letters[..., 0] * self.base + letters[..., 1]) * self.base + letters[..., 2]
        return np.where((letters > 0).all(axis=2), code, 0), np.broadcast_to(weight, code.shape)

    def kernel(self, words: list[str]) -> np.ndarray:
        """One row per word. Words of equal length are computed together."""
        out = np.zeros((len(words), len(self.words)), dtype=np.float32)
        lengths: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if len(word) > 2:
                lengths.setdefault(len(word), []).append(i)
        for n, rows in lengths.items():
            for begin in range(0, len(rows), 2000):
                part = rows[begin : begin + 2000]
                code, weight = self._coded([words[i] for i in part])
                column = self.known[code]
                which, where = np.nonzero(column >= 0)
                columns = column[which, where]
                # Few words share anything with a landmark.
                sums = np.zeros((len(part), len(self.words)), dtype=np.float32)
                if len(which):
                    lead = np.flatnonzero(np.concatenate(([True], which[1:] != which[:-1])))
                    sums[which[lead]] = np.add.reduceat(self.weights[columns] * weight[which, where, None].astype(np.float32), lead)
                out[part] = sums / self.norms[n]
        out[out < NEAR] = 0
        return out


def words_of(text: str | None) -> set[str]:
    """Lower-case words without marks inside; letters spelled out count as a word too."""
    lowered = (text or "").lower()
    words = {w if w.isalnum() else INNER.sub("", w) for w in set(lowered.split())}
    words |= {INNER.sub("", m[0]) for m in SPELLED.finditer(lowered)}
    return words


def _parts(word: str) -> list[str]:
    return [word[i : i + PART] for i in range(0, max(1, len(word) - PART // 2), PART // 2)] if len(word) > PART else [word]


class _Describer:
    """Describes texts by their words' closest approach to each landmark."""

    def __init__(self, landmarks: Landmarks):
        self.landmarks = landmarks
        self._forget()

    def _forget(self) -> None:
        #: Each word's row in ``near``; words near no landmark share row 0.
        self.seen: dict[str, int] = {}
        self.near = np.zeros((1024, len(self.landmarks.words)), dtype=np.float32)
        self.rows = 1

    @classmethod
    def of(cls, words: list[str]) -> _Describer:
        """The worker's describer for these landmarks, with the words seen so far."""
        return kept(("toxicity", *words), lambda: cls(Landmarks(words)))

    def _learn(self, words: list[str]) -> None:
        parts = [(w, p) for w in words for p in _parts(w)]
        self.seen.update(dict.fromkeys(words, 0))
        values = self.landmarks.kernel([p for _, p in parts])
        found = np.flatnonzero(values.any(axis=1))
        while self.rows + len(found) > len(self.near):
            self.near = np.concatenate((self.near, np.zeros_like(self.near)))
        for i in found.tolist():
            word = parts[i][0]
            if not self.seen[word]:
                self.seen[word] = self.rows
                self.rows += 1
            row = self.near[self.seen[word]]
            np.maximum(row, values[i], out=row)

    def describe(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros((len(texts), len(self.landmarks.words)), dtype=np.float32)
        for begin in range(0, len(texts), 64):
            each = [words_of(text) for text in texts.slice(begin, 64).to_pylist()]
            new = [w for w in set().union(*each) if w not in self.seen]
            if max(len(self.seen), self.rows) + len(new) > MOST_WORDS:
                self._forget()
                new = list(set().union(*each))
            self._learn(new)
            for i, words in enumerate(each, begin):
                rows = list(filter(None, map(self.seen.__getitem__, words)))
                if rows:
                    out[i] = self.near[rows].max(axis=0)
            for word in new:
                if len(word) > LONGEST_KEPT:
                    del self.seen[word]
        return out


@dataclass
class Model:
    landmarks: list[str]
    weights: np.ndarray
    bias: float


def _fit(vectors: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, then a logistic scale."""
    sign = np.where(labels > 0, 1.0, -1.0)
    # Both classes count alike, however rare one is.
    share = np.where(labels > 0, 0.5 / max(1, (labels > 0).sum()), 0.5 / max(1, (labels <= 0).sum()))
    x = np.hstack((vectors, np.ones((len(vectors), 1))))
    ridge = np.full(x.shape[1], 1e-4)
    ridge[-1] = 1e-8
    w = np.zeros(x.shape[1])
    for _ in range(50):
        active = sign * (x @ w) < 1
        xa, sa = x[active], share[active]
        new = np.linalg.solve((xa * sa[:, None]).T @ xa + np.diag(ridge), (xa * sa[:, None]).T @ sign[active])
        step = new - w
        w = w + step if _ < 25 else w + 0.5 * step
        if np.abs(step).max() < 1e-6:
            break
    return 4 * w[:-1], 4 * float(w[-1])


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> Model:
    """Learn from texts labelled 1 or 0; rows without a label are ignored.

    Of each class, at most ``SAMPLE`` rows are used, chosen by a hash of the text.
    Without rows of both classes the model gives every text a score below 0.5.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("label"))
    rows = rows.filter("label in (0, 1) and text is not null")
    some = [rows.filter(F.col("label") == k).withColumn("at", F.xxhash64("text")).orderBy("at").limit(SAMPLE) for k in (0, 1)]
    sample = stored(some[0].union(some[1]).drop("at"), "toxicity-sample").repartition(12)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = [w for w in words_of(text.as_py()) if 3 <= len(w) <= PART and w.isalpha()]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([label] * len(words), pa.int32())], ["word", "label"])

    totals = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(totals) < 2:
        return Model([], np.zeros(0), -1.0)
    counts = sample.mapInArrow(split, "word string, label int").groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    toxic, clean = F.col("toxic") / totals[1], (F.col("all") - F.col("toxic")) / totals[0]
    share = F.col("all") / (totals[0] + totals[1])
    error = F.sqrt(share * (1 - share) * (1 / totals[0] + 1 / totals[1]))
    counts = counts.withColumn("weight", (toxic - clean) / F.greatest(error, F.lit(1e-9)))
    found = counts.filter(F.col("weight") >= TELLING).orderBy(F.desc("weight"), "word").limit(CANDIDATES).collect()
    if not found:
        return Model([], np.zeros(0), -1.0)
    # Take the most telling word, discount those near it, and go on.
    words, left = [r.word for r in found], np.array([max(r.weight, 0) for r in found])
    near = Landmarks(words[:400]).kernel(words)
    chosen: list[int] = []
    while len(chosen) < min(LANDMARKS, near.shape[1]):
        best = int(np.argmax(left[: near.shape[1]]))
        if left[best] <= 0:
            break
        chosen.append(best)
        left = left * (1 - np.minimum(near[:, best], 1))
        left[best] = 0
    landmarks = Landmarks([words[i] for i in chosen])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describer = _Describer.of(landmarks.words)
        for batch in batches:
            described = describer.describe(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(list(described), pa.list_(pa.float32())), batch.column(1)], ["vector", "label"])

    rows_ = sample.mapInArrow(vectors, "vector array<float>, label int").toPandas()
    own = landmarks.kernel(landmarks.words).astype(float)
    values, basis = np.linalg.eigh((own + own.T) / 2)
    whiten = basis / np.sqrt(np.maximum(values, 0.1)) @ basis.T
    weights, bias = _fit(np.stack(rows_["vector"]).astype(float) @ whiten, rows_["label"].to_numpy())
    return Model(landmarks.words, whiten @ weights, bias)


def score(
    docs: DataFrame, model: Model, text_col: str = "text", keep: list[str] | None = None, out: str = "score"
) -> DataFrame:
    """The columns in ``keep``, all by default, and ``out``: how likely each text is toxic.

    The score goes from 0 to 1 and depends on the whole text. Null and empty texts
    have no words and get the score of a text without any telling word. A column
    of ``docs`` that is named like ``out`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != out]
    text = F.col(text_col).cast("string")
    rows = docs.select(*keep, text.alias("text to score")) if text_col not in keep else docs.select(*keep)
    at = rows.columns.index(text_col) if text_col in keep else len(keep)
    width = len(keep)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describer = _Describer.of(model.landmarks) if model.landmarks else None
        for batch in batches:
            texts = batch.column(at)
            margin = describer.describe(texts) @ model.weights + model.bias if describer else np.full(len(texts), model.bias)
            scores = pa.array(1 / (1 + np.exp(-np.clip(margin, -50, 50))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], scores], [*batch.schema.names[:width], out])

    return rows.mapInArrow(rate, rows.select(*rows.columns[:width], F.lit(0.0).alias(out)).schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by id, that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_model(spark: SparkSession, folder: str) -> Model:
    """A model of the labelled documents of the folder that aren't held out."""
    labels = table(spark, folder, "labels").filter(~held_out(F.col("doc_id"))).select("doc_id", "toxic").filter("toxic is not null")
    labels = labels.withColumn("at", F.xxhash64("doc_id"))
    # Rows are chosen before texts are read, so that only chosen texts move.
    some = [labels.filter(F.col("toxic") == k).orderBy("at", "doc_id").limit(SAMPLE).drop("at") for k in (0, 1)]
    chosen = stored(some[0].union(some[1]), "toxicity-labels")
    return train(table(spark, folder, "documents").select("doc_id", "text").join(chosen, "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every row of the table ``documents``."""
    model = document_model(spark, folder)
    found = score(table(spark, folder, "documents"), model, keep=["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
