"""Naive Bayes models over hashed text features, counted by grouped aggregation."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 16
_CHUNK = 1 << 20

#: Letters keep their lower-case byte, bytes of non-ASCII letters stay, everything else is a space.
_LETTERS = np.array([b if b > 127 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256)], np.uint32)


def letter_triples(text: str) -> Iterator[np.ndarray]:
    """Buckets of the text's byte triples that hold a letter, in chunks."""
    data = _LETTERS[np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8)]
    for at in range(0, len(data), _CHUNK):
        part = data[at : at + _CHUNK + 2]
        if len(part) > 2:
            code = (part[:-2] * 961 + part[1:-1] * 31 * 257 + part[2:] * 40503) % BUCKETS
            yield code[part[1:-1] != 32]


def words(text: str) -> Iterator[np.ndarray]:
    """Buckets of the text's words, lower-cased and without punctuation at their ends."""
    own = text.encode("utf-8", "replace").lower().split()
    yield np.array([zlib.crc32(w.strip(b".,;:!?\"'()")) % BUCKETS for w in own], np.int64)


Features = Callable[[str], Iterator[np.ndarray]]


@dataclass
class TextModel:
    """Log probability of every feature bucket in every class."""

    classes: list[str]
    weights: np.ndarray
    features: Features

    def fit(self, text: str | None) -> tuple[np.ndarray, int]:
        """The text's mean log likelihood per feature for each class, and its number of features."""
        total, count = np.zeros(len(self.classes)), 0
        for part in self.features(text or ""):
            total += self.weights[part].sum(axis=0, dtype=np.float64)
            count += len(part)
        return total / max(count, 1), count


def train(labelled: DataFrame, features: Features) -> TextModel:
    """A model of the classes in ``labelled`` (label, text); rows without a label or text are skipped.

    Every task adds up its rows first, so what is gathered is one table of buckets per class.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = sums.setdefault(label, np.zeros(BUCKETS, np.int64))
                for part in features(text.as_py()):
                    own += np.bincount(part, minlength=BUCKETS)
        for label, own in sums.items():
            used = np.nonzero(own)[0]
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(used), pa.string()), pa.array(used), pa.array(own[used])], ["label", "bucket", "n"])

    known = labelled.where("label is not null and text is not null").select(F.col("label").cast("string"), "text")
    counts = known.mapInArrow(count, "label string, bucket bigint, n bigint").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    labels, buckets, n = (counts.column(c).to_numpy(zero_copy_only=False) for c in range(3))
    classes = sorted(set(labels))
    table = np.full((BUCKETS, len(classes)), 0.5)
    for k, name in enumerate(classes):
        own = labels == name
        table[buckets[own].astype(np.int64), k] += n[own]
    return TextModel(classes, np.log(table / table.sum(axis=0)).astype(np.float32) if classes else table, features)


def add_fits(texts: DataFrame, model: TextModel) -> DataFrame:
    """Replace the column ``text`` by ``fits`` (mean log likelihood per class) and ``n_features``."""
    others = [c for c in texts.columns if c != "text"]
    schema = T.StructType([*texts.select(*others).schema]).add("fits", T.ArrayType(T.DoubleType())).add("n_features", T.LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.fit(t.as_py()) for t in batch.column(len(others))]
            fits = pa.array([f.tolist() for f, _ in found], pa.list_(pa.float64()))
            sizes = pa.array([n for _, n in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], fits, sizes], [*others, "fits", "n_features"])

    return texts.select(*others, "text").mapInArrow(run, schema)
