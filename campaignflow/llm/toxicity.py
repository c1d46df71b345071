"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

All words of the examples count. A word's weight is its TF-IDF, raised by how strongly the word goes
with toxic examples, so rare toxic words are heard and the other words still tell texts apart. Every
document is compared with the examples through a block-max inverted index: blocks of examples that cannot
hold one of the nearest are passed over, so the search is exact without scoring them all.
Neighbours vote by distance, and the votes are calibrated on the examples themselves.

* Null and empty texts, and texts without a word of the examples, get the rate of toxic examples among
  examples without a neighbour.
* Rows without a toxic label teach nothing. Without any example, or with examples of one label only,
  the score is the (smoothed) rate of toxic examples.
* Ties between neighbours are broken by the smaller example id. Repeated rows are scored alike.
* Words are known by their 64-bit hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.llm.lexical_search import terms_of
from campaignflow.llm.storage import read_corpus_table, staged

#: At most this many labelled documents, chosen by a hash of their ids, serve as examples.
EXAMPLES = 20_000
NEIGHBOURS = 15
#: At most this many examples, chosen by a hash of their ids, calibrate the votes.
CALIBRATION = 5_000
#: Words whose hashes a task remembers.
REMEMBERED_WORDS = 1_000_000
#: Terms in more than this share of the examples are common: they have a dense table instead of postings.
COMMON = 0.06
#: Examples in a block of the index.
BLOCK = 64
#: Blocks that are scored for every text, to learn which others can matter.
FIRST_BLOCKS = 6
#: Texts that are compared with the examples at once.
TEXTS = 64
TOXIC_FROM = 0.3


_PART = 1 << 20
#: Cosines that differ by less than this count as equal.
SAME = 1e-6


@dataclass
class ExampleIndex:
    """Block-max inverted index over the unit vectors of the examples.

    Examples of like common words stand in one block. Rare terms have postings. Common terms have a dense
    table, and with it the highest weight of every term in every block, which bounds what a block's
    examples can reach.
    """

    ids: np.ndarray
    toxic: np.ndarray
    starts: np.ndarray
    holders: np.ndarray
    weights: np.ndarray
    place: np.ndarray
    common: np.ndarray
    highest: np.ndarray

    @classmethod
    def build(cls, vectors: list[tuple[int, int, np.ndarray, np.ndarray]], terms: int) -> ExampleIndex:
        """``vectors``: (id, toxic, term numbers, unit weights)."""
        ids, toxic = np.array([v[0] for v in vectors], np.int64), np.array([v[1] for v in vectors], np.int64)
        sizes = np.array([len(v[2]) for v in vectors])
        numbers, weights = (np.concatenate([v[k] for v in vectors]) for k in (2, 3))
        return cls.of_rows(ids, toxic, sizes, numbers.astype(np.int32), weights.astype(np.float32), terms)

    @classmethod
    def of_rows(cls, ids: np.ndarray, toxic: np.ndarray, sizes: np.ndarray, numbers: np.ndarray, weights: np.ndarray, terms: int) -> ExampleIndex:
        """All examples' term numbers and unit weights in a row, ``sizes`` of them for each example."""
        count = len(ids)
        owners = np.repeat(np.arange(count, dtype=np.int32), sizes)
        frequent = np.nonzero(np.bincount(numbers, minlength=terms) > COMMON * count)[0]
        place = np.full(terms, -1, np.int32)
        place[frequent] = np.arange(len(frequent))

        dense = np.zeros((count, len(frequent)), np.float32)
        among = place[numbers] >= 0
        dense[owners[among], place[numbers[among]]] = weights[among]
        order = np.lexsort(np.argsort(-dense, axis=1, kind="stable")[:, 2::-1].T) if len(frequent) else np.arange(count)
        blocks = -(-count // BLOCK)
        common = np.zeros((blocks * BLOCK, len(frequent)), np.float32)
        common[:count] = dense[order]
        common = common.reshape(blocks, BLOCK, len(frequent))

        moved = np.empty(count, np.int64)
        moved[order] = np.arange(count)
        by_term = np.nonzero(~among)[0]
        by_term = by_term[np.argsort(numbers[by_term], kind="stable")]
        starts = np.searchsorted(numbers[by_term], np.arange(terms + 1))
        return cls(ids[order], toxic[order], starts, moved[owners[by_term]], weights[by_term], place, common, common.max(axis=1).T.copy())

    def _rare(self, terms: np.ndarray, unit: np.ndarray) -> np.ndarray:
        """What the rare terms add to every example's cosine, by block."""
        count = self.common.shape[0] * BLOCK
        if not len(terms):
            return np.zeros((count // BLOCK, BLOCK))
        first, last = self.starts[terms], self.starts[terms + 1]
        runs = [slice(*ends) for ends in zip(first.tolist(), last.tolist(), strict=True)]
        added = np.concatenate([self.weights[run] for run in runs]) * np.repeat(unit, last - first)
        return np.bincount(np.concatenate([self.holders[run] for run in runs]), weights=added, minlength=count).reshape(-1, BLOCK)

    def _add_common(self, cosines: np.ndarray, own: np.ndarray, wanted: np.ndarray) -> None:
        """Add what the common terms give, in the ``wanted`` blocks of every text."""
        for block in np.nonzero(wanted.any(axis=0))[0]:
            texts = np.nonzero(wanted[:, block])[0]
            cosines[texts, block] += own[texts] @ self.common[block].T

    def nearest(self, terms: np.ndarray, unit: np.ndarray, k: int) -> list[tuple[float, int, int]]:
        """The k examples nearest to one text, see :meth:`nearest_to_all`."""
        return self.nearest_to_all([(terms, unit)], k)[0]

    def nearest_to_all(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[list[tuple[float, int, int]]]:
        """For each text, given by term numbers and unit weights: the k examples of highest positive cosine.

        They are (cosine, id, toxic), nearest first. The blocks of highest bound are scored first, then those
        whose bound reaches the k-th best cosine. A block is scored for all texts that need it at once.
        """
        cosines = np.empty((len(texts), len(self.common), BLOCK))
        own = np.zeros((len(texts), len(self.highest)), np.float32)
        for text, (terms, unit) in enumerate(texts):
            place = self.place[terms]
            cosines[text] = self._rare(terms[place < 0], unit[place < 0])
            own[text, place[place >= 0]] = unit[place >= 0]
        bounds = cosines.max(axis=2) + own @ self.highest + SAME
        first = min(max(FIRST_BLOCKS, -(-k // BLOCK)), len(self.common))
        best = np.argpartition(-bounds, first - 1, axis=1)[:, :first]
        scored = np.zeros(bounds.shape, bool)
        np.put_along_axis(scored, best, True, axis=1)
        self._add_common(cosines, own, scored)
        reached = np.take_along_axis(cosines, best[:, :, None], axis=1).reshape(len(texts), -1)
        enough = min(k, reached.shape[1])
        least = np.maximum(np.partition(reached, -enough, axis=1)[:, -enough] - SAME, SAME)
        self._add_common(cosines, own, (bounds >= least[:, None]) & ~scored)
        return [self._first(of_text.ravel(), bar, k) for of_text, bar in zip(cosines, least, strict=True)]

    def _first(self, cosines: np.ndarray, least: float, k: int) -> list[tuple[float, int, int]]:
        """The k examples of highest cosine among those that reach ``least``."""
        rows = np.nonzero(cosines >= least)[0]
        if len(rows) > k:
            own = cosines[rows]
            rows = rows[own >= np.partition(own, -k)[-k] - SAME]
        found = zip(cosines[rows].tolist(), self.ids[rows].tolist(), self.toxic[rows].tolist(), strict=True)
        return sorted(found, key=lambda f: (-round(f[0] / SAME), f[1]))[:k]


def vote(neighbours: list[tuple[float, int, int]]) -> float:
    """Share of toxic neighbours, each weighted by its squared cosine."""
    weights = np.array([c * c for c, _, _ in neighbours])
    return float(weights @ [t for _, _, t in neighbours] / weights.sum())


def calibrate(votes: list[float], toxic: list[int], prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps (vote, score): smoothed toxic rates of examples with like votes."""
    order = np.argsort(votes, kind="stable")
    groups = [g for g in np.array_split(order, max(1, min(20, len(order) // 10))) if len(g)]
    at = np.array([np.mean([votes[i] for i in g]) for g in groups])
    rate = np.array([(sum(toxic[i] for i in g) + prior) / (len(g) + 1) for g in groups])
    return at, np.maximum.accumulate(rate)


def association(docs: np.ndarray, toxic: np.ndarray, all_docs: int, all_toxic: int) -> np.ndarray:
    """Chi-squared of each term and the toxic label; 0 for terms that are rarer in toxic documents."""
    share = all_toxic / all_docs
    excess = np.maximum(toxic - docs * share, 0.0)
    return excess * excess / (docs * share * (1 - share) * (1 - docs / (all_docs + 1)))


class WordHashes(dict):
    """64-bit hashes of words, remembered for the words seen last."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word) - (1 << 63)
        return found

    def count(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """The text's distinct words, as hashes, and how often each occurs."""
        words = Counter(terms_of(text))
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words)), np.fromiter(words.values(), np.int64, len(words))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, texts, by their distinct words and counts."""
    hashes = WordHashes()
    for batch in batches:
        counted = [hashes.count(text.as_py()) for text in batch.columns[-1]]
        terms = pa.array([t for t, _ in counted], pa.list_(pa.int64()))
        counts = pa.array([n for _, n in counted], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], terms, counts], [*batch.schema.names[:-1], "terms", "counts"])


def unit_vector(terms: np.ndarray, counts: np.ndarray, vocabulary: np.ndarray, importance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Term numbers and unit weights of a text's words; words that no example has are left out."""
    place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    known = vocabulary[place] == terms
    weights = (1 + np.log(counts[known])) * importance[place[known]]
    return place[known], weights / (np.linalg.norm(weights) or 1.0)


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """(doc_id, score, evidence) for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic) are the rows to learn from. ``evidence`` lists the ids of the labelled
    examples that voted, nearest first.
    """
    # Other columns may bear the labels' names.
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sample = staged(
        labels.where("toxic in (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(examples), "examples"
    )
    worded = docs.join(F.broadcast(sample.distinct()), "doc_id").select("doc_id", "toxic", F.xxhash64("text").alias("copy"), "text")
    counted = worded.mapInArrow(_count_words, "doc_id bigint, toxic int, copy bigint, terms array<bigint>, counts array<int>")
    # The examples are few bytes but much work, so they keep the session's full number of partitions.
    spread_over = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = counted.repartition(spread_over, "doc_id")
    learned = staged(spread.dropDuplicates(["doc_id", "toxic", "copy"]), "example_words")
    table = learned.toArrow().combine_chunks()  # one row per example
    ids, toxic, copies = (table[c].to_numpy() for c in ("doc_id", "toxic", "copy"))
    total, n_toxic = len(ids), int(toxic.sum())
    prior = (n_toxic + 0.5) / (total + 1)
    nothing = F.array().cast("array<bigint>").alias("evidence")
    if n_toxic in (0, total):
        return docs.select("doc_id", F.lit(prior).alias("score"), nothing)

    lists = table["terms"].chunk(0)
    lengths = lists.value_lengths().to_numpy()
    terms = lists.flatten().to_numpy()
    vocabulary = np.unique(terms)
    # In parts, as the driver holds all words of the examples at once.
    parts = np.array_split(terms, len(terms) // _PART + 1)
    numbers = np.concatenate([np.searchsorted(vocabulary, part).astype(np.int32) for part in parts])
    if not len(vocabulary):
        return docs.select("doc_id", F.lit(prior).alias("score"), nothing)
    # A text with many copies is one witness for its words.
    witness = np.zeros(total, bool)
    witness[np.unique(np.stack([copies, toxic]), axis=1, return_index=True)[1]] = True
    held = np.bincount(numbers[np.repeat(witness, lengths)], minlength=len(vocabulary))
    held_toxic = np.bincount(numbers[np.repeat(witness & (toxic == 1), lengths)], minlength=len(vocabulary))
    witnesses = int(witness.sum())
    idf = np.log((witnesses + 1) / (held + 0.5))
    importance = idf * (1 + association(held, held_toxic, witnesses, int(toxic[witness].sum())))

    weights = (1 + np.log(table["counts"].chunk(0).flatten().to_numpy().astype(np.float32))) * importance[numbers].astype(np.float32)
    norms = np.sqrt(np.bincount(np.repeat(np.arange(total), lengths), weights=weights.astype(np.float64) ** 2, minlength=total))
    weights /= np.repeat(np.maximum(norms, 1e-30), lengths).astype(np.float32)
    del table, lists, terms, parts
    index = ExampleIndex.of_rows(ids, toxic, lengths, numbers, weights, len(vocabulary))
    del numbers, weights
    # Both searches share one copy per executor.
    shared = docs.sparkSession.sparkContext.broadcast((index, vocabulary, importance))

    def neighbours(counted: Iterable[tuple[np.ndarray, np.ndarray]], k: int) -> list[list[tuple[float, int, int]]]:
        index, *words = shared.value
        vectors = (unit_vector(terms, counts, *words) for terms, counts in counted)
        return [near for texts in batched(vectors, TEXTS) for near in index.nearest_to_all(list(texts), k)]

    def leave_one_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("doc_id").to_pylist()
            counted = ((t.values.to_numpy(), n.values.to_numpy()) for t, n in zip(batch.column("terms"), batch.column("counts"), strict=True))
            others = [[n for n in near if n[1] != i][:NEIGHBOURS] for i, near in zip(own, neighbours(counted, NEIGHBOURS + 1), strict=True)]
            votes = pa.array([vote(n) if n else None for n in others], pa.float64())
            yield pa.RecordBatch.from_arrays([votes, batch.column("toxic")], ["vote", "toxic"])

    some = learned.orderBy(F.xxhash64("doc_id", F.lit("calibration"))).limit(CALIBRATION) if total > CALIBRATION else learned
    own = some.repartition(spread_over, "doc_id").mapInArrow(leave_one_out, "vote double, toxic int").toArrow().sort_by([("vote", "ascending"), ("toxic", "ascending")])
    voted = own.filter(own["vote"].is_valid())
    steps = calibrate(voted["vote"].to_pylist(), voted["toxic"].to_pylist(), prior) if voted.num_rows else ([0.0], [prior])
    alone = own.filter(own["vote"].is_null())["toxic"].to_pylist()
    without_neighbours = (sum(alone) + prior) / (len(alone) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            near = neighbours((hashes.count(text.as_py()) for text in batch.column("text")), NEIGHBOURS)
            scores = [float(np.interp(vote(n), *steps)) if n else without_neighbours for n in near]
            evidence = pa.array([[i for _, i, _ in n] for n in near], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), evidence], ["doc_id", "score", "evidence"])

    return docs.mapInArrow(run, "doc_id bigint, score double, evidence array<bigint>")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    docs = read_corpus_table(spark, warehouse, "documents", "doc_id bigint, text string")
    labels = read_corpus_table(spark, warehouse, "labels", "doc_id bigint, toxic int")
    scored = score_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"), "evidence")
