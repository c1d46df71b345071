"""Ranked lexical search: the best documents for every query of a stated query set.

Documents are searched in blocks. In a block, every query term sets its own bit for the documents that
hold it, which groups the documents by the mask of matched terms. Documents of one mask share a highest
possible score, so the masks are evaluated from the highest down, until no mask left can reach the
query's tenth-best document. What a block has found carries over to the task's next block.

* A term is a run of ASCII letters and digits and non-ASCII characters; only A-Z are lower-cased.
* Rare terms weigh more, repeats of a term count for less and less, and long documents are held back.
* Null and empty texts have no terms: such documents are in no statistic and such queries find nothing.
* Equal scores are ranked by ascending doc_id, null ids last. A repeated document row is ranked as often
  as it is there. Query rows repeated in full count once; different texts under one item_id are ranked
  each on their own.
* Without documents or queries the result is empty. Extra columns are not read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignflow.llm.storage import read_corpus_table, staged

BEST = 10
#: Bytes of query text that one pass over the documents answers; a longer query set takes more passes.
QUERY_BYTES = 16 << 20
#: Partial results of a query are merged in so many groups before the last merge.
MERGE_GROUPS = 64

#: Bytes of terms with A-Z lower-cased; every other byte is a space.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in order, with repeats."""
    return (text or b"").translate(_TERM_BYTES).split()


@dataclass
class Query:
    """A query's distinct terms, by number, and how often it repeats each."""

    item_id: int | None
    terms: np.ndarray
    repeats: np.ndarray


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, length, terms, counts) of the documents that have a term; only vocabulary terms are listed."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            ids, lengths, terms, counts = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = terms_of(text.as_py())
                if own:
                    held = Counter(map(number, own))
                    held.pop(None, None)
                    ids.append(doc_id)
                    lengths.append(len(own))
                    terms.append(list(held))
                    counts.append(list(held.values()))
            lists = pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), *lists], ["doc_id", "length", "terms", "counts"]
            )

    texts = docs.select("doc_id", F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id bigint, length bigint, terms array<int>, counts array<int>")


class Block:
    """The postings of some documents, grouped by term, with every posting's part of a score."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int) -> None:
        ids = batch.column("doc_id")
        self.no_id = ids.is_null().to_numpy(zero_copy_only=False)
        self.ids = ids.fill_null(0).to_numpy()
        # Whole numbers of any size, as the product can pass 64 bits.
        held_back = np.array([25 + 75 * n * n_docs // n_terms for n in batch.column("length").to_pylist()], np.int64)
        rows = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy())
        terms = batch.column("terms").flatten().to_numpy()
        counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
        parts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * held_back[rows]))
        by_term = np.argsort(terms, kind="stable")
        self.rows, self.parts = rows[by_term], parts[by_term]
        self.starts = np.searchsorted(terms[by_term], np.arange(len(weights) + 1))
        self.highest = np.zeros(len(weights), np.int64)
        np.maximum.at(self.highest, terms, parts)

    def masks(self, terms: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Distinct masks of matched terms, as rows of 64-bit words, and the documents of each."""
        words = np.zeros((-(-len(terms) // 64), len(self.ids)), np.uint64)
        for k, term in enumerate(terms):
            words[k // 64, self.rows[self.starts[term] : self.starts[term + 1]]] |= np.uint64(1 << k % 64)
        matched = np.nonzero(words.any(axis=0))[0]
        if not len(matched):
            return words[:, :0].T, []
        order = matched[np.lexsort(words[:, matched])]
        ordered = words[:, order]
        first = np.concatenate([[0], np.nonzero((ordered[:, 1:] != ordered[:, :-1]).any(axis=0))[0] + 1])
        return ordered[:, first].T, np.split(order, first[1:])

    def scores(self, docs: np.ndarray, query: Query) -> np.ndarray:
        """The exact scores of ``docs`` (ascending positions in the block)."""
        total = np.zeros(len(docs), np.int64)
        for term, repeats in zip(query.terms, query.repeats, strict=True):
            held = slice(self.starts[term], self.starts[term + 1])
            rows = self.rows[held]
            if len(rows):
                at = np.minimum(np.searchsorted(rows, docs), len(rows) - 1)
                total += np.where(rows[at] == docs, self.parts[held][at] * repeats, 0)
        return total


class Ranking:
    """A query's best documents so far."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.scores, self.no_id, self.ids = np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a further document needs to matter."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, no_id: np.ndarray, ids: np.ndarray) -> None:
        scores, no_id, ids = (
            np.concatenate(pair) for pair in ((self.scores, scores), (self.no_id, no_id), (self.ids, ids))
        )
        best = np.lexsort((ids, no_id, -scores))
        best = best[scores[best] > 0][: self.size]
        self.scores, self.no_id, self.ids = scores[best], no_id[best], ids[best]

    def search(self, block: Block, query: Query) -> None:
        """Evaluate the block's masks from the highest possible score down, while one can still matter."""
        highest = block.highest[query.terms] * query.repeats
        if highest.sum() < self.least():
            return
        masks, docs = block.masks(query.terms)
        if not docs:
            return
        bits = np.unpackbits(np.ascontiguousarray(masks).view(np.uint8), axis=1, count=len(highest), bitorder="little")
        bounds = bits @ highest
        order = np.argsort(-bounds, kind="stable")
        done, step = 0, self.size
        while done < len(order) and bounds[order[done]] >= self.least():
            group = order[done : done + step]
            rows = np.sort(np.concatenate([docs[m] for m in group[bounds[group] >= self.least()]]))
            self.add(block.scores(rows, query), block.no_id[rows], block.ids[rows])
            done, step = done + step, step * 2


def _answer(docs: DataFrame, rows: list[tuple[int | None, bytes]], best: int) -> DataFrame:
    """Rank all documents for the queries in ``rows`` (item_id, text)."""
    vocabulary: dict[bytes, int] = {}
    queries = []
    for item_id, text in rows:
        own = Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(text))
        queries.append(Query(item_id, np.array(list(own), np.int64), np.array(list(own.values()), np.int64)))

    counted = staged(count_terms(docs, vocabulary), "term_counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        rankings = [Ranking(best) for _ in queries]
        for batch in batches:
            if batch.num_rows:
                block = Block(batch, weights, n_docs, n_terms)
                for ranking, query in zip(rankings, queries, strict=True):
                    ranking.search(block, query)
        for number, (ranking, query) in enumerate(zip(rankings, queries, strict=True)):
            size = len(ranking.ids)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number] * size, pa.int32()),
                    pa.array([query.item_id] * size, pa.int64()),
                    pa.array(ranking.ids, pa.int64(), mask=ranking.no_id),
                    pa.array(ranking.scores, pa.int64()),
                ],
                ["query", "item_id", "doc_id", "score"],
            )

    found = counted.mapInArrow(run, "query int, item_id bigint, doc_id bigint, score bigint")
    return _merged(found.withColumn("part", F.spark_partition_id() % MERGE_GROUPS), best)


def _merged(found: DataFrame, best: int) -> DataFrame:
    """(item_id, rank, doc_id, score): the tasks' partial rankings as one ranking for each query."""
    order = F.desc("score"), F.asc_nulls_last("doc_id")
    partly = Window.partitionBy("query", "part").orderBy(*order)
    fewer = found.withColumn("rank", F.row_number().over(partly)).where(F.col("rank") <= best)
    ranked = fewer.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
    return ranked.where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents of ``docs`` (doc_id, text) for every query.

    ``queries`` (item_id, text) is answered in parts of about ``QUERY_BYTES``, each with one pass over the
    documents, so neither the driver nor a task holds more of it.
    """
    asked = queries.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // QUERY_BYTES) or 1
    answers = []
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        answers.append(_answer(docs, sorted(((r[0], bytes(r[1])) for r in rows), key=lambda r: (r[0] is None, r)), best))
    result = answers[0]
    for answer in answers[1:]:
        result = result.unionByName(answer)
    return result


def lexical_search_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    docs = read_corpus_table(spark, warehouse, "documents", "doc_id bigint, text string")
    items = read_corpus_table(spark, warehouse, "benchmark", "item_id bigint, text string")
    return search(docs, items)
