"""Removal of long byte strings that repeat anywhere in a corpus, by sorted suffixes.

A string of ``LENGTH`` bytes is removed wherever it also starts earlier: in a document with a smaller id,
or before in the same one. The result is exact, at every size.

1. Each window of LENGTH bytes has an anchor, the 50 bytes in it with the smallest hash. Equal windows
   have equal anchors, so only windows whose anchor occurs twice or more are looked at further.
2. The surroundings of such anchors meet in buckets. There their suffixes are sorted by mergesort; two
   suffixes are compared by a binary search over prefix hashes for their common extension, and the
   sorted neighbours are compared byte by byte, so that a hash collision cannot change the result.
3. An anchor with very many occurrences is dealt over several buckets. Each bucket keeps one occurrence
   of each different window, and a grouped minimum finds the first among those.

* Null texts are empty; texts shorter than LENGTH stay whole. Matches never cross documents.
* A document is a doc_id with its text. Rows that repeat one are cut alike and are no copies of each
  other; different texts under one id go in the order of their hashes, and null ids come last.
* An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.llm.storage import read_corpus_table, staged

LENGTH = 100
GRAM = 50
#: Bytes from a window's start to the last gram that fits it.
REACH = LENGTH - GRAM
BUCKET_ROWS = 8192
#: Occurrences of one anchor that go to the same bucket.
ANCHOR_ROWS = 4096
_CHUNK = 1 << 16
_PIECES = 100_000
_BASE = 0x9E3779B97F4A7C15


@cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    up, down = np.full(count, _BASE, np.uint64), np.full(count, pow(_BASE, -1, 1 << 64), np.uint64)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Mixed polynomial hash of the GRAM bytes from each position."""
    up, down = _powers(_CHUNK + LENGTH)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    hashes = (sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, position, first window, last window) of each anchor; every window belongs to one."""
    found = []
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - LENGTH + 1, _CHUNK):
        hashes = _gram_hashes(data[at : at + _CHUNK + LENGTH - 1])
        place = np.uint64((1 << 20) - 1)
        least = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)  # ties go to the first
        width = 1
        while 2 * width <= REACH + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = REACH + 1 - width
        own = (np.minimum(least[: len(least) - rest], least[rest:]) & place).astype(np.int64)
        first = np.concatenate([[0], np.nonzero(np.diff(own))[0] + 1])
        last = np.concatenate([first[1:], [len(own)]]) - 1
        found.append((hashes[own[first]].view(np.int64), own[first] + at, first + at, last + at))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


class HashedSuffixes:
    """Equal-length byte rows with prefix hashes, sorted by logarithmic comparisons."""

    def __init__(self, rows: np.ndarray) -> None:
        self.rows = rows
        up, _ = _powers(_CHUNK + LENGTH)
        self.prefix = np.zeros((len(rows), rows.shape[1] + 1), np.uint64)
        np.cumsum((rows.astype(np.uint64) + np.uint64(1)) * up[: rows.shape[1]], axis=1, out=self.prefix[:, 1:])

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of rows a[k] and b[k], by binary search over prefix hashes."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.rows.shape[1])
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.prefix[a, middle] == self.prefix[b, middle]
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def _precedes(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        at = self.extension(a, b)
        end = at == self.rows.shape[1]
        at = np.minimum(at, self.rows.shape[1] - 1)
        return np.where(end, or_equal, self.rows[a, at] < self.rows[b, at])

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """(order, common): the sorted rows, and the exact common prefix of each with the one before.

        All runs of one width are merged at once: a row's new place is its own plus the number of rows
        of the other run that go before it.
        """
        count = len(self.rows)
        order, place, width = np.arange(count), np.arange(count), 1
        while width < count:
            run = place // width
            left = run % 2 == 0
            start = np.minimum((run ^ 1) * width, count)
            low, high = start.copy(), np.minimum(start + width, count)
            while len(open_ := np.nonzero(low < high)[0]):
                middle = (low[open_] + high[open_]) // 2
                before = self._precedes(order[middle], order[open_], ~left[open_])
                low[open_] = np.where(before, middle + 1, low[open_])
                high[open_] = np.where(before, high[open_], middle)
            merged = np.empty_like(order)
            merged[place % width + (run // 2) * 2 * width + low - start] = order
            order, width = merged, 2 * width
        common, rising = self._neighbours(order)
        if not rising:  # a hash collision misled a comparison
            order = np.lexsort(self.rows.T[::-1])
            common, _ = self._neighbours(order)
        return order, common

    def _neighbours(self, order: np.ndarray) -> tuple[np.ndarray, bool]:
        before, after = self.rows[order[:-1]], self.rows[order[1:]]
        differs = before != after
        at = np.where(differs.any(axis=1), differs.argmax(axis=1), self.rows.shape[1])
        split = np.nonzero(at < self.rows.shape[1])[0]
        return np.concatenate([[0], at]), bool((before[split, at[split]] < after[split, at[split]]).all())


def _classes(order: np.ndarray, common: np.ndarray, depth: int) -> np.ndarray:
    """A number for each row that rows with the same first ``depth`` bytes share."""
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(common < depth)
    return numbers


def first_windows(
    after: np.ndarray, before: np.ndarray, low: np.ndarray, high: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each offset of a window's start before its anchor: the offset, its rows, and which are the first.

    ``after`` has LENGTH bytes from each anchor on, ``before`` the bytes in front of it, nearest first;
    a row has windows from the offset ``low`` to ``high``. Rows are in order of occurrence.
    """
    right, left = HashedSuffixes(after).sort(), HashedSuffixes(before).sort()
    for offset in range(REACH + 1):
        rows = np.nonzero((low <= offset) & (offset <= high))[0]
        if len(rows):
            keys = _classes(*right, LENGTH - offset)[rows] * (len(low) + 1) + _classes(*left, offset)[rows]
            first = np.zeros(len(rows), bool)
            first[np.unique(keys, return_index=True)[1]] = True
            yield offset, rows, first


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple[np.ndarray, ...]] = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            hashes, at, first, last = anchors((text.as_py() or "").encode("utf-8", "replace"))
            rows.append((hashes, np.full(len(at), doc_id, np.int64), (at << 12) | ((at - last) << 6) | (at - first)))
        if rows:
            columns = [pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "place"])


def _cut_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, lists = batch.columns
        ends = np.cumsum(lists.value_lengths().to_numpy())
        place, bucket, split = lists.flatten().flatten()
        places, start, done, pieces = place.to_numpy(), 0, 0, []
        owners = np.repeat(ids.to_numpy(), np.diff(ends, prepend=0))
        for text, end in zip(texts, ends.tolist(), strict=True):
            data, own = text.as_py().encode("utf-8", "replace"), places[start:end]
            cuts = (own >> 12) - (own & 63), (own >> 12) - ((own >> 6) & 63) + LENGTH
            pieces += [data[a:b] for a, b in zip(*(c.tolist() for c in cuts), strict=True)]
            start = end
            if len(pieces) >= _PIECES or end == len(places):
                part = slice(done, end)
                columns = [bucket[part], split[part], pa.array(owners[part]), place[part], pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "split", "doc_id", "place", "piece"])
                done, pieces = end, []


def _equal_before(suffixes: HashedSuffixes, prefixes: HashedSuffixes, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each row the first row with the same bytes and windows, itself included; compared byte by byte."""
    keys = suffixes.prefix[:, -1] * np.uint64(_BASE) ^ prefixes.prefix[:, -1]
    keys = keys * np.uint64(_BASE) + (low * 64 + high).astype(np.uint64)
    _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    model = first[inverse]
    same = (suffixes.rows[model] == suffixes.rows).all(axis=1) & (prefixes.rows[model] == prefixes.rows).all(axis=1)
    return np.where(same & (low[model] == low) & (high[model] == high), model, np.arange(len(low)))


def _compare_bucket(table: pa.Table) -> pa.Table:
    """Spans to remove, and for split anchors the windows kept so far, with a digest as their key."""
    table = table.sort_by([("doc_id", "ascending"), ("place", "ascending")])
    place, ids = table.column("place").to_numpy(), table.column("doc_id").to_numpy()
    split = table.column("split").to_numpy()
    at, low, high = place >> 12, (place >> 6) & 63, place & 63
    after, before = np.zeros((len(at), LENGTH), np.uint8), np.zeros((len(at), REACH), np.uint8)
    pieces = table.column("piece").to_pylist()
    for k, (piece, h) in enumerate(zip(pieces, high.tolist(), strict=True)):
        own = np.frombuffer(piece, np.uint8)
        after[k, : len(own) - h] = own[h:]
        before[k, :h] = own[:h][::-1]
    nearest, farthest = np.full(len(at), LENGTH), np.full(len(at), -1)
    suffixes, prefixes = HashedSuffixes(after), HashedSuffixes(before)
    model = _equal_before(suffixes, prefixes, low, high)
    copies = model != np.arange(len(at))
    nearest[copies], farthest[copies] = low[copies], high[copies]
    # Different surroundings of the same anchor are what is left to sort.
    _, anchor, others = np.unique(np.where(copies, 0, suffixes.prefix[:, GRAM]), return_inverse=True, return_counts=True)
    unsure = np.nonzero(~copies & ((others[anchor] > 1) | split))[0]
    kept: list[tuple[int, int, bytes]] = []
    for offset, rows, first in first_windows(after[unsure], before[unsure], low[unsure], high[unsure]):
        rows = unsure[rows]
        repeats = rows[~first]
        nearest[repeats] = np.minimum(nearest[repeats], offset)
        farthest[repeats] = offset
        for k in rows[first & split[rows]].tolist():
            start = int(high[k]) - offset
            kept.append((int(ids[k]), int(at[k]) - offset, hashlib.blake2b(pieces[k][start : start + LENGTH], digest_size=16).digest()))
    gone = np.nonzero(farthest >= 0)[0]
    starts = np.concatenate([at[gone] - farthest[gone], np.array([s for _, s, _ in kept], np.int64)])
    ends = np.concatenate([at[gone] - nearest[gone] + LENGTH, np.array([s + LENGTH for _, s, _ in kept], np.int64)])
    owners = np.concatenate([ids[gone], np.array([d for d, _, _ in kept], np.int64)])
    keys = pa.array([None] * len(gone) + [k for _, _, k in kept], pa.binary())
    return pa.table({"doc_id": owners, "start": starts, "end": ends, "window": keys})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end): byte spans of ``docs`` (doc_id, text; unique ids) to remove. Spans may overlap."""
    found = docs.select("doc_id", "text").mapInArrow(_find_anchors, "anchor bigint, doc_id bigint, place bigint")
    often = staged(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "repeated_anchors")
    buckets = -(-(often.agg(F.sum("n")).first()[0] or 0) // BUCKET_ROWS) or 1
    parts = F.ceil(F.col("n") / ANCHOR_ROWS)
    part = F.pmod(F.xxhash64("doc_id", "place"), parts)
    bucket = F.pmod(F.xxhash64("anchor", part), F.lit(buckets)).alias("bucket")
    marked = found.join(often, "anchor").select("doc_id", F.struct("place", bucket, (parts > 1).alias("split")).alias("place"))
    places = staged(marked.groupBy("doc_id").agg(F.collect_list("place").alias("places")), "places")
    pieces = docs.join(places, "doc_id").select("doc_id", "text", "places").mapInArrow(
        _cut_surroundings, "bucket bigint, split boolean, doc_id bigint, place bigint, piece binary"
    )
    compared = pieces.groupBy("bucket").applyInArrow(_compare_bucket, "doc_id bigint, start bigint, end bigint, window binary")
    spans = staged(compared, "spans")
    kept = spans.where("window is not null")
    firsts = kept.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = kept.join(firsts, "window").where(F.struct("doc_id", "start") != F.col("first"))
    return spans.where("window is null").select("doc_id", "start", "end").unionByName(later.select("doc_id", "start", "end"))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs covered by the spans, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _keyed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` as (doc_id, text, key), and each document once as (doc_id, text) with its key for an id.

    Keys rise with the ids. Where the ids are unique, they are the keys.
    """
    docs = docs.select("doc_id", "text")
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("key", F.col("doc_id")), docs
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    known = docs.select(F.col("doc_id").alias("id"), digest.alias("digest")).distinct().orderBy(F.asc_nulls_last("id"), "digest")
    keys = staged(known.withColumn("key", F.monotonically_increasing_id()), "keys")
    rows = docs.join(keys, F.col("doc_id").eqNullSafe(F.col("id")) & (digest == F.col("digest"))).select("doc_id", "text", "key")
    return rows, staged(rows.dropDuplicates(["key"]).select(F.col("key").alias("doc_id"), "text"), "documents")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for every row of ``docs``: the removed runs and the bytes left."""
    rows, documents = _keyed(docs)
    found = repeated_spans(documents).groupBy(F.col("doc_id").alias("key"))
    spans = staged(found.agg(F.collect_list(F.struct("start", "end")).alias("spans")), "removed")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data, at, kept = (text or "").encode("utf-8", "replace"), 0, []
                runs = merge_spans([(s["start"], s["end"]) for s in found or []])
                for start, end in runs:
                    kept.append(data[at:start])
                    at = end
                rows.append((doc_id, len(data), [{"start": s, "end": e} for s, e in runs], b"".join([*kept, data[at:]])))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            types = (pa.int64(), pa.int64(), span, pa.binary())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["doc_id", "n_bytes", "spans", "kept"])

    whole = rows.join(spans, "key", "left").select("doc_id", "text", "spans")
    return whole.mapInArrow(cut, "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")


def repeat_removal_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """What is removed from and left of every document."""
    docs = read_corpus_table(spark, warehouse, "documents", "doc_id bigint, text string")
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
