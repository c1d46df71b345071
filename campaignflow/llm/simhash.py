"""Near-duplicate documents by SimHash fingerprints of word shingles.

Every distinct fingerprint is compared with every other by tiles: a tile pair is one exclusive-or and
bit count over two small arrays, and is skipped when the population counts of its fingerprints
already differ by more than the radius. The search is exact.

* Null, empty and blank texts have fingerprint zero and are linked like any other.
* Texts with fewer words than a shingle are one shingle.
* Equal fingerprints are compared once, so exact copies cost nothing beyond their own row.
* Rows without a doc_id are linked with nothing and have no component. Repeated rows stay; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.llm.components import connected_components
from campaignflow.llm.linking import LinkedRows
from campaignflow.llm.storage import read_corpus_table, staged

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

#: The comparison is a triangle of block pairs. Blocks hold at most this many fingerprints.
BLOCK_ROWS = 1 << 20
MIN_BLOCKS = 16
TILE_ROWS = 512
_BATCH = 1 << 17


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is set when it is set in over half of the shingle hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True))
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(spans), _BATCH):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans[at : at + _BATCH]], np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed bigint) of every row's whole ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _tiles(prints: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
    """An order that puts like population counts together, and each tile's range of counts.

    The counts are those of the four 16-bit quarters; their differences add up to a lower bound of
    the differing bits that is never weaker than that of the whole count.
    """
    counts = np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int16)
    order = np.lexsort((*counts.T, counts.sum(axis=1)))
    tiles = []
    for a in range(0, len(prints), TILE_ROWS):
        own = counts[order[a : a + TILE_ROWS]]
        own = np.column_stack([own, own.sum(axis=1)])
        tiles.append((a, min(a + TILE_ROWS, len(prints)), own.min(axis=0), own.max(axis=0)))
    return order, tiles


def link_fingerprints(left: np.ndarray, right: np.ndarray | None, max_bits: int) -> LinkedRows:
    """Link the fingerprints (uint64) within ``max_bits`` of each other: ``left`` against ``right``, or in itself.

    Rows of ``right`` are numbered after those of ``left``.
    """
    linked = LinkedRows(len(left) + (0 if right is None else len(right)))
    order, tiles = _tiles(left)
    others, partners, base = (order, tiles, 0) if right is None else (*_tiles(right), len(left))
    a, b = left[order], (left if right is None else right)[others]
    for start, end, low, high in tiles:
        for at, to, least, most in partners:
            gap = np.maximum(0, np.maximum(low - most, least - high))
            if (right is None and to <= start) or max(gap[:4].sum(), gap[4]) > max_bits:
                continue
            i, j = np.nonzero(np.bitwise_count(a[start:end, None] ^ b[None, at:to]) <= max_bits)
            linked.add(order[start + i], base + others[at + j])
    return linked


def group_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, component): each distinct fingerprint with the smallest doc_id reachable by links.

    ``prints`` is what :func:`add_fingerprints` returns.
    """
    distinct = staged(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprints")
    blocks = max(MIN_BLOCKS, -(-distinct.count() // BLOCK_ROWS))
    own = F.pmod(F.xxhash64("fingerprint"), F.lit(blocks)).cast("int")
    dealt = distinct.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.select("fingerprint", "id", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("own", kind="stable")
        prints = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        cut = int((rows["own"] == key[0]).sum())
        if key[0] == key[1]:
            linked = link_fingerprints(prints, None, max_bits)
        else:
            linked = link_fingerprints(prints[:cut], prints[cut:], max_bits)
        ids = rows["id"].to_numpy(np.int64)
        moved = linked.roots != np.arange(len(ids))
        return pd.DataFrame({"src": ids[moved], "dst": ids[linked.roots[moved]]})

    links = dealt.groupBy("i", "j").applyInPandas(compare, "src bigint, dst bigint")
    groups = connected_components(links).withColumnRenamed("node", "id")
    return distinct.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id reachable by links, the document's own included.
    """
    prints = staged(add_fingerprints(docs, shingle_words), "prints")
    groups = group_fingerprints(prints, max_bits)
    component = F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id")
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", component)


def near_duplicate_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of near copies of every document."""
    docs = read_corpus_table(spark, warehouse, "documents", "doc_id bigint, text string")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
