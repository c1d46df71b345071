"""Phrase collocation mining: word sequences that stand together more often than chance.

Set-oriented mining over sorted occurrence relations. The first relation lists where frequent words
stand. A phrase one word longer is an occurrence whose neighbour, one position on in the same piece of
text, is in the relation too (a merge join by piece and position). The joined occurrences are counted by
group, and those of frequent groups are kept as the next relation, from which the next length grows.

* Texts are split into pieces at sentence marks and line breaks, and pieces into words at blanks; A-Z are
  lower-cased. Null texts count as empty.
* Everything is counted per language; a null language is ``und``.
* Repeated rows count as often as they are there. An empty table gives an empty result. Extra columns are
  not read.
* Words and phrases are known by 64-bit hashes while occurrences are joined.

A relation is stored as one row per text, with ascending positions and the phrase at each. Frequent groups
reach the tasks as a table of bits of fixed size, whatever the corpus. A few rare phrases share a bit with
a frequent one and stay in a relation; their exact counts drop them from the result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignflow.llm.storage import read_corpus_table, staged

LONGEST = 5
LEAST_COUNT = 100
#: Share of a phrase's occurrences that lie in one longer phrase, from which on the phrase is left out.
ABSORBED = 1.0
FIRST = 2000
NO_LANGUAGE = "und"

#: Size of the table of frequent groups: 2^26 bits are 8 MB.
SIEVE_BITS = 26
#: Distinct words of all languages that a task counts, and word numbers that it remembers, before it starts anew.
TASK_WORDS = 300_000
#: Occurrences joined at once; a join takes about a hundred bytes for each.
SLICE = 1 << 18
#: Phrases whose parts a task remembers to have sent.
REMEMBERED = 1 << 20

#: Ends of pieces become a byte that UTF-8 never holds.
_BREAK = b"\xff"
_WORD_BYTES = bytes(
    255 if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text in order, with a ``_BREAK`` between pieces."""
    return (text or b"").translate(_WORD_BYTES).replace(_BREAK, b" \xff ").split()


def word_key(lang: str, word: bytes) -> int:
    """The number by which a language's word is known."""
    return xxhash.xxh64_intdigest(word, xxhash.xxh32_intdigest(lang)) - (1 << 63)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The number of the phrase whose words but the last are ``first`` and but the first ``second``."""
    key = first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    key = (key ^ (key >> np.uint64(32))) + second.view(np.uint64)
    key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (key ^ (key >> np.uint64(32))).view(np.int64)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, phrase, n): all words of the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter[bytes]] = defaultdict(Counter)
        held = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, own in counts.items():
                own.pop(_BREAK, None)
                words = list(own)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(words), pa.string()),
                        pa.array(words, pa.binary()).cast(pa.string()),
                        pa.array(own.values(), pa.int64()),
                    ],
                    ["lang", "phrase", "n"],
                )
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = counts[lang]
                held -= len(own)
                own.update(words_of(text.as_py()))
                held += len(own)
                if held > TASK_WORDS:
                    yield from counted()
                    held = 0
        yield from counted()

    words = _texts(docs).mapInArrow(run, "lang string, phrase string, n bigint")
    return words.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _numbered(words: DataFrame) -> DataFrame:
    """Add the id of every word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, own, n = batch.columns
            keys = [word_key(lang, w) for lang, w in zip(langs.to_pylist(), own.cast(pa.binary()).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([langs, own, pa.array(keys, pa.int64()), n], ["lang", "phrase", "id", "n"])

    return words.select("lang", "phrase", "n").mapInArrow(run, "lang string, phrase string, id bigint, n bigint")


def sieve(ids: DataFrame) -> np.ndarray:
    """Bits set at the upper ``SIEVE_BITS`` bits of every id."""
    slot = F.shiftrightunsigned("id", 64 - SIEVE_BITS)
    bits = ids.groupBy(F.shiftright(slot, 5).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (slot % 32).cast("int"))).alias("bits")
    )
    table = bits.toArrow()  # at most 2^21 rows, whatever the number of ids
    found = np.zeros(1 << (SIEVE_BITS - 5), np.uint32)
    found[table["word"].to_numpy()] = table["bits"].to_numpy()
    return found


def passes(found: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """True for the ids whose bit is set; a few others pass too."""
    slot = ids.view(np.uint64) >> np.uint64(64 - SIEVE_BITS)
    return (found[slot >> np.uint64(5)] >> (slot & np.uint64(31)).astype(np.uint32) & np.uint32(1)).astype(bool)


#: ``share`` is a number that rows written together have in common.
_RELATION = "share int, at array<int>, id array<bigint>"


def word_occurrences(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """(share, at, id): for every text, where its frequent words stand. Ends of pieces take a position too."""
    shared = docs.sparkSession.sparkContext.broadcast(sieve(frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict[bytes, int]] = defaultdict(dict)
        held, share = 0, TaskContext.get().partitionId()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words, numbers = words_of(text.as_py()), known[lang]
                new = set(words).difference(numbers)
                for word in new:
                    numbers[word] = word_key(lang, word)
                held += len(new)
                ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                at = np.nonzero(passes(shared.value, ids) & (ids != word_key(lang, _BREAK)))[0]
                if len(at):
                    yield _relation(at.astype(np.int32), ids[at], np.array([0, len(at)]), share)
                if held > TASK_WORDS:
                    known.clear()
                    held = 0

    return _texts(docs).mapInArrow(run, _RELATION)


def _relation(at: np.ndarray, ids: np.ndarray, ends: np.ndarray, share: int = 0) -> pa.RecordBatch:
    lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)) for values in (at, ids)]
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(ends) - 1, share, np.int32)), *lists], ["share", "at", "id"])


def _by_share(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The batches, cut where the share changes."""
    for batch in batches:
        shares = batch.column("share").to_numpy()
        cuts = [0, *(np.nonzero(np.diff(shares))[0] + 1).tolist(), len(shares)]
        for low, high in zip(cuts, cuts[1:]):
            if low < high:
                yield int(shares[low]), batch.slice(low, high - low)


def _starts(batch: pa.RecordBatch) -> np.ndarray:
    """Where each text's occurrences start among those of the batch, and where the last one's end."""
    return np.concatenate([[0], np.cumsum(batch.column("at").value_lengths().to_numpy())])


def _joined(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(place, first, second) of neighbours in the relation, from ``SLICE`` occurrences at a time.

    ``place`` is the first one's place among the occurrences of the batch.
    """
    at, ids = (batch.column(c).flatten().to_numpy() for c in ("at", "id"))
    starts = _starts(batch)
    for low in range(0, len(at) - 1, SLICE):
        high = min(low + SLICE, len(at) - 1)
        next_to = at[low + 1 : high + 1] == at[low:high] + 1
        first_of_text = starts[np.searchsorted(starts, low + 1) : np.searchsorted(starts, high, "right")]
        next_to[first_of_text - low - 1] = False
        place = np.nonzero(next_to)[0] + low
        yield place, ids[place], ids[place + 1]


def count_pairs(relation: DataFrame) -> DataFrame:
    """(id, n, share): phrases one word longer than those of ``relation``, and the first share that has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for share, batch in _by_share(batches):
            for _, first, second in _joined(batch):
                ids, n = np.unique(pair_keys(first, second), return_counts=True)
                shares = pa.array(np.full(len(ids), share, np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n), shares], ["id", "n", "share"])

    counted = relation.mapInArrow(run, "id bigint, n bigint, share int")
    return counted.groupBy("id").agg(F.sum("n").alias("n"), F.min("share").alias("share"))


def _in_share(ids: np.ndarray, share: int) -> np.ndarray:
    """Numbers for phrases in one share of a relation."""
    return pair_keys(ids, np.full(1, share, np.int64))


def _with_share(frequent: DataFrame) -> DataFrame:
    """(id): the number of each phrase in its first share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, shares = (c.to_numpy() for c in batch.columns)
            yield pa.RecordBatch.from_arrays([pa.array(pair_keys(ids, shares.astype(np.int64)))], ["id"])

    return frequent.select("id", "share").mapInArrow(run, "id bigint")


def phrase_parts(frequent: DataFrame, relation: DataFrame) -> DataFrame:
    """(id, first, second): the phrases of ``relation`` that the phrases ``frequent`` (id, n, share) join.

    Each one's parts are read in its first share only, not wherever the phrase stands. A few rows are
    repeated, or belong to other phrases.
    """
    shared = relation.sparkSession.sparkContext.broadcast(sieve(_with_share(frequent)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sent = None, np.zeros(0, np.int64)
        for share, batch in _by_share(batches):
            if share != last:
                last, sent = share, np.zeros(0, np.int64)
            for _, first, second in _joined(batch):
                ids = pair_keys(first, second)
                kept = np.nonzero(passes(shared.value, _in_share(ids, share)))[0]
                ids, at = np.unique(ids[kept], return_index=True)
                new = ~np.isin(ids, sent, assume_unique=True)
                ids, at = ids[new], kept[at[new]]
                sent = np.concatenate([sent, ids])[-REMEMBERED:]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(first[at]), pa.array(second[at])], ["id", "first", "second"])

    return relation.mapInArrow(run, "id bigint, first bigint, second bigint")


def with_parts(frequent: DataFrame, relation: DataFrame) -> DataFrame:
    """Add to the phrases ``frequent`` (id, n, share) their parts: (first, second).

    Most pairs are rare, so only the frequent ones' parts are gathered, once these are known.
    """
    return frequent.select("id", "n").join(phrase_parts(frequent, relation).distinct(), "id")


def longer_occurrences(relation: DataFrame, frequent: DataFrame) -> DataFrame:
    """(share, at, id): where the frequent phrases one word longer than those of ``relation`` stand."""
    shared = relation.sparkSession.sparkContext.broadcast(sieve(frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for share, batch in _by_share(batches):
            places, longer = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for place, first, second in _joined(batch):
                ids = pair_keys(first, second)
                kept = passes(shared.value, ids)
                places.append(place[kept])
                longer.append(ids[kept])
            # A text stays in one row, so that its phrases can grow further.
            place = np.concatenate(places)
            if len(place):
                ends = np.unique(np.searchsorted(place, _starts(batch)))
                yield _relation(batch.column("at").flatten().to_numpy()[place], np.concatenate(longer), ends, share)

    return relation.mapInArrow(run, _RELATION)


def frequent_phrases(docs: DataFrame, words: DataFrame, least: int, longest: int) -> list[DataFrame]:
    """For every length from 1: (lang, phrase, id, n, heads, tails, last) and, from 2, (first, second).

    ``heads`` and ``tails`` hold the counts of the phrase's first and last 1, 2, ... words.
    """
    count = F.array("n")
    single = _numbered(words.where(F.col("n") >= least))
    levels = [staged(single.select("lang", "phrase", "id", "n", count.alias("heads"), count.alias("tails"), F.col("phrase").alias("last")), "words")]
    relation = staged(word_occurrences(docs, levels[0]), "occurrences")
    while len(levels) < longest:
        pairs = staged(with_parts(staged(count_pairs(relation).where(F.col("n") >= least), "pair_counts"), relation), "pairs")
        shorter = levels[-1]
        front = shorter.select("lang", F.col("phrase").alias("front"), F.col("id").alias("first"), "heads")
        back = shorter.select(F.col("id").alias("second"), "tails", "last")
        levels.append(
            staged(
                pairs.join(front, "first")
                .join(back, "second")
                .select(
                    "lang",
                    F.concat_ws(" ", "front", "last").alias("phrase"),
                    "id",
                    "n",
                    F.concat("heads", count).alias("heads"),
                    F.concat("tails", count).alias("tails"),
                    "last",
                    "first",
                    "second",
                ),
                "phrases",
            )
        )
        if len(levels) < longest:
            relation = staged(longer_occurrences(relation, pairs), "occurrences")
    return levels


def weakest_cut(total: Column) -> Column:
    """(score, cut, l, r) of the cut at which a phrase is least surprising; the first of equal ones."""

    def wide(count: Column) -> Column:
        return count.cast("decimal(19,0)")

    def scored(k: Column) -> Column:
        left, right = F.get("heads", k - 1), F.get("tails", F.size("tails") - k - 1)
        # Whole decimals of 38 digits, as the products can pass 64 bits.
        score = F.expr("1000BD") * wide(F.col("n")) * wide(total)
        return F.struct(_whole(score, wide(left) * wide(right)).alias("score"), k.alias("cut"), left.alias("l"), right.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size("heads") - 1), scored))


def _whole(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def mine_collocations(
    docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, absorbed: float = ABSORBED, first: int = FIRST
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): every language's ``first`` collocations of ``docs`` (lang, text).

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the weakest cut, ``n`` the language's words. A
    phrase is left out if a longer one holds the share ``absorbed`` of its occurrences. The next longer
    phrases tell: one that is longer still is never more frequent than those between.
    """
    words = staged(count_words(docs), "word_counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    levels = frequent_phrases(docs, words, least, longest)
    found = None
    for k in range(1, longest):
        phrases = levels[k]
        if k + 1 < longest:
            longer = levels[k + 1]
            within = longer.select(F.col("first").alias("id"), F.col("n").alias("longer")).unionByName(
                longer.select(F.col("second").alias("id"), F.col("n").alias("longer"))
            )
            phrases = phrases.join(within.groupBy("id").agg(F.max("longer").alias("longer")), "id", "left")
            phrases = phrases.where(F.col("longer").isNull() | (F.col("longer") < absorbed * F.col("n")))
        own = phrases.select("lang", "phrase", "n", "heads", "tails")
        found = own if found is None else found.unionByName(own)
    cut = found.join(totals, "lang").withColumn("weakest", weakest_cut(F.col("total")))
    listed = cut.select(
        "lang", "phrase", F.col("n").alias("a"), "weakest.l", "weakest.r", F.col("total").alias("n"), "weakest.score"
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    return ranked.select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def collocation_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The strongest collocations of every language."""
    return mine_collocations(read_corpus_table(spark, warehouse, "documents", "lang string, text string"))
