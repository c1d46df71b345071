"""Benchmark decontamination with a positional inverted index over the training documents.

The index stores, for the terms that the search asks for, every position at which a document holds
them. A test phrase is found by intersecting the lists of its two rarest terms, each shifted by the
term's offset in the phrase; what is left is compared word by word.

* Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
* Null and empty texts have no words; null or wordless test items find nothing.
* Test items with the same id count once; so do repeated documents with the same id.
* Empty tables give an empty result, or documents without hits.

All steps are DataFrame expressions and joins. Term tables are broadcast after a check of their rows;
larger ones are joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignflow.llm.storage import read_corpus_table, staged
from campaignflow.operators.joins import checked_broadcast, fits_broadcast

PHRASE_WORDS = 13
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The text's words; only A-Z are lower-cased."""
    plain = F.octet_length(text) == F.char_length(text)
    folded = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(folded, F.lit("")), SEPARATORS, -1), "")


def phrases_of(items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """(item_id, phrase_id, phrase): every run of ``phrase_words`` words of an item, or its fewer words."""
    last = F.greatest(F.size("words") - phrase_words, F.lit(0))
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, phrase_words))
    worded = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    return worded.select("item_id", F.explode(runs).alias("phrase")).select(
        "item_id", F.xxhash64("phrase").alias("phrase_id"), "phrase"
    )


def rarest_terms(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """(phrase_id, length, term, offset, place): each phrase's two rarest terms in ``docs``, rarest first.

    Frequencies are counted over all documents. Phrases with a term that no document holds are left out.
    """
    terms = phrases.dropDuplicates(["phrase_id"]).select(
        "phrase_id", F.size("phrase").alias("length"), F.posexplode("phrase").alias("offset", "term")
    )
    terms = staged(terms, "terms")
    wanted = staged(terms.select("term").distinct(), "vocabulary")
    tokens = docs.select(F.explode(words_of(F.col("text"))).alias("term"))
    counts = tokens.join(checked_broadcast(wanted), "term").groupBy("term").count()
    ranked = terms.join(staged(counts, "counts"), "term", "left")
    phrase = Window.partitionBy("phrase_id")
    return (
        ranked.withColumn("place", F.row_number().over(phrase.orderBy("count", "offset")))
        .withColumn("missing", F.max(F.col("count").isNull()).over(phrase))
        .where("not missing and place <= 2")
        .select("phrase_id", "length", "term", "offset", "place")
    )


def build_index(docs: DataFrame, terms: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """(term, doc_id, at, around, before): postings of the terms in ``terms`` over whole documents.

    Terms that lead a phrase (place 1) keep the words around them, ``before`` of them in front, so
    that a match can be compared without the document.
    """
    wanted = staged(terms.groupBy("term").agg(F.min("place").alias("place")), "search_terms")
    worded = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    before = F.least(F.col("at"), F.lit(phrase_words - 1))
    around = F.slice("words", F.col("at") - before + 1, before + phrase_words)
    tokens = worded.select("doc_id", "words", F.posexplode("words").alias("at", "term"))
    if fits_broadcast(wanted):
        listed = tokens.join(F.broadcast(wanted), "term").withColumn("around", around)
    else:  # the surroundings are cut out first, so that no word travels with its whole document
        listed = tokens.select("doc_id", "at", "term", around.alias("around")).join(wanted, "term")
    kept = F.when(F.col("place") == 1, F.col("around")).alias("around")
    return listed.select("term", "doc_id", "at", kept, before.alias("before"))


def _starts(index: DataFrame, terms: DataFrame, place: int) -> DataFrame:
    """Where a phrase would start in a document, given one of its terms."""
    listed = index.join(checked_broadcast(terms.where(F.col("place") == place).drop("place")), "term")
    return listed.withColumn("start", F.col("at") - F.col("offset")).where("start >= 0")


def phrase_matches(index: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, phrase_id, start, length): exact occurrences of the phrases, by word position."""
    first = _starts(index, terms, 1)
    second = _starts(index, terms, 2).select("doc_id", "phrase_id", "start")
    both = first.where("length > 1").join(second, ["doc_id", "phrase_id", "start"], "left_semi")
    found = both.unionByName(first.where("length = 1"))
    first_word = F.greatest(F.col("before") - F.col("offset"), F.lit(0)) + 1
    same = F.xxhash64(F.slice("around", first_word, F.col("length"))) == F.col("phrase_id")
    return found.where(same).select("doc_id", "phrase_id", "start", "length")


def proximity_matches(index: DataFrame, terms: DataFrame, slop: int) -> DataFrame:
    """(doc_id, phrase_id, start): places where a phrase's two rarest terms stand at most ``slop`` words off.

    The shifted lists are intersected by stretches of ``slop`` + 1 words and their neighbours.
    """
    stretch = F.floor(F.col("start") / (slop + 1))
    first = _starts(index, terms, 1).withColumn("near", F.explode(F.array(stretch - 1, stretch, stretch + 1)))
    second = _starts(index, terms, 2).select("doc_id", "phrase_id", F.col("start").alias("other"), stretch.alias("near"))
    close = first.join(second, ["doc_id", "phrase_id", "near"]).where(F.abs(F.col("start") - F.col("other")) <= slop)
    return close.select("doc_id", "phrase_id", "start").distinct()


def contamination(docs: DataFrame, items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """(doc_id, n_hit, item_ids): words inside test phrases and the items found, for documents with any."""
    phrases = staged(phrases_of(items, phrase_words), "phrases")
    terms = staged(rarest_terms(docs, phrases), "rarest")
    matches = staged(phrase_matches(staged(build_index(docs, terms, phrase_words), "postings"), terms), "matches")

    spans = matches.groupBy("doc_id", "start").agg((F.col("start") + F.max("length")).alias("end"))
    earlier = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hit = spans.withColumn("fresh", F.greatest(F.col("end") - covered, F.lit(0)))
    hits = hit.groupBy("doc_id").agg(F.sum("fresh").cast("bigint").alias("n_hit"))
    found = matches.select("doc_id", "phrase_id").distinct().join(phrases.select("phrase_id", "item_id").distinct(), "phrase_id")
    return hits.join(found.groupBy("doc_id").agg(F.collect_set("item_id").alias("item_ids")), "doc_id")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated when at least a twentieth of its words stand in test phrases."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def flag_contaminated(docs: DataFrame, items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids, contaminated) for every row of ``docs`` (doc_id, text)."""
    found = staged(contamination(docs, items, phrase_words), "contamination")
    counted = docs.select("doc_id", F.size(words_of(F.col("text"))).cast("bigint").alias("n_words"))
    flagged = counted.join(found, "doc_id", "left").withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("bigint")))
    return flagged.withColumn("contaminated", is_contaminated(F.col("n_hit"), F.col("n_words")))


def decontamination_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Contamination of every document by the benchmark's items."""
    docs = read_corpus_table(spark, warehouse, "documents", "doc_id bigint, text string")
    items = read_corpus_table(spark, warehouse, "benchmark", "item_id bigint, text string")
    ids = F.coalesce(F.transform("item_ids", lambda i: i.cast("string")), F.array().cast("array<string>"))
    return flag_contaminated(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(ids), ","), 256).alias("items_sha256"),
        "contaminated",
    )
