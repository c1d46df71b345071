"""Language identification that weighs the text against what the page and its address say.

For each language the log likelihood of the text is added to that of the declared markup language and
to the log prior of the host. Host priors are grouped sums of the texts' own posteriors, smoothed by
those of the address suffix, which are smoothed by those of all rows.

* Rows without letters (null and empty texts too) are rejected: language and probability are null.
* A null host or declaration is no evidence. Repeated rows are identified alike.
* With an empty table, or a model without languages, every row is rejected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.llm.storage import read_corpus_table, staged
from campaignflow.llm.text_model import TextModel, add_fits, letter_triples, train

#: Neighbouring triples repeat each other's evidence, so a text counts as this many at most.
TEXT_WEIGHT = 200
#: Chance that a declared markup language is right.
DECLARED_RIGHT = 0.9
#: Rows that a prior of the next higher level is worth.
SMOOTHING = 10.0
MIN_PROBABILITY = 0.5

_MARKUP = r"(?s)<!--.*?-->|<(script|style)\b.*?</\1>|<[^>]*>|&#?\w+;"


def page_text(html: Column) -> Column:
    """The page's text without markup."""
    return F.regexp_replace(html, _MARKUP, " ")


def declared_language(html: Column) -> Column:
    """Primary language of the page's ``lang`` attribute, or null."""
    return F.nullif(F.lower(F.regexp_extract(html, r"""(?i)<html[^>]*\blang=["']?([a-z]{2,3})""", 1)), F.lit(""))


def host_of(url: Column) -> Column:
    return F.nullif(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))


def _shares(scores: list[Column]) -> list[Column]:
    """Posterior probabilities from log scores."""
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    weights = [F.exp(s - top) for s in scores]
    return [w / sum(weights[1:], weights[0]) for w in weights]


def identify_languages(texts: DataFrame, model: TextModel) -> DataFrame:
    """Replace text, declared and host by language, probability and accepted.

    ``texts`` has the columns text, declared (a language code) and host; others pass through.
    """
    others = [c for c in texts.columns if c not in ("text", "declared", "host")]
    if not model.classes:
        nothing = [F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability")]
        return texts.select(*others, *nothing, F.lit(False).alias("accepted"))
    # The other columns travel in one, so that no names clash.
    texts = texts.select(F.struct(F.lit(0).alias("none"), *others).alias("row"), "text", "declared", "host")
    count = len(model.classes)
    rows = staged(add_fits(texts.withColumn("suffix", F.substring_index("host", ".", -1)), model), "text_fits")
    fits = [F.get("fits", F.lit(k)) * F.least("n_features", F.lit(TEXT_WEIGHT)) for k in range(count)]

    lettered = rows.where("n_features > 0").select("host", "suffix", *(s.alias(f"p{k}") for k, s in enumerate(_shares(fits))))
    sums = [F.sum(f"p{k}").alias(f"p{k}") for k in range(count)]
    hosts = staged(lettered.groupBy("host", "suffix").agg(*sums), "hosts")
    everywhere = hosts.agg(*sums).first()
    total = sum(v or 0.0 for v in everywhere)
    general = [((v or 0.0) + 1.0) / (total + count) for v in everywhere]

    def smoothed(own: list[Column], above: list[Column]) -> list[Column]:
        size = sum(own[1:], own[0]) + SMOOTHING
        return [(o + SMOOTHING * a) / size for o, a in zip(own, above, strict=True)]

    suffixes = hosts.groupBy("suffix").agg(*(F.sum(f"p{k}").alias(f"s{k}") for k in range(count)))
    by_suffix = smoothed([F.col(f"s{k}") for k in range(count)], [F.lit(g) for g in general])
    by_host = smoothed([F.col(f"p{k}") for k in range(count)], by_suffix)
    priors = hosts.join(suffixes, "suffix").select("host", *(p.alias(f"prior{k}") for k, p in enumerate(by_host)))

    known = F.col("declared").isin(model.classes)
    wrong = math.log((1 - DECLARED_RIGHT) / max(count - 1, 1))
    scores = []
    for k, name in enumerate(model.classes):
        claim = F.when(known, F.when(F.col("declared") == name, math.log(DECLARED_RIGHT)).otherwise(wrong)).otherwise(0.0)
        scores.append(fits[k] + claim + F.log(F.coalesce(F.col(f"prior{k}"), F.lit(general[k]))))
    best = F.array_max(F.array(*(F.struct(p.alias("p"), F.lit(n).alias("name")) for p, n in zip(_shares(scores), model.classes, strict=True))))
    found = rows.join(priors, "host", "left").withColumn("best", F.when(F.col("n_features") > 0, best))
    return found.select(
        *(F.col("row")[c].alias(c) for c in others),
        F.col("best.name").alias("language"),
        F.col("best.p").alias("probability"),
        F.coalesce(F.col("best.p") >= MIN_PROBABILITY, F.lit(False)).alias("accepted"),
    )


def train_languages(docs: DataFrame) -> TextModel:
    """A model of the languages that ``docs`` (text, lang) are marked with."""
    return train(docs.select(F.col("lang").alias("label"), "text"), letter_triples)


def language_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Language of every document and every web page; each row carries either a doc_id or a page_id.

    The model learns from the documents' language marks. A document's source stands for its host.
    """
    docs = read_corpus_table(spark, warehouse, "documents", "doc_id bigint, text string, lang string, source string")
    pages = read_corpus_table(spark, warehouse, "pages", "page_id bigint, url string, html string")
    none = F.lit(None)
    texts = docs.select("doc_id", none.cast("bigint").alias("page_id"), "text", none.cast("string").alias("declared"), F.col("source").alias("host"))
    html = F.col("html")
    paged = pages.select(none.cast("bigint").alias("doc_id"), "page_id", page_text(html).alias("text"), declared_language(html).alias("declared"), host_of(F.col("url")).alias("host"))
    return identify_languages(texts.unionByName(paged), train_languages(docs))
