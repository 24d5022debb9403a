"""Language of web pages by Bayesian fusion of four kinds of evidence.

* The text: frequencies of byte trigrams in labelled documents, one multinomial per language.
* The language that the page's markup declares, and the suffix of its address: how often each
  goes with a language is counted over all pages, by the language of their text alone.
* The host: its other pages' languages, smoothed towards those of the host's domain, and these
  towards those of all pages.

All counts are grouped aggregations, so a host with most of the pages costs no more than others.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nblens.sources.store import stored

BINS = 1 << 15
# A long text counts as so many independent trigrams; more would drown all other evidence.
TEXT_WEIGHT = 60.0
HOST_STRENGTH = 5.0

# Each of these runs to the end of the page if it isn't closed, so no part of a page is searched twice.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"<[^>]*(?:>|\Z)")
_MENU, _MENU_END = re.compile(r"<nav\b.*?</nav\s*>", re.S | re.I), re.compile(r"</nav\s*>", re.I)


def page_text(markup: str | None) -> str:
    """What a page shows: no tags, scripts, styles, comments or menus; a menu that isn't closed is text."""
    shown = _HIDDEN.sub(" ", markup or "")
    closed = max((end.end() for end in _MENU_END.finditer(shown)), default=0)
    return html.unescape(_TAG.sub(" ", _MENU.sub(" ", shown[:closed]) + shown[closed:]))


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed byte trigram of a lower-case text occurs, spaces running together."""
    raw = np.frombuffer(" ".join(["", *text.lower().split(), ""]).encode(), dtype=np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(BINS, dtype=np.int64)
    code = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)
    return np.bincount(code >> np.uint32(32 - 15), minlength=BINS)


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log trigram frequencies, from all of ``labelled`` (``text, lang``).

    Rows without a language are passed over.  The model has a row per language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
                sums.setdefault(lang, np.zeros(BINS, dtype=np.int64))
                sums[lang] += trigram_counts(text.as_py() or "")
        for lang, n in sums.items():
            yield pa.record_batch([pa.array([lang] * BINS), pa.array(np.arange(BINS)), pa.array(n)],
                                  names=["lang", "bin", "n"])

    rows = labelled.where(F.col("lang").isNotNull()).select("text", "lang")
    sums = rows.mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    table = sums.toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((len(languages), BINS))
    counts[np.searchsorted(languages, table["lang"]), table["bin"]] = table["n"]
    counts += 0.5
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def text_evidence(markup: Column, model: np.ndarray) -> Column:
    """Log-likelihood of a page's text under each language, up to a shared constant."""
    @F.arrow_udf("array<double>")
    def score(pages: pa.Array) -> pa.Array:
        found = []
        for page in pages:
            n = trigram_counts(page_text(page.as_py()))
            logs = model @ n * min(1.0, TEXT_WEIGHT / max(n.sum(), 1))
            found.append(logs - logs.max())
        return pa.array(found, pa.list_(pa.float64()))

    return score(markup)


def _tallies(rows: DataFrame, key: str, n: int) -> DataFrame:
    """Per value of ``key``, how many rows have each of the ``n`` text languages."""
    return rows.groupBy(key).agg(F.array(*(F.count_if(F.col("by_text") == k) for k in range(n))).alias(f"{key}_n"))


def identify(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """``page_id, language, probability, text_language, declared, host`` for every row of ``pages``.

    ``pages`` has ``page_id, url, html``.  Missing evidence, such as a null address or an empty
    text, leaves the decision to the rest.  Without any labelled text the language is null.
    """
    languages, model = train(labelled)
    n = len(languages)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]+)""", 1))
    rows = pages.select("page_id", host.alias("host"), declared.alias("declared"), "html")
    if not n:
        return rows.select("page_id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"),
                           F.lit(None).cast("string").alias("text_language"), "declared", "host")
    rows = rows.withColumn("logs", text_evidence(F.col("html"), model)).drop("html")
    rows = stored(rows.withColumns({
        # A page without text has no language by text, and says nothing about others.
        "by_text": F.when(F.array_max("logs") > F.array_min("logs"),
                          F.array_position("logs", F.array_max("logs")).cast("int") - 1),
        "domain": F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1), "suffix": F.regexp_extract("host", r"([^.]+)$", 1),
    }), "page-evidence")

    everything = F.array(*(F.count_if(F.col("by_text") == k) for k in range(n)))
    total = rows.agg(everything.alias("n")).first()["n"]
    share = [(x + 1) / (sum(total) + n) for x in total]
    for key in ("host", "domain", "suffix", "declared"):
        rows = rows.join(stored(_tallies(rows, key, n), f"{key}-languages"), key)

    def posterior(k: int) -> Column:
        own = F.when(F.col("by_text") == k, 1).otherwise(0)  # a page is no evidence about itself
        def others(key: str) -> tuple[Column, Column]:
            counts = F.col(f"{key}_n")
            return counts[k] - own, F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b) - F.col("by_text").isNotNull().cast("int")
        in_domain, domain_size = others("domain")
        in_host, host_size = others("host")
        prior = (in_domain + HOST_STRENGTH * share[k]) / (domain_size + HOST_STRENGTH)
        prior = (in_host + HOST_STRENGTH * prior) / (host_size + HOST_STRENGTH)
        # How much more often the declaration and the suffix go with the language than any does.
        lifts = [(others(key)[0] + share[k]) / (others(key)[1] + 1) / share[k] for key in ("declared", "suffix")]
        return F.col("logs")[k] + F.log(prior) + F.log(lifts[0]) + F.log(lifts[1])

    rows = rows.withColumn("scores", F.array(*(posterior(k) for k in range(n))))
    best = F.array_max("scores")
    names = F.array(*map(F.lit, languages))
    mass = F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s - best))
    return rows.select("page_id", F.get(names, F.array_position("scores", best).cast("int") - 1).alias("language"),
                       (1 / mass).alias("probability"), F.get(names, F.col("by_text")).alias("text_language"),
                       "declared", "host")
