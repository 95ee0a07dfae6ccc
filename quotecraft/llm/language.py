"""Language of web pages, by fusing evidence from text, markup, address and host.

A model of letter triples gives each page's text likelihoods. The declared
markup language and the address suffix add what their own counts say about the
languages. The prior comes from the page's host, smoothed toward its domain and
that toward all pages. All counts are grouped sums of the text's posteriors, and
a page's own share is taken out of its prior.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecraft.llm.text import by_bytes, texts_of
from quotecraft.session import checkpoint_root

TRIPLES = 1 << 15
#: Letter triples overlap, so their likelihoods count for less than independent ones.
TEMPER = 0.25

#: Where markup begins: a tag, a comment, or an element whose content is not shown.
OPENING = re.compile(rb"(?i)<(?:(script|style|noscript)\b|(!--))?")
#: What ends it.
CLOSING = {kind: re.compile(rb"(?i)</" + kind + rb"\s*>") for kind in (b"script", b"style", b"noscript")}
CLOSING |= {b"!--": re.compile(b"-->"), b"": re.compile(b">")}
LANG = re.compile(r"(?i)\blang\s*=\s*(?:[\"']\s*)?([a-z]{2,3})\b")
HTML = re.compile(r"(?i)<html\b")
HOST = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def triples(text: bytes) -> np.ndarray:
    """Numbers of the byte triples in the lower-cased words."""
    data = np.frombuffer(b" " + b" ".join(text.decode("utf-8", "replace").lower().encode().split()) + b" ", np.uint8)
    data = data.astype(np.uint32)
    code = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(2654435761)
    return code >> np.uint32(32 - TRIPLES.bit_length() + 1)


def visible_text(page: bytes) -> bytes:
    """The text of a page without markup, scripts and comments.

    An element or comment that never ends hides only its first tag. The page is
    read once from left to right, however much of its markup is left open.
    """
    kept, at, look, endless = [], 0, 0, set()
    while tag := OPENING.search(page, look):
        look = tag.end()
        kind = (tag[1] or tag[2] or b"").lower()
        for k, start in ((kind, tag.end()), (b"", tag.start())):
            end = None if k in endless else CLOSING[k].search(page, start)
            if end:
                kept.append(page[at : tag.start()])
                at = look = end.end()
                break
            endless.add(k)
        if b"" in endless:
            break
    kept.append(page[at:])
    return html.unescape(b" ".join(kept).decode("utf-8", "replace")).encode("utf-8", "replace")


def declared_language(page: str) -> str:
    """The language that the html tag names, or an empty string."""
    at = 0
    while at >= 0 and (tag := HTML.search(page, at)):
        at = page.find(">", tag.end())
        if lang := LANG.search(page, tag.end(), at if at >= 0 else len(page)):
            return lang[1].lower()
    return ""


def fit_letter_model(docs: DataFrame, sample_docs: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Languages, and log probabilities of letter triples in each, from ``docs(text, lang)``.

    About ``sample_docs`` documents of each language are used, chosen by a hash
    of the text; all of them where there are fewer.
    """
    known = docs.select("lang", F.col("text").cast("binary")).where("lang is not null and text is not null")
    sizes = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((0, TRIPLES))
    share = F.coalesce(*[F.when(F.col("lang") == x, F.lit(sample_docs / sizes[x])) for x in languages])
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))

    def count(batches):
        seen = np.zeros((len(languages), TRIPLES), np.int64)
        for batch in by_bytes(batches, "text"):
            for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch, "text")):
                seen[languages.index(lang)] += np.bincount(triples(text), minlength=TRIPLES)
        at, code = seen.nonzero()
        yield pa.record_batch({"l": at.astype(np.int32), "code": code.astype(np.int32), "n": seen[at, code]})

    counts = np.full((len(languages), TRIPLES), 0.5)
    for r in sample.mapInArrow(count, "l int, code int, n long").groupBy("l", "code").agg(F.sum("n")).collect():
        counts[r[0], r[1]] += r[2]
    return languages, np.log(counts / counts.sum(1, keepdims=True))


def _sums(values: str, n: int) -> Column:
    return F.array(*[F.sum(F.col(values)[i]) for i in range(n)])


def identify_languages(pages: DataFrame, docs: DataFrame, sample_docs: int = 20_000, smoothing: float = 5.0) -> DataFrame:
    """The language of each row of ``pages(page_id, url, html)``, learned from ``docs(text, lang)``.

    Returns ``page_id, host, declared, language, probability, text_language``,
    the last by the text alone. A missing address or page adds no evidence, and
    a page without any gets the most frequent language. Without labelled
    documents the language is null. Repeated rows give repeated results.
    """
    checkpoint_root(pages.sparkSession)
    languages, model = fit_letter_model(docs, sample_docs)
    n = len(languages)
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def read(batches):
        for batch in by_bytes(batches, "html"):
            found, declared = [], []
            for page in texts_of(batch, "html"):
                likely = TEMPER * shared.value[:, triples(visible_text(page))].sum(1)
                p = np.exp(likely - likely.max()) if n else likely
                found.append(p / p.sum())
                declared.append(declared_language(page.decode("utf-8", "replace")))
            yield pa.record_batch(
                {"page_id": batch.column("page_id"), "host": batch.column("host"), "suffix": batch.column("suffix"),
                 "declared": pa.array(declared, pa.string()), "p": pa.array(found, pa.list_(pa.float64()))}
            )

    url = F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(url, HOST, 1))
    # The last label of the host, with a leading path segment of two letters as in /fr/.
    suffix = F.concat_ws("/", F.substring_index(host, ".", -1), F.lower(F.regexp_extract(url, r"^[^/]*//[^/]+/([a-zA-Z]{2})(?:[/?#]|$)", 1)))
    rows = pages.select(F.col("page_id").cast("long"), F.col("html").cast("binary"), host.alias("host"), suffix.alias("suffix"))
    rows = rows.where("page_id is not null").mapInArrow(
        read, "page_id long, host string, suffix string, declared string, p array<double>"
    )
    if not n:
        empty = F.lit(None).cast("string")
        return rows.select("page_id", "host", "declared", empty.alias("language"), F.lit(None).cast("double").alias("probability"), empty.alias("text_language"))
    rows = rows.withColumn("domain", F.substring_index("host", ".", -2)).checkpoint()

    by_host = rows.groupBy("host", "domain").agg(_sums("p", n).alias("host_p"))
    by_domain = by_host.groupBy("domain").agg(_sums("host_p", n).alias("domain_p"))
    everything = by_domain.agg(_sums("domain_p", n)).first()[0]
    everything = np.array(everything if everything and everything[0] is not None else np.ones(n)) + 1e-3
    hosts = by_host.join(by_domain, "domain").select("host", "host_p", "domain_p").checkpoint()
    declared = rows.groupBy("declared").agg(_sums("p", n).alias("declared_p")).checkpoint()
    suffixes = rows.groupBy("suffix").agg(_sums("p", n).alias("suffix_p")).checkpoint()
    rows = rows.join(hosts, "host").join(declared, "declared").join(suffixes, "suffix")

    def fuse(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            own, of_host, of_domain, tag, end = (
                batch.column(c).flatten().to_numpy(zero_copy_only=False).reshape(-1, n)
                for c in ("p", "host_p", "domain_p", "declared_p", "suffix_p")
            )
            prior = everything / everything.sum()
            for sums in (of_domain, of_host):
                others = np.maximum(sums - own, 0)
                prior = (others + smoothing * prior) / (others.sum(1, keepdims=True) + smoothing)
            score = np.log(own + 1e-300) + np.log(prior)
            for sums in (tag, end):  # how often each language comes with this value
                score += np.log((np.maximum(sums - own, 0) + 0.5) / (everything + 0.5))
            p = np.exp(score - score.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            names = np.array(languages, object)
            yield pa.record_batch(
                {"page_id": batch.column("page_id"), "host": batch.column("host"), "declared": batch.column("declared"),
                 "language": pa.array(names[p.argmax(1)], pa.string()), "probability": p.max(1),
                 "text_language": pa.array(names[own.argmax(1)], pa.string())}
            )

    return rows.mapInArrow(
        fuse, "page_id long, host string, declared string, language string, probability double, text_language string"
    )
