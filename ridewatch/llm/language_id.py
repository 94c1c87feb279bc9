"""Languages of web pages, from several kinds of evidence.

* Text: likelihoods of byte trigrams, counted over all documents of known language.
* Declared language: how often pages that read as one language declare another.
* Address: priors of the host, smoothed towards those of its site, of its address suffix
  (such as ``de`` or ``org``) and of all pages.

The posterior is their product.  Everything but the text likelihoods comes from grouped
aggregates over the pages themselves.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ridewatch.llm.arrays import LOWER, mix, text_blocks
from ridewatch.llm.work import own_columns, saved, spread

BUCKETS = 1 << 14
#: A page's text counts as this many independent trigrams at most: neighbours say much the same.
INDEPENDENT = 40
_OPENING = re.compile(rb"<(?:(!--)|(script|style|head)\b)?", re.I)
_CLOSINGS = {b"!--": re.compile(b"-->")} | {name: re.compile(b"</" + name + rb"\s*>", re.I) for name in (b"script", b"style", b"head")}
_TAG_END = re.compile(b">")
_DECLARED = re.compile(rb"<html\b[^<>]*?\blang\s*=\s*[\"']?([a-zA-Z]{2,3})\b", re.I)


def visible_text(html: bytes) -> bytes:
    """A page with a space for each tag, comment, script, style and head.

    Of a comment or an element that is never closed, only the opening tag goes.  Each closing is
    looked for until there are none left, so the time is in proportion to the page.
    """
    kept, at, used_up = [], 0, set()
    while opening := _OPENING.search(html, at):
        own = _CLOSINGS.get((opening[1] or opening[2] or b"").lower())
        for closing in filter(None, (own, _TAG_END)):
            end = None if closing in used_up else closing.search(html, opening.end())
            if end:
                break
            used_up.add(closing)
        else:
            break
        kept.append(html[at : opening.start()])
        at = end.end()
    return b" ".join([*kept, html[at:]])


def declared_language(html: bytes) -> str | None:
    """The language code of the page's ``html`` tag."""
    found = _DECLARED.search(html)
    return found[1].decode().lower() if found else None


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every three bytes in a row, and where each text's begin (those that cross a text's end go to bucket 0)."""
    if len(data) < 3:
        return np.zeros(len(data), np.int64), offsets
    low = LOWER[data].astype(np.uint64)
    code = np.zeros(len(data), np.int64)
    code[:-2] = (mix(low[:-2] << np.uint64(16) | low[1:-1] << np.uint64(8) | low[2:]) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
    ends = offsets[1:][np.diff(offsets) > 0]
    code[ends - 1] = 0
    code[np.maximum(ends - 2, 0)] = 0
    return code, offsets


def trigram_model(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """(languages, log likelihoods (BUCKETS, languages)) from all documents with a text and a language."""
    documents = spread(own_columns(documents, "text", "lang").where("lang is not null and text is not null"))

    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            langs = b.column(1).to_pylist()
            for first, stop, data, offsets in text_blocks(b.column(0)):
                code, _ = _trigrams(data, offsets)
                names, at = np.unique(langs[first:stop], return_inverse=True)
                counts = np.bincount(np.repeat(at, np.diff(offsets)) * BUCKETS + code, minlength=len(names) * BUCKETS)
                for name, n in zip(names, counts.reshape(-1, BUCKETS)):
                    sums[str(name)] = sums.get(str(name), 0) + n
        for name, n in sums.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(n[at])], ["lang", "bucket", "n"])

    counted = documents.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counted.where("bucket > 0").toPandas()  # BUCKETS rows for each language at most
    names = sorted(rows["lang"].unique())
    table = np.ones((BUCKETS, len(names)))
    np.add.at(table, (rows["bucket"].to_numpy(), np.searchsorted(names, rows["lang"].to_numpy(str)) if names else []), rows["n"].to_numpy())
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def _read_pages(pages: DataFrame, names: list[str], model: np.ndarray) -> DataFrame:
    """(page_id, host, declared, text array<double>): log likelihoods of each page's visible text."""
    sent = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        table = sent.value.copy()
        table[0] = 0  # crosses a text's end
        for b in batches:
            html = [(h or "").encode("utf-8", "replace") for h in b.column(2).to_pylist()]
            declared = [declared_language(h) for h in html]
            for first, stop, data, offsets in text_blocks(pa.array([visible_text(h) for h in html], pa.binary())):
                code, _ = _trigrams(data, offsets)
                sums = np.vstack([np.zeros(len(names)), np.cumsum(table[code], axis=0, dtype=np.float64)])
                sums = sums[offsets[1:]] - sums[offsets[:-1]]
                n = np.maximum(np.diff(offsets), 1)[:, None]
                text = [row.tolist() for row in sums * np.minimum(1, INDEPENDENT / n)]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(first, stop - first), b.column(1).slice(first, stop - first), pa.array(declared[first:stop], pa.string()), pa.array(text, pa.list_(pa.float64()))],
                    ["page_id", "host", "declared", "text"],
                )

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select("page_id", host.alias("host"), "html").mapInArrow(run, "page_id long, host string, declared string, text array<double>")


def _share(logs: Column) -> Column:
    """Probabilities from log weights."""
    weights = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(weights, lambda x: x / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def page_languages(pages: DataFrame, documents: DataFrame, strength: float = 5.0) -> DataFrame:
    """(page_id, host, declared, text_lang, lang, probability) for every page (page_id, url, html).

    ``text_lang`` goes by the text alone, ``lang`` by all evidence.  A page without text,
    declaration or address gets the commonest language.  A level of the address with n pages
    weighs n against ``strength`` for the level above; the page's own vote is left out of its
    priors.  Ties go to the first language by name.  Without documents of known language,
    ``lang`` is null.
    """
    names, model = trigram_model(documents)
    if not names:
        null = F.lit(None).cast("string")
        return pages.select("page_id", null.alias("host"), null.alias("declared"), null.alias("text_lang"), null.alias("lang"), F.lit(None).cast("double").alias("probability"))
    read = _read_pages(spread(own_columns(pages, "page_id", "url", "html")), names, model)
    parts = F.split("host", r"\.")
    read = read.withColumns({
        "declared": F.coalesce("declared", F.lit("")), "vote": _share(F.col("text")), "suffix": F.element_at(parts, -1),
        "site": F.array_join(F.slice(parts, F.greatest(F.size(parts) - 1, F.lit(1)), F.lit(2)), "."),
    })
    read = saved(read, "pages")

    ks = range(len(names))
    votes = [F.sum(F.col("vote")[k]).alias(f"v{k}") for k in ks]
    votes_of = lambda name: F.array(*(F.coalesce(F.col(f"v{k}"), F.lit(0.0)) for k in ks)).alias(name)
    counted = lambda key, name: read.groupBy(key).agg(*votes).select(key, votes_of(name))
    everywhere = read.agg(*votes).select(votes_of("all")).first()["all"]
    joined = read
    for key, name in (("host", "on_host"), ("site", "on_site"), ("suffix", "on_suffix"), ("declared", "on_declared")):
        joined = joined.join(counted(key, name), key)

    total = sum(everywhere) + len(names)
    prior = F.array(*(F.lit((v + 1) / total) for v in everywhere))
    for level in ("on_suffix", "on_site", "on_host"):
        others = F.zip_with(F.col(level), F.col("vote"), lambda n, own: F.greatest(n - own, F.lit(0.0)))
        size = F.aggregate(others, F.lit(0.0), lambda a, b: a + b)
        joined = joined.withColumn("prior", F.zip_with(others, prior, lambda n, p: n + strength * p)).withColumn("size", size)
        joined = joined.withColumn("prior", F.transform("prior", lambda x: x / (F.col("size") + strength)))
        prior = F.col("prior")
    # How likely a page of each language makes this declaration.
    declares = F.zip_with(F.zip_with("on_declared", "vote", lambda n, own: F.greatest(n - own, F.lit(0.0))), F.array(*map(F.lit, everywhere)), lambda n, v: F.log((n + 0.1) / (v + 1)))
    evidence = F.zip_with(F.zip_with("text", declares, lambda a, b: a + b), F.transform("prior", lambda p: F.log(p)), lambda a, b: a + b)
    best = lambda shares: F.array(*map(F.lit, names))[(F.array_position(shares, F.array_max(shares)) - 1).cast("int")]
    result = joined.withColumn("result", _share(evidence))
    return result.select("page_id", "host", "declared", best(F.col("vote")).alias("text_lang"), best(F.col("result")).alias("lang"), F.array_max("result").alias("probability"))
