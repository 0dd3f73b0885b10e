"""Language identification that weighs a text against what surrounds it.

For every language, four kinds of evidence are added up as log probabilities:

* the text, by byte trigrams learned from a bounded sample of rows that
  declare their language, be it a single one;
* the declared markup language, right with a given probability;
* the address: a country suffix or a language code as the first path segment;
* the host's other rows, as a prior that is smoothed towards the domain's and
  the domain's towards that of all rows. These counts come from grouped
  aggregation over all rows and leave out the row itself.

`und` stands for text that no language explains better than chance. A null
text, or one without letters, is always `und`. Null declarations, addresses
and hosts are missing evidence; rows without a host share the overall prior.
Repeated rows are identified alike. If no row declares a language, all are
`und`. Columns of the input keep their names; the results are added under
`language` and `confidence`, replacing columns of those names.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotflow.llm import wordscan
from ballotflow.llm.page_text import Page
from ballotflow.tables import broadcast_if_small, read_table, reliable_checkpoint

UNDETERMINED = "und"
#: Expected number of rows per declared language from which its trigrams are learned.
SAMPLE_PER_LANGUAGE = 500
#: Trigrams that each row can add to the weight of its language's model. One long text fits its own trigrams better than
#: those of its language, so a model from few rows stays close to chance, and a wrong declaration doesn't hold against the text.
TRIGRAMS_PER_ROW = 500
BUCKETS = 1 << 16
#: Neighbouring trigrams overlap, so each counts as this share of an independent observation.
TEXT_WEIGHT = 0.25
DECLARED_TRUST = 0.9
ADDRESS_TRUST = 0.8
#: Rows that the prior of the wider group counts for.
PRIOR_ROWS = 5.0
BROADCAST_HOSTS = 200_000

#: Country suffixes with one dominant language.
SUFFIX_LANGUAGES = {
    "de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "it": "it", "pt": "pt", "br": "pt", "nl": "nl", "pl": "pl",
    "uk": "en", "us": "en", "au": "en", "ie": "en", "nz": "en", "se": "sv", "dk": "da", "fi": "fi", "cz": "cs", "ru": "ru", "jp": "ja", "cn": "zh",
}


#: Letters, every byte beyond ASCII and white space; trigrams with other bytes say nothing about the language.
_LETTER = wordscan.ALPHANUMERIC.copy()
_LETTER[48:58] = False
_TELLING = _LETTER | ~wordscan.NOT_BLANK


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of the trigram that begins at each byte but the last two; the last bucket is for those of no meaning."""
    x, telling = wordscan.LOWER[data].astype(np.uint32), _TELLING[data]
    hashed = ((x[:-2] * np.uint32(0x9E3779B1) ^ x[1:-1] * np.uint32(0x85EBCA77) ^ x[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)).astype(np.int64)
    return np.where(telling[:-2] & telling[1:-1] & telling[2:], hashed, BUCKETS)


def language_code(column: Column) -> Column:
    """The primary language of a tag such as ``en-US``; null if it has none or names it as undetermined."""
    code = F.regexp_extract(F.lower(F.trim(column)), "^([a-z]{2,3})(?:[-_].*)?$", 1)
    return F.when(~code.isin("", UNDETERMINED), code)


def learn_trigrams(rows: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log probabilities, from ``rows(text, declared)``; the last one is `und`."""
    counts = {r[0]: r[1] for r in rows.where("declared is not null").groupBy("declared").count().collect()}
    languages = sorted(counts)
    table = np.zeros((len(languages) + 1, BUCKETS))
    if languages:
        share = F.create_map(*(F.lit(x) for k, v in counts.items() for x in (k, min(1.0, sample / v))))
        chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("declared")] * (1 << 20))

        def count(batches):
            total = {}
            for batch in batches:
                declared = batch.column("declared").to_pylist()
                for row, _, data, offsets in wordscan.slices(batch.column("text"), 1):
                    if len(data) > 2:
                        total[declared[row]] = total.get(declared[row], 0) + np.bincount(_trigrams(data), minlength=BUCKETS + 1)[:BUCKETS]
            for language, found in total.items():
                at = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(at), pa.string()), pa.array(at), pa.array(found[at])], ["language", "bucket", "n"])

        found = (chosen.select("text", "declared").mapInArrow(count, "language string, bucket long, n long")
                 .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
        table[found["language"].map(languages.index), found["bucket"]] = found["n"]
        most = TRIGRAMS_PER_ROW * np.array([min(counts[x], sample) for x in languages])
        table[:-1] *= np.minimum(1, most / np.maximum(1, table[:-1].sum(axis=1)))[:, None]
    table[:-1] += 0.1
    table[-1] = 1
    logs = np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)
    return [*languages, UNDETERMINED], np.pad(logs, ((0, 0), (0, 1)))


def _text_scores(model) -> Column:
    """Per language, the weighted log probability of a text, relative to the best one."""

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        table = model.value
        out, letters = np.zeros((len(texts), len(table))), np.zeros(len(texts), np.int64)
        for row, end, data, offsets in wordscan.slices(texts):
            if end == row + 1:  # maybe a very long text, so it is scored piece by piece
                letters[row] = np.count_nonzero(_LETTER[data])
                for first in range(0, len(data) - 2, wordscan.SLICE_BYTES):
                    buckets = _trigrams(data[first:first + wordscan.SLICE_BYTES + 2])
                    out[row] += [logs[buckets].sum(dtype=np.float64) for logs in table]
                continue
            letters[row:end] = np.diff(np.concatenate([[0], np.cumsum(_LETTER[data])])[offsets])
            if len(data) < 3:
                continue
            buckets = _trigrams(data)
            # The two trigrams that begin at the end of a text reach into the next one and are left out.
            last = offsets[1:, None] - np.array([2, 1])
            outside = last[(last >= offsets[:-1, None]) & (last < len(buckets))]
            for k, logs in enumerate(table):
                values = logs[buckets].astype(np.float64)
                values[outside] = 0
                total = np.concatenate([[0.0], np.cumsum(values), [0.0, 0.0]])
                total[-2:] = total[-3]
                out[row:end, k] = total[offsets[1:]] - total[offsets[:-1]]
        out *= TEXT_WEIGHT
        empty = letters == 0
        out[empty, :-1], out[empty, -1] = -1e6, 0
        return pa.array(list(out - out.max(axis=1, keepdims=True)), pa.list_(pa.float64()))

    return score


def _softmax(scores: np.ndarray) -> np.ndarray:
    x = np.exp(scores - scores.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def identify_language(
    rows: DataFrame, *, text: str, declared: str | None = None, address: str | None = None, host: Column | None = None, keep_text: bool = True,
) -> DataFrame:
    """``rows`` with the identified ``language`` and its ``confidence``; ``keep_text=False`` leaves the text column out."""
    columns = [c for c in rows.columns if c not in ("language", "confidence")]
    missing = F.lit(None).cast("string")
    rows = rows.select(
        *columns,
        language_code(F.col(declared)).alias("_declared") if declared else missing.alias("_declared"),
        _address_hint(F.col(address)).alias("_hint") if address else missing.alias("_hint"),
        (F.lower(host) if host is not None else missing).alias("_host"))
    languages, table = learn_trigrams(rows.select(F.col(text).alias("text"), F.col("_declared").alias("declared")))
    model = rows.sparkSession.sparkContext.broadcast(table)
    rows = rows.withColumn("_scores", _text_scores(model)(F.col(text)))
    if not keep_text:
        columns = [c for c in columns if c != text]
        rows = reliable_checkpoint(rows.drop(text))

    @F.pandas_udf("array<double>")
    def shares(scores: pd.Series) -> pd.Series:
        return pd.Series(list(_softmax(np.stack(scores.to_numpy())))) if len(scores) else pd.Series([], dtype=object)

    size = len(languages)
    domain = F.regexp_extract("_host", r"([^.]+\.[^.]+)$", 1)
    hosts = (rows.where("_host is not null").select("_host", shares("_scores").alias("x")).groupBy("_host")
             .agg(F.array(*(F.sum(F.col("x")[i]) for i in range(size))).alias("_own")))
    hosts = reliable_checkpoint(hosts.withColumn("domain", F.when(domain != "", domain).otherwise(F.col("_host"))))
    summed = F.array(*(F.sum(F.col("_own")[i]) for i in range(size)))
    overall = hosts.agg(summed.alias("x")).first().x
    overall = np.array([v or 0.0 for v in overall]) + 1 / size
    overall = (overall / overall.sum()).tolist()
    domains = hosts.groupBy("domain").agg(summed.alias("_wider"))
    priors = broadcast_if_small(hosts.join(domains, "domain").select("_host", "_own", "_wider"), BROADCAST_HOSTS)

    @F.pandas_udf("array<double>")
    def fuse(scores: pd.Series, declared: pd.Series, hint: pd.Series, own: pd.Series, wider: pd.Series) -> pd.Series:
        if not len(scores):
            return pd.Series([], dtype=object)
        text_scores = np.stack(scores.to_numpy())
        none = np.zeros(size)
        host_rows, domain_rows = (np.stack([none if x is None else np.asarray(x) for x in c]) for c in (own, wider))
        itself = _softmax(text_scores) * (host_rows.sum(axis=1, keepdims=True) > 0)
        prior = np.array(overall)
        for counted in (domain_rows, host_rows):
            counted = np.maximum(counted - itself, 0)
            prior = (counted + PRIOR_ROWS * prior) / (counted.sum(axis=1, keepdims=True) + PRIOR_ROWS)
        total = text_scores + np.log(prior)
        place = {k: i for i, k in enumerate(languages)}
        for codes, trust in ((declared, DECLARED_TRUST), (hint, ADDRESS_TRUST)):
            at = np.array([place.get(x, -1) for x in codes])
            known = np.flatnonzero(at >= 0)
            total[known] += np.log((1 - trust) / max(1, size - 1))
            total[known, at[known]] += np.log(trust) - np.log((1 - trust) / max(1, size - 1))
        result = _softmax(total)
        empty = text_scores[:, :-1].max(axis=1, initial=-np.inf) < -1e5
        result[empty] = 0
        result[empty, -1] = 1
        return pd.Series(list(result))

    names = F.array(*map(F.lit, languages))
    joined = rows.join(priors, "_host", "left").withColumn("_all", fuse("_scores", "_declared", "_hint", "_own", "_wider"))
    confidence = F.array_max("_all")
    return joined.select(*columns, F.element_at(names, F.array_position("_all", confidence).cast("int")).alias("language"), confidence.alias("confidence"))


def _address_hint(address: Column) -> Column:
    """The language that an address names: by its first path segment, or else by its country suffix."""
    path = F.regexp_extract(F.lower(address), r"^[a-z][a-z0-9+.-]*://[^/?#]+/([a-z]{2})(?:[/?#.-]|$)", 1)
    suffix = F.regexp_extract(F.lower(address), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?[^/?#:]*\.([a-z]{2})(?:[:/?#]|$)", 1)
    by_suffix = F.create_map(*(F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair))
    return F.when(path != "", path).otherwise(F.try_element_at(by_suffix, suffix))


def keep_identified(docs: DataFrame, *, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``docs`` whose text is in some language, with that language in the column ``lang``."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))  # so no column of theirs can clash with those added here
    found = identify_language(rows, text=f"row.{text}", declared=f"row.{lang}", host=F.col(f"row.{source}")).where(F.col("language") != UNDETERMINED)
    return found.select(*(F.col("language").alias(c) if c == lang else F.col("row")[c].alias(c) for c in docs.columns))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, by its article, markup declaration, address and host."""

    @F.pandas_udf("string")
    def article(html: pd.Series) -> pd.Series:
        return pd.Series([Page(h).text([]) if h else "" for h in html], dtype=object)

    declared = F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]+(?:-[A-Za-z0-9]+)*)", 1)
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", declared.alias("declared"), article("html").alias("text"))
    host = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return identify_language(
        reliable_checkpoint(pages), text="text", declared="declared", address="url", host=F.when(host != "", host), keep_text=False)
