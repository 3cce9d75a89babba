"""Language identification that fuses the text with what its source says about it.

Every piece of evidence is a likelihood per language: the text under a model of
byte trigrams, the language declared in the markup, the one an address
suggests, and, as the prior, how often the same host, its parent domain and the
whole corpus carry each language. Their product, normalised, is the posterior.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.llm.words import text_blocks
from credence.session import ship_package, work_dir

UNDETERMINED = "und"
TRAINING_ROWS = 20_000
GRAMS = 1 << 16
# How often a declaration or an address tells the true language.
DECLARED_TRUST, ADDRESS_TRUST = 0.9, 0.7
# Rows that a host or domain needs before its own shares outweigh its parent's.
PRIOR_ROWS = 20.0
UNDETERMINED_LOG_PRIOR = float(np.log(1e-3))
# Country domains by the language that most of their pages are in.
DOMAIN_LANGUAGE = {"at": "de", "de": "de", "es": "es", "fr": "fr", "ie": "en", "it": "it", "mx": "es",
                   "nl": "nl", "pl": "pl", "pt": "pt", "uk": "en", "us": "en"}

# Digits, punctuation and white space all read as a blank; A-Z as a-z.
_LETTER = np.arange(256, dtype=np.uint32)
_LETTER[:128] = 32
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter trigrams of all texts, one after another, and their number per text."""
    data = _LETTER[np.frombuffer(b"  ".join(texts) + b"  ", dtype=np.uint8)]
    code = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    filled = code != 0x202020
    ends = np.cumsum([len(t) + 2 for t in texts]) - 1
    counts = np.diff(np.concatenate([[0], np.cumsum(filled)])[np.minimum(ends, len(code))], prepend=0)
    return (code[filled] * np.uint32(0x9E3779B1)) >> np.uint32(16), counts


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals: dict[str, np.ndarray] = {}
        languages = batch.column(0).to_pylist()
        for start, texts in text_blocks(batch.column(1)):
            grams, counts = _grams(texts)
            for text, part in enumerate(np.split(grams, np.cumsum(counts)[:-1])):
                own = totals.setdefault(languages[start + text], np.zeros(GRAMS, dtype=np.int64))
                own += np.bincount(part, minlength=GRAMS)
        for language, own in totals.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(at), pa.string()), pa.array(at), pa.array(own[at])],
                                             names=["language", "gram", "n"])


def train_text_model(rows: DataFrame, text_col: str, language_col: str, max_rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """Log-probability of every trigram by language, from all labelled rows of a
    language or, where it has more, about ``max_rows`` of them, drawn by a hash of
    their text. Only these counts, no texts, reach the Spark driver: ``GRAMS``
    numbers a language."""
    ship_package(rows.sparkSession)
    labelled = rows.select(F.lower(F.trim(language_col)).alias("language"), F.col(text_col).alias("text")).where(
        "language != '' AND text IS NOT NULL")
    frequent = labelled.groupBy("language").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_rows).collect()
    drawn = labelled
    if frequent:
        shares = F.create_map(*[F.lit(x) for row in frequent for x in (row.language, max_rows / row.n)])
        place = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / float(1 << 40)
        drawn = labelled.where(place < F.coalesce(F.try_element_at(shares, "language"), F.lit(1.0)))
    counts = drawn.mapInArrow(_count_grams, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    language, gram, n = (np.array(table[c]) for c in ("language", "gram", "n"))
    model = {}
    for name in sorted(set(language)):
        own = np.full(GRAMS, 0.5)
        own[gram[language == name]] += n[language == name]
        model[str(name)] = np.log(own / own.sum()).astype(np.float32)
    return model


def _likelihoods(model: dict[str, np.ndarray]):
    """Adds the array ``seen``: the text's log-likelihood by language, and under
    evenly spread trigrams, which is what a text in no known language looks like."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(model) + 1
        for batch in batches:
            seen = np.zeros((batch.num_rows, width), dtype=np.float64)
            for start, texts in text_blocks(batch.column(0)):
                grams, counts = _grams(texts)
                filled = np.flatnonzero(counts)
                begins = (np.cumsum(counts) - counts)[filled]
                for i, table in enumerate(model.values()):
                    if len(filled):
                        seen[start + filled, i] = np.add.reduceat(table[grams], begins, dtype=np.float64)
                seen[start:start + len(texts), -1] = counts * np.log(1 / GRAMS)
            # Neighbouring trigrams share two of three letters, so they count as a third each.
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * width)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.ListArray.from_arrays(offsets, pa.array(seen.ravel() / 3))],
                                             names=[*batch.schema.names[1:], "seen"])
    return run


def address_language(url: Column) -> Column:
    """The language an address names: a path that begins with a language code, or its country domain."""
    path = F.lower(F.regexp_extract(url, r"^[a-zA-Z]+://[^/]+/([a-zA-Z]{2})(?:[/?#]|$)", 1))
    suffix = F.lower(F.regexp_extract(url, r"^[a-zA-Z]+://(?:[^/?#:]*\.)?([a-zA-Z]+)(?:[:/?#]|$)", 1))
    by_domain = F.create_map(*[F.lit(x) for pair in DOMAIN_LANGUAGE.items() for x in pair])
    return F.when(path != "", path).otherwise(F.try_element_at(by_domain, suffix))


def markup_language(html: Column) -> Column:
    """The language that the html element declares, without its region."""
    found = F.lower(F.regexp_extract(html, r"(?i)<html[^>]*\slang=[\"']?([a-z]{2,3})", 1))
    return F.when(found != "", found)


def _fits(model: dict, named: str, trust: float) -> list[Column]:
    """Log-likelihood of a named language under each language; 0 where it says nothing."""
    known = F.col(named).isin(list(model))
    others = np.log((1 - trust) / max(1, len(model) - 1)) if len(model) > 1 else 0.0
    return [F.when(known, F.when(F.col(named) == name, float(np.log(trust))).otherwise(float(others))).otherwise(0.0) for name in model]


def identify_languages(rows: DataFrame, model: dict[str, np.ndarray], id_col: str, text_col: str, declared_col: str | None = None,
                       url_col: str | None = None, host_col: str | None = None, parent_col: str | None = None) -> DataFrame:
    """Per row: ``id_col``, ``language``, ``confidence`` (its posterior) and
    ``kept``, false for rows whose language is undetermined (``und``).

    Undetermined are rows without a letter and rows that look like no known
    language. Missing evidence, null or in an unknown language, counts for
    nothing. One row comes back for each given one, repeated or not.

    With an empty model every language is undetermined, and only rows without a
    letter are not kept."""
    spark = rows.sparkSession
    ship_package(spark)
    work_dir(spark)
    nothing = F.lit(None).cast("string")
    source = rows.select(
        F.col(text_col).cast("string").alias("text"), F.col(id_col).alias("id"),
        *[(F.lower(F.trim(c)) if c else nothing).alias(name) for name, c in (("declared", declared_col), ("host", host_col), ("parent", parent_col))],
        (address_language(F.col(url_col)) if url_col else nothing).alias("address"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in source.schema.fields[1:])
    names = [*model, UNDETERMINED]
    scored = source.mapInArrow(_likelihoods(model), f"{kinds}, seen array<double>")
    hints = [a + b for a, b in zip(_fits(model, "declared", DECLARED_TRUST), _fits(model, "address", ADDRESS_TRUST))]
    evidence = F.array(*[F.col("seen")[i] + hint for i, hint in enumerate([*hints, F.lit(UNDETERMINED_LOG_PRIOR)])])
    scored = scored.select("id", "host", "parent", evidence.alias("evidence"), (F.col("seen")[len(model)] < 0).alias("letters")).checkpoint()
    fused = _with_priors(scored, len(model))
    top = F.array_max("evidence")
    total = F.aggregate(F.transform("evidence", lambda x: F.exp(x - top)), F.lit(0.0), lambda a, x: a + x)
    language = F.when(F.col("letters"), F.array(*[F.lit(n) for n in names])[_best()]).otherwise(F.lit(UNDETERMINED))
    return fused.select(F.col("id").alias(id_col), language.alias("language"), F.when(F.col("letters"), 1 / total).otherwise(0.0).alias("confidence"),
                        (language != UNDETERMINED if model else F.col("letters")).alias("kept"))


def _best() -> Column:
    """The place (from 0) of the strongest evidence."""
    return (F.array_position("evidence", F.array_max("evidence")) - 1).cast("int")


def _with_priors(scored: DataFrame, languages: int) -> DataFrame:
    """Add the log-prior of each row's host to its evidence.

    A host's shares of languages, as the evidence so far tells them, are smoothed
    towards those of its parent domain, and these towards the whole corpus.
    Rows are counted before they are shuffled, so a host may hold any share of them."""
    if not languages:
        return scored
    guess = F.when(F.col("letters"), _best())
    counts = [F.count(F.when(guess == i, 1)).alias(f"n{i}") for i in range(languages)]
    hosts = scored.groupBy("host", "parent").agg(*counts)
    parents = hosts.groupBy("parent").agg(*[F.sum(f"n{i}").alias(f"p{i}") for i in range(languages)])
    everything = [(x or 0) + 1 for x in parents.agg(*[F.sum(f"p{i}") for i in range(languages)]).first()]
    corpus = [n / sum(everything) for n in everything]
    in_parent = sum((F.col(f"p{i}") for i in range(languages)), F.lit(0))
    in_host = sum((F.col(f"n{i}") for i in range(languages)), F.lit(0))
    above = [(F.col(f"p{i}") + PRIOR_ROWS * share) / (in_parent + PRIOR_ROWS) for i, share in enumerate(corpus)]
    above = [F.when(F.col("parent").isNull(), share).otherwise(x) for x, share in zip(above, corpus)]
    shares = [(F.col(f"n{i}") + PRIOR_ROWS * x) / (in_host + PRIOR_ROWS) for i, x in enumerate(above)]
    priors = (hosts.join(parents.withColumnRenamed("parent", "_parent"), F.col("parent").eqNullSafe(F.col("_parent")))
              .where("host IS NOT NULL")
              .select("host", F.coalesce("parent", F.lit("")).alias("parent"), F.array(*[F.log(x) for x in shares], F.lit(0.0)).alias("prior")))
    unknown = F.array(*[F.lit(float(np.log(x))) for x in corpus], F.lit(0.0))
    joined = scored.withColumn("parent", F.coalesce("parent", F.lit(""))).join(priors, ["host", "parent"], "left")
    return joined.withColumn("evidence", F.zip_with("evidence", F.coalesce("prior", unknown), lambda a, b: a + b))
