"""Score documents by how much more they read like a target than like the rest of the corpus.

Two word-bigram models over all words, one counted on target documents and
one on all others, each give a document a loss per word. Their difference ranks
documents for selection: below 0, the target model predicts it better.

Documents are encoded in groups. A group counts each of its words and bigrams
once and deals these counts to parts by hash. One task adds up a part over the
whole corpus and tells every group what all others count of the same words and bigrams,
from which the group scores its documents. So no model has to fit into one machine,
and a frequent bigram weighs one entry a group, however often it occurs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.words import mix, text_blocks, word_hashes
from credence.session import ship_package

TOKENS_PER_PART = 2_000_000
# How many observations of a context the word's overall frequency counts as.
BACKOFF = 2.0
# A group is closed once it holds so many words.
GROUP_WORDS = 3 << 19
# Words and bigrams go by hashes of 56 bits: of a billion, about seven pairs share one.
HASH_BITS = 56
_SPARE = np.uint64(64 - HASH_BITS)
# Each document is of one kind: background or target, first or second fold.
KINDS = 4


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs and, without a word, how many words each kind has."""
    for batch in batches:
        kinds = batch.column(0).to_numpy()
        for start, texts in text_blocks(batch.column(1)):
            words, lengths = word_hashes(texts)
            found, counts = np.unique(words, return_counts=True)
            own = np.bincount(kinds[start:start + len(texts)], weights=lengths, minlength=KINDS).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.array(found.view(np.int64)), pa.nulls(KINDS, pa.int64())]),
                 pa.array([-1] * len(found) + [*range(KINDS)], pa.int32()), pa.array(np.concatenate([counts, own]))], names=["word", "kind", "n"])


def _pack(numbers: np.ndarray) -> bytes:
    """Compress numbers, with their first bytes together, then their second ones and so on."""
    planes = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _keys(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of a group's bigrams and words in order, and where among
    them each bigram stands, followed by where each word does."""
    before = np.concatenate([words[:0], [np.uint64(0)], words[:-1]])[:len(words)]
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = 0
    return np.unique(np.concatenate([mix(before * np.uint64(0x9E3779B97F4A7C15) + words) >> _SPARE, words]), return_inverse=True)


_DEALT = {"part": pa.int32(), "docs": pa.int64(), "about": pa.binary(), "words": pa.binary(), "numbers": pa.binary()}
_DEALT_SCHEMA = "part int, docs long, about binary, words binary, numbers binary"


def _own_counts(keys: int, at: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """How often a group holds each of its hashes, by kind."""
    return np.bincount(at * KINDS + np.concatenate([kind, kind]), minlength=keys * KINDS).reshape(-1, KINDS)


def _encode(group: int, parts: int, ids: np.ndarray, kinds: np.ndarray, lengths: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
    """A group's own row (part below 0) with its documents as word numbers, and a
    row for each part that any of its hashes fall into, with these and their counts by kind."""
    keys, at = _keys(words, lengths)
    counts = _own_counts(len(keys), at, np.repeat(kinds, lengths)).astype(np.uint32)
    known, numbers = np.unique(words, return_inverse=True)
    rows = [(-1 - ((group >> 32) + group) % parts, group, np.concatenate([ids, kinds, lengths]).tobytes(), _pack(np.diff(known, prepend=np.uint64(0))),
             _pack(numbers.astype(np.uint32)))]
    cuts = np.searchsorted(keys, np.array([(p << HASH_BITS) // parts for p in range(1, parts)], np.uint64))
    for part, (own, n) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts))):
        if len(own):
            rows.append((part, group, None, _pack(np.diff(own, prepend=np.uint64(0))), _pack(n.ravel())))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), _DEALT.values())], names=list(_DEALT))


def _deal(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            ids, kinds = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            for start, texts in text_blocks(batch.column(2)):
                words, lengths = word_hashes(texts)
                own = slice(start, start + len(texts))
                held.append((ids[own], kinds[own], lengths.astype(np.int64), words >> _SPARE))
                size += len(words)
                if size >= GROUP_WORDS:
                    yield _encode(group, parts, *map(np.concatenate, zip(*held)))
                    group, held, size = group + 1, [], 0
        if held:
            yield _encode(group, parts, *map(np.concatenate, zip(*held)))
    return run


def _add_up(table: pa.Table) -> pa.Table:
    """For one part: how often all other groups hold each group's hashes. That is
    nothing for most bigrams, and so takes little room."""
    if table["part"][0].as_py() < 0:
        return table
    keys = [np.cumsum(_unpack(x.as_py(), np.uint64), dtype=np.uint64) for x in table["words"]]
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_unpack(x.as_py(), np.uint32).reshape(-1, KINDS) for x in table["numbers"]]).astype(np.uint64)
    sums = np.stack([np.bincount(at, weights=n, minlength=len(found)) for n in counts.T], axis=1).astype(np.uint64)
    ends = np.cumsum([len(k) for k in keys])[:-1]
    others = [_pack((sums[own] - n).ravel()) for own, n in zip(np.split(at, ends), np.split(counts, ends))]
    nothing = [None] * len(table)
    return pa.table([table["part"], table["docs"], *[pa.array(c, pa.binary()) for c in (nothing, nothing, others)]],
                    names=list(_DEALT))


def _score(vocabulary: int, totals: np.ndarray):
    """One group's documents with their losses.

    A document is scored by models that were counted on the other fold, so it never predicts itself."""
    def run(table: pa.Table) -> pa.Table:
        own, *parts = table.sort_by("part").to_pylist()
        ids, kinds, lengths = np.frombuffer(own["about"], np.int64).reshape(3, -1)
        words = np.cumsum(_unpack(own["words"], np.uint64), dtype=np.uint64)[_unpack(own["numbers"], np.uint32)]
        keys, at = _keys(words, lengths)
        others = np.concatenate([np.zeros(0, np.uint64), *[_unpack(p["numbers"], np.uint64) for p in parts]])
        counts = others.astype(np.float64) + _own_counts(len(keys), at, np.repeat(kinds, lengths)).ravel()
        pair, word = at[:len(words)] * KINDS, at[len(words):] * KINDS
        doc = np.repeat(np.arange(len(ids)), lengths)
        first = (np.cumsum(lengths) - lengths)[lengths > 0]
        losses = []
        for target in (1, 0):
            kind = (2 * target + 1 - (kinds & 1))[doc]
            seen = counts[word + kind]
            # A text's start is the context of its first word and follows no word.
            context = np.roll(seen, 1)
            context[first] = 0
            share = (seen + 1) / (totals[kind] + vocabulary + 1)
            loss = np.log(context + BACKOFF) - np.log(counts[pair + kind] + BACKOFF * share)
            losses.append(np.bincount(doc, weights=loss, minlength=len(ids)))
        with np.errstate(invalid="ignore", divide="ignore"):
            target, background = np.array(losses) / lengths
        empty = lengths == 0
        return pa.table({"doc_id": pa.array(ids), "n_words": pa.array(lengths), "target_loss": pa.array(target, mask=empty),
                         "background_loss": pa.array(background, mask=empty), "difference": pa.array(target - background, mask=empty)})
    return run


def score_documents(docs: DataFrame, id_col: str, text_col: str, target_col: str) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``target_loss`` and ``background_loss``
    (nats a word) and their ``difference``, null for texts without words.

    ``target_col`` is true for the documents that set the target; null counts as
    false. Words are as in ``credence.llm.words``; all of them are counted. Equal
    texts fall into one fold, so copies don't vouch for each other. Rows with a
    null id are left out; rows that repeat an id come back once each."""
    ship_package(docs.sparkSession)
    docs = docs.where(F.col(id_col).isNotNull())
    kind = F.when(F.col(target_col), 2).otherwise(0) + F.pmod(F.xxhash64(text_col), F.lit(2)).cast("int")
    source = docs.select(F.col(id_col).cast("long").alias("id"), kind.alias("kind"), F.col(text_col).cast("string").alias("text"))
    words = source.select("kind", "text").mapInArrow(_count_words, "word long, kind int, n long").groupBy("word", "kind").agg(F.sum("n").alias("n"))
    vocabulary, *totals = words.agg(F.count("word"), *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)) for k in range(KINDS)]).first()
    parts = max(1, math.ceil(sum(totals) / TOKENS_PER_PART))
    counted = source.mapInArrow(_deal(parts), _DEALT_SCHEMA).groupBy("part").applyInArrow(_add_up, _DEALT_SCHEMA)
    return counted.groupBy("docs").applyInArrow(
        _score(vocabulary, np.array(totals)), "doc_id long, n_words long, target_loss double, background_loss double, difference double")
