"""Tokenize documents and pack them into training sequences of a fixed length."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from credence.llm.words import text_slices
from credence.session import ship_package, work_dir

SEQUENCE_TOKENS = 2048
PIECES_PER_TASK = 100_000
BLOCK_BYTES = 8 << 20
WORDS_PER_CALL = 256
# How byte-level vocabularies spell a space.
SPELLED_SPACE = "\u0120"
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_BLANK_AFTER, _BLANKS_AROUND = re.compile(r" (?:\s|\Z)"), re.compile(r"\s (?:\s|\Z)")
_encoders: dict[str, _Encoder] = {}


class _Encoder:
    """Token ids of a byte-level BPE vocabulary for many texts at once.

    Such a vocabulary never merges across a space, unless there is more white
    space on both sides of it. So each distinct word is encoded once, with the space before it."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        # Names of special tokens stand for these tokens, wherever a text has them.
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith(SPELLED_SPACE)]] = True

    def _parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, one after another, and how many each has."""
        found = self.tokenizer.encode(parts, is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, dtype="<u4"), np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(parts))

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words with a space before each and no other white space. They
        are encoded side by side; each starts with the only token that has the space."""
        ids = [np.zeros(0, dtype="<u4")]
        for start in range(0, len(words), WORDS_PER_CALL):
            found, = self.tokenizer.encode_batch_fast([" " + " ".join(words[start:start + WORDS_PER_CALL])], add_special_tokens=False)
            ids.append(np.array(found.ids, dtype="<u4"))
        ids = np.concatenate(ids)
        return ids, np.diff(np.flatnonzero(self.spaced[ids]), append=len(ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text followed by token 0, and where each text ends."""
        plain = texts.to_pylist()
        odd = [bool(_BLANK_AFTER.search(t) and _BLANKS_AROUND.search(t) or self.special.search(t)) for t in plain]
        lists = pc.split_pattern(pc.if_else(pa.array(odd, pa.bool_()), "", texts), " ")
        words = pc.list_flatten(lists).dictionary_encode()
        known = words.dictionary.to_numpy(zero_copy_only=False)
        simple = np.array([w != "" and w.isprintable() for w in known], dtype=bool)
        # A text's first word has no space before it; it takes the ids of the whole text where that can't be cut.
        heads = [t if whole else t.split(" ", 1)[0] for t, whole in zip(plain, odd)]
        encoded = [self._words(known[simple].tolist()), self._parts([f" {w}" for w in known[~simple]] + heads)]
        ids, lengths = map(np.concatenate, zip(*encoded))
        place = np.empty(len(known), dtype=np.int64)
        place[np.concatenate([np.flatnonzero(simple), np.flatnonzero(~simple)])] = np.arange(len(known))
        unit = place[words.indices.to_numpy()]
        bounds = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
        unit[bounds[:-1]] = len(known) + np.arange(len(plain))
        starts, size = (np.cumsum(lengths) - lengths)[unit], lengths[unit]
        found = ids[np.repeat(starts - (np.cumsum(size) - size), size) + np.arange(size.sum())]
        counts = np.add.reduceat(size, bounds[:-1])
        ends = np.cumsum(counts + 1)
        out = np.zeros(ends[-1], dtype="<u4")
        out[np.arange(len(found)) + np.repeat(np.arange(len(plain)), counts)] = found
        return out, ends


def _encoded(encoder: _Encoder, batch: pa.RecordBatch) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and tokens, encoded about BLOCK_BYTES of text at a time."""
    for start, texts in text_slices(pc.fill_null(batch.column(1), ""), BLOCK_BYTES):
        ids, ends = encoder.encode(texts)
        yield from zip(batch.column(0).slice(start, len(texts)).to_pylist(), np.split(ids, ends[:-1]))


def _pieces(vocabulary: str, limit: int, keep_ids: bool):
    key = f"{zlib.crc32(vocabulary.encode())}-{len(vocabulary)}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(key) or _encoders.setdefault(key, _Encoder(vocabulary))
        for batch in batches:
            out: list[list] = [[] for _ in range(6)]
            for doc, ids in _encoded(encoder, batch):
                tokens = len(ids)
                cuts = [0, *range(tokens % limit or limit, tokens + 1, limit)] if tokens > limit else [0, tokens]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    own = ids[start:end]
                    for column, value in zip(out, (doc, piece, start, end - start, zlib.crc32(own), own.view("<i4") if keep_ids else None)):
                        column.append(value)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = [c.split()[0] for c in _PIECE.split(", ")] + ["ids"]
            width = 6 if keep_ids else 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out[:width], kinds)], names=names[:width])
    return run


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most ``limit`` tokens: ``doc_id``, ``piece`` (from
    0), ``start`` (the document's tokens before it), ``length``, ``ids_crc32`` (of
    the ids as little-endian unsigned 32-bit numbers) and, if asked for, ``ids``.

    Each document ends with token 0; a null text is empty and has that token
    alone. Only documents longer than ``limit`` are cut, and then the first
    piece takes what is left over. ``tokenizer_path`` names a byte-level BPE
    vocabulary file of the ``tokenizers`` library, readable where Spark's driver runs."""
    ship_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = file.read()
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(_pieces(vocabulary, limit, keep_ids), _PIECE + ", ids array<int>" * keep_ids))


def fill_sequences(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, all at most ``limit``.

    Longest first, each goes to an open sequence such that the sum of squares
    of the numbers of open sequences per fill level becomes smallest, which keeps
    gaps of every size at hand. Where levels tie the fullest wins, and a new
    sequence opens only if no open one has room."""
    count = np.zeros(limit + 1, dtype=np.int64)
    standing: list[list[int]] = [[] for _ in range(limit + 1)]
    sequence, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Moving a sequence from level h to h + size changes the sum by this much; full ones no longer count.
        before = count[1:limit - size + 1][::-1]
        change = 2 * (count[size + 1:][::-1] - before) + 2
        if len(change):
            change[0] -= 1
            change[before == 0] = np.iinfo(np.int64).max
            best = int(change.argmin())
        if len(change) and before[best]:
            level = limit - size - best
            count[level] -= 1
            number = standing[level].pop()
        else:
            level, number, opened = 0, opened, opened + 1
        sequence[i], offset[i] = number, level
        if level + size < limit:
            count[level + size] += 1
            standing[level + size].append(number)
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   limit: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """The pieces of ``token_pieces`` with ``sequence_id`` and ``offset``, their
    place in a training sequence of at most ``limit`` tokens, without gaps.

    Pieces are dealt by hash to as many tasks as it takes for each to pack about
    PIECES_PER_TASK of them; every task leaves a sequence or so that isn't full."""
    work_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_path, id_col, text_col, limit, keep_ids).checkpoint()
    shares = max(1, math.ceil(pieces.count() / PIECES_PER_TASK))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = fill_sequences(table["length"].to_numpy(), limit)
        share = table["share"].to_numpy().astype(np.int64)
        return table.drop_columns(["share"]).append_column("sequence_id", pa.array(sequence * shares + share)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    kinds = _PIECE + ", ids array<int>" * keep_ids + ", sequence_id long, offset long"
    return dealt.groupBy("share").applyInArrow(pack, kinds)


def token_sequences(packed: DataFrame) -> DataFrame:
    """One row per training sequence with its token ``ids``, from the result of
    ``pack_documents`` with ``keep_ids``."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"))
