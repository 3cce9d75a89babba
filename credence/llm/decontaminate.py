"""Find benchmark items that leaked into documents, by edit distance over words.

Item-sized windows of a document and the items go through the same random
walks (the CGK embedding): a walk reads a word, writes it down, and then steps
on or stays as a random bit of that word tells. Sequences with few edits
between them soon walk in step again, so their walks agree in most places. A
few sampled places of a walk form a hash key; windows and items that share any
key are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.words import mix, text_blocks, word_hashes
from credence.session import ship_package

MIN_ITEM_WORDS = 8
MAX_EDITS = 0.2
# Windows have one of these lengths in words: the longest that fits the item.
# Longer items are looked up by several windows, side by side.
WINDOWS = (8, 10, 13, 16, 20, 25, 32, 40)
# Walks, hash keys a walk, sampled places a key. An item with 20 % of its words
# edited is found with a probability over 0.95, one with 10 % over 0.99.
WALKS, KEYS, PLACES = 4, 4, 3
ITEMS_PER_PASS = 20_000


def _turns(words: np.ndarray) -> list[np.ndarray]:
    """For each walk, the random bits that every word holds for it."""
    return [mix(words ^ np.uint64(walk * 2 + 1)) for walk in range(WALKS)]


def _walk(words: np.ndarray, turns: np.ndarray, starts: np.ndarray, steps: int) -> np.ndarray:
    """What a walk over ``words`` from each start writes down: starts x steps."""
    at, out = starts.copy(), np.empty((len(starts), steps), dtype=np.uint64)
    for step in range(steps):
        out[:, step] = words[at]
        at += ((turns[at] >> np.uint64(step)) & np.uint64(1)).astype(np.int64)
    return out


def _keys(words: np.ndarray, turns: list[np.ndarray], starts: np.ndarray, window: int) -> np.ndarray:
    """All hash keys of the windows at the given starts: starts x (WALKS * KEYS)."""
    steps = min(64, window * 3 // 2)
    rng = np.random.default_rng(window)
    out = np.zeros((len(starts), WALKS * KEYS), dtype=np.uint64)
    for walk in range(WALKS):
        seen = _walk(words, turns[walk], starts, steps)
        for key in range(walk * KEYS, walk * KEYS + KEYS):
            value = np.full(len(starts), key + 1, dtype=np.uint64)
            for place in rng.choice(steps, PLACES, replace=False):
                value = mix(value ^ seen[:, place])
            out[:, key] = value
    return out


def _edits(item: np.ndarray, texts: np.ndarray, anchored: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Per row of ``texts``: the fewest edits between the item and a stretch of
    it, and where that stretch ends. It starts anywhere, or at 0 if anchored."""
    at = np.arange(texts.shape[1] + 1, dtype=np.int32)
    row = np.tile(at if anchored else at * 0, (len(texts), 1))
    for i, word in enumerate(item):
        new = np.empty_like(row)
        new[:, 0] = i + 1
        np.minimum(row[:, :-1] + (texts != word), row[:, 1:] + 1, out=new[:, 1:])
        row = np.minimum.accumulate(new - at, axis=1) + at
    return row.min(axis=1), row.argmin(axis=1)


def _of_item(pairs: np.ndarray, item: np.ndarray | int) -> np.ndarray:
    return mix(pairs + np.uint64(1) * np.asarray(item, dtype=np.uint64))


def _pairs(words: np.ndarray) -> np.ndarray:
    """A hash of each word and its right neighbour."""
    return mix(words[:-1] ^ (words[1:] << np.uint64(1)))


class _Filter:
    """Tells most values outside a set at the cost of one table look-up, and never misses one inside."""

    def __init__(self, values: np.ndarray):
        self.shift = np.uint64(64 - max(16, int(4 * len(values)).bit_length()))
        self.table = np.zeros(1 << (64 - int(self.shift)), dtype=bool)
        self.table[values >> self.shift] = True

    def __call__(self, values: np.ndarray) -> np.ndarray:
        return self.table[values >> self.shift]


class ItemIndex:
    """Benchmark items with the hash keys of their windows."""

    def __init__(self, ids: list, texts: list[bytes], max_edits: float = MAX_EDITS, min_words: int = MIN_ITEM_WORDS):
        words, counts = word_hashes(texts) if texts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        ends = np.cumsum(counts)
        known = [(i, words[e - n:e]) for i, n, e in zip(ids, counts, ends) if n >= min_words]
        self.ids, self.items = [i for i, _ in known], [w for _, w in known]
        self.allowed = [int(max_edits * len(w)) for w in self.items]
        self.pairs = _Filter(np.concatenate([_pairs(w) for w in self.items])) if known else None
        self.own_pairs = _Filter(np.concatenate([_of_item(_pairs(w), i) for i, w in enumerate(self.items)])) if known else None
        self.windows = {}
        for window in WINDOWS:
            found = []
            for item, own in enumerate(self.items):
                if window == max(w for w in WINDOWS if w <= len(own)):
                    found += [(item, at) for at in range(0, len(own) - window + 1, window)]
            if found:
                # A walk may leave the item's end; the zero word stands there.
                tail = np.zeros(64, np.uint64)
                padded = {i: np.concatenate([self.items[i], tail]) for i, _ in found}
                keys = np.concatenate([_keys(padded[i], _turns(padded[i]), np.array([at]), window) for i, at in found])
                order = np.argsort(keys.ravel(), kind="stable")
                spare = max(self.allowed[i] // (len(self.items[i]) // window) for i, _ in found)
                self.windows[window] = (_Filter(keys), keys.ravel()[order], np.repeat(np.array(found), keys.shape[1], axis=0)[order], spare)

    def find(self, words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(text, item, first word, words, edits) of the best match of each item
        in each text, the texts' words standing one after another up to ``ends``."""
        if not self.items or not len(words):
            return []
        pair_hashes = _pairs(np.append(words, np.uint64(0)))
        known = np.concatenate([self.pairs(pair_hashes), np.ones(WINDOWS[-1], dtype=bool)])
        total = np.concatenate([[0], np.cumsum(known)])
        padded = np.concatenate([words, np.zeros(65, np.uint64)])
        turns = _turns(padded)
        met = []
        for window, (likely, keys, owners, spare) in self.windows.items():
            # An edit breaks two pairs of neighbouring words at most; the others stand in some item.
            pairs = total[window - 1:window - 1 + len(words)] - total[:len(words)]
            starts = np.flatnonzero(pairs >= window - 1 - 2 * spare)
            for part in np.array_split(starts, len(starts) // 20_000 + 1):
                own = _keys(padded, turns, part, window)
                hit = np.flatnonzero(likely(own))
                own, start = own.ravel()[hit], part[hit // own.shape[1]]
                low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, side="right")
                reach = high - low
                owner = np.repeat(low, reach) + np.arange(reach.sum()) - np.repeat(np.cumsum(reach) - reach, reach)
                start = np.repeat(start, reach)
                # As many pairs must stand in this very item.
                near = np.clip(start[:, None] + np.arange(-spare, window + spare), 0, len(words) - 1)
                own = self.own_pairs(_of_item(pair_hashes[near], owners[owner, :1])).sum(axis=1)
                owner, start = owner[own >= window - 1 - 2 * spare], start[own >= window - 1 - 2 * spare]
                met.append(np.unique(np.stack([owners[owner, 0], start - owners[owner, 1]], axis=1), axis=0))
        met = np.unique(np.concatenate(met), axis=0)
        return self._confirm(words, ends, met)

    def _confirm(self, words: np.ndarray, ends: np.ndarray, met: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for item in np.unique(met[:, 0]):
            own, allowed = self.items[item], self.allowed[item]
            width = len(own) + 2 * allowed
            for starts in np.array_split(met[met[:, 0] == item, 1], (met[:, 0] == item).sum() * width // 500_000 + 1):
                # The window's middle tells the text: its first words may be edits.
                text = np.searchsorted(ends, np.clip(starts + len(own) // 2, 0, len(words) - 1), side="right")
                begin = np.concatenate([[0], ends])[text]
                at = (starts - allowed)[:, None] + np.arange(width)
                inside = (at >= begin[:, None]) & (at < ends[text][:, None])
                stretch = np.where(inside, words[np.clip(at, 0, len(words) - 1)], np.uint64(0))
                edits, end = _edits(own, stretch)
                near = np.flatnonzero(edits <= allowed)
                near = near[np.lexsort((starts[near] + end[near], edits[near], text[near]))]
                for i in near[np.unique(text[near], return_index=True)[1]]:
                    back = _edits(own[::-1], stretch[i:i + 1, :end[i]][:, ::-1], anchored=True)[1][0]
                    first = int(starts[i] - allowed + end[i] - back - begin[i])
                    key, value = (int(text[i]), int(item)), (int(edits[i]), first, int(back))
                    best[key] = min(best.get(key, value), value)
        return [(t, i, first, n, edits) for (t, i), (edits, first, n) in best.items()]


def _search(index: ItemIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_blocks(batch.column(1)):
                words, counts = word_hashes(texts)
                found = index.find(words, np.cumsum(counts))
                if found:
                    text, item, first, n, edits = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([start + t for t in text])), pa.array([index.ids[i] for i in item], pa.int64()),
                         pa.array(first, pa.int64()), pa.array(n, pa.int64()), pa.array(edits, pa.int64())],
                        names=["doc_id", "item_id", "first_word", "n_words", "edits"])
    return run


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id: str = "item_id", item_text: str = "text", max_edits: float = MAX_EDITS,
               min_item_words: int = MIN_ITEM_WORDS) -> DataFrame:
    """One row per document and item it holds: ``doc_id``, ``item_id``, the
    stretch of words (``first_word`` from 0, ``n_words``) closest to the item, and
    the ``edits`` (words put in, left out or exchanged) between them, at most
    ``max_edits`` times the item's words.

    The items go to every task in blocks of ``ITEMS_PER_PASS``, each block with a
    pass of its own over the documents, which are never shuffled. Items with
    fewer than ``min_item_words`` words say too little to tell a leak and are
    left out, as are null texts. Repeated items are reported one by one."""
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found, block = None, []

    def search(rows: list) -> DataFrame:
        index = ItemIndex([r[0] for r in rows], [r[1].encode() for r in rows], max_edits, min_item_words)
        return source.mapInArrow(_search(index), "doc_id long, item_id long, first_word long, n_words long, edits long")

    wanted = items.where(F.col(item_text).isNotNull()).select(F.col(item_id).cast("long"), F.col(item_text))
    for row in wanted.toLocalIterator():
        block.append(row)
        if len(block) == ITEMS_PER_PASS:
            found, block = search(block) if found is None else found.unionByName(search(block)), []
    if block or found is None:
        found = search(block) if found is None else found.unionByName(search(block))
    return found


def remove_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = find_leaks(docs, items, id_col, **options).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaks, F.col(id_col) == F.col("_leaked"), "left_anti")
