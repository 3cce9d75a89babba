"""Packing against the tokenizer's own output. All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from credence.llm.packing import fill_sequences, pack_documents, token_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark):
    rng = random.Random(1)
    words = ["the", "Été,", "I'm", "don't.", "naïve", "x=1;", "東京", "a\n", "\n\nb", "\tz", "…", "12,5", "<|endoftext|>", "\u00a0", "", "\n", "été.", "It's,"]
    texts = [None, "", " ", "  ", "a  b   c", " lead", "trail ", "\n", "<|endoftext|>"] + [
        " ".join(rng.choices(words, k=rng.choice([1, 5, 7, 60, 3000]))) for _ in range(120)]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    packed = pack_documents(df, PATH, keep_ids=True)
    rows = packed.collect()
    tokenizer = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for r in own for x in r.ids] == ids
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids) for r in own)
        assert [r.length for r in own[1:]] == [2048] * (len(own) - 1) and len(own) == -(-len(ids) // 2048)
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048
    assert {r.sequence_id: len(r.ids) for r in token_sequences(packed).collect()} == {k: sum(n for _, n in v) for k, v in sequences.items()}
    assert pack_documents(df.where("false"), PATH).count() == 0


def test_few_sequences_are_opened():
    lengths = np.random.default_rng(2).integers(1, 2049, 5000)
    sequence, _ = fill_sequences(lengths, 2048)
    assert np.bincount(sequence, weights=lengths).max() <= 2048
    assert sequence.max() + 1 <= 1.01 * max(lengths.sum() / 2048, (lengths > 1024).sum())
