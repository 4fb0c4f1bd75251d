import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tablesmith.llm import packing

TOKENIZER_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_cached_words_give_the_tokenizer_ids():
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer, words = tokenizers.Tokenizer.from_file(TOKENIZER_FILE), packing._WordIds(TOKENIZER_FILE)
    random.seed(6)
    parts = [*"abEé, .;!?$#*'<>\t\n", "the ", "'s", "İ", "́", "<|endoftext|>", "\x1c", "🙂", "12"]
    for _ in range(3000):
        text = "".join(random.choices(parts, k=12))
        assert words.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_plain_words_skip_normalizing_and_splitting():
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer, words = tokenizers.Tokenizer.from_file(TOKENIZER_FILE), packing._WordIds(TOKENIZER_FILE)
    words._tokenizer = None
    text = " ".join(["the", "Straße", "overfitting", "ÉTÉ", *sorted(packing._PLAIN_LETTERS), "".join(sorted(packing._PLAIN_LETTERS))])
    assert words.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_lower_bound_and_packing():
    random.seed(7)
    for _ in range(200):
        lengths = np.array([random.randint(1, 20) for _ in range(random.randint(1, 12))])
        bins, offsets = packing.best_fit_decreasing(lengths, 20)
        filled = defaultdict(list)
        for b, at, n in zip(bins, offsets, lengths, strict=True):
            filled[b].append((at, n))
        for members in filled.values():
            end = 0
            for at, n in sorted(members):
                assert at == end
                end += n
            assert end <= 20
        assert packing.fewest_bins(lengths, 20) <= len(filled)
    assert packing.fewest_bins(np.array([11, 11, 11, 9]), 20) == 3
    assert packing.fewest_bins(np.array([7, 7, 7, 7]), 20) == 2


def test_groups_with_a_gap_exchange_pieces(spark):
    random.seed(8)
    rows = [(i, random.randint(1, 100)) for i in range(900)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long")
    placed = packing.packed(pieces, 100, group_size=300).collect()
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted((r.doc_id, r.length) for r in placed) == sorted(rows)
    for members in sequences.values():
        members.sort()
        assert [at for at, _ in members] == [sum(n for _, n in members[:i]) for i in range(len(members))]
        assert sum(n for _, n in members) <= 100
    assert len(sequences) <= 1.03 * packing.fewest_bins(np.array([n for _, n in rows]), 100)


def test_pieces_of_odd_rows(odd_documents, no_documents):
    rows = packing.packed_documents(odd_documents, TOKENIZER_FILE).collect()
    by_document = defaultdict(list)
    for r in rows:
        by_document[r.doc_id].append(r)
    assert by_document[4][0].length == by_document[5][0].length == 1
    assert by_document[5][0].ids_crc32 == zlib.crc32(b"\x01\0\0\0")
    long = sorted(by_document[7], key=lambda r: r.piece)
    assert len(long) > 3 and all(r.length == 4096 and r.start == 4096 * r.piece for r in long[:-1])
    assert packing.packed_documents(no_documents, TOKENIZER_FILE).count() == 0
