"""Packing along the curve, against the tokenizer and the laws of the Hilbert curve."""

import itertools
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyflow.llm.curve_packing import END, TOKENIZER_FILE, hilbert_keys, pack_along_curve, sequence_starts

SCHEMA = "doc_id long, text string, place string, ids int"
TEXTS = [None, "", " \n", "One, two; it's", "ÉTÉ é  日本語", "<|endoftext|> x", "rain " * 70, "rain " * 69 + "snow", "a b", "one, two; it's"]


@pytest.mark.parametrize(("sides", "bits"), [(2, 1), (2, 4), (3, 2), (4, 2)])
def test_neighbours_on_the_curve_touch(sides, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=sides)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_the_rest_is_cut_into_powers_of_two():
    assert sequence_starts(64 + 21, 32).tolist() == [64, 80, 84, 85]
    assert sequence_starts(64, 32).tolist() == [64]
    assert sequence_starts(0, 32).tolist() == [0]


def test_pieces_give_back_the_ids_of_each_document(spark):
    """Odd texts, a repeated row, a null id, and columns whose names clash with those used inside."""
    rows = [(i, t, "p", 0) for i, t in enumerate(TEXTS)] + [(6, TEXTS[6], "p", 0), (None, "no id", "p", 0)]
    packed = pack_along_curve(spark.createDataFrame(rows, SCHEMA).repartition(3), limit=32).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, END] for i, t, *_ in rows}
    for i, ids in expected.items():
        pieces = sorted((r.start, r.length, r.ids_crc32) for r in packed if r.doc_id == i)
        copies = sum(row[0] == i for row in rows)
        assert sum(length for _, length, _ in pieces) == copies * len(ids)
        for start, length, crc in pieces:
            assert crc == zlib.crc32(np.array(ids[start : start + length], "<u4").tobytes())
    assert all(r.doc_tokens == len(expected[r.doc_id]) for r in packed)

    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n == 32 or n & (n - 1) == 0 for n in sequences.values())


def test_like_texts_lie_side_by_side(spark):
    """Made-up texts in two vocabularies, of which each sequence should hold one."""
    words = [[f"{kind}{i}" for i in range(30)] for kind in ("north", "south")]
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(words[i % 2], 200))) for i in range(400)]
    packed = pack_along_curve(spark.createDataFrame(rows, "doc_id long, text string"), limit=4096).collect()
    kinds = {}
    for r in packed:
        kinds.setdefault(r.sequence_id, []).append(r.doc_id % 2)
    alike = sum(max(k.count(0), k.count(1)) for k in kinds.values()) / len(packed)
    assert alike > 0.8


def test_an_empty_table_packs_nothing(spark):
    assert pack_along_curve(spark.createDataFrame([], SCHEMA)).count() == 0
