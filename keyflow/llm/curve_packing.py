"""Packing of similar documents side by side, in the order of a space-filling curve.

The words of a document are hashed into a vector of signs, summed to a few
coordinates.  These place the document on a Hilbert curve, whose neighbours have
much the same words.  Spark sorts the documents by their place on the curve, and
the sequences are cut from the tokens of all documents in that order, so that no
sequence but the last ones has room left.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyflow.llm.flat import LOWER, SPACE, mix, prefix_sums, span_hashes, sum_by_text, text_runs
from keyflow.llm.tables import stored
from keyflow.llm.tokens import KNOWN_PARTS, ragged, tokenizer_folder

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE = 4096
#: The id that ends each document.
END = 2
DIMENSIONS, BITS = 6, 10
#: Ids are kept in two bytes each.
STORED_ID = "<u2"
#: Kinds of bytes: white space, ASCII letters, ASCII signs but the apostrophe, and all others.
KIND = np.full(256, 3, np.uint8)
KIND[SPACE] = 0
KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
KIND[[ord(sign) for sign in '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~']] = 2
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def word_parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of texts that no token reaches beyond: starts, ends, and for each text the index of its first one (n + 1).

    Texts are cut at white space, and between an ASCII letter and an ASCII sign.
    """
    kind = KIND[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = (kind[1:] ^ kind[:-1]) == 3  # a letter and a sign, or white space and one of the others
    cut[1:-1] |= (kind[1:] == 0) | (kind[:-1] == 0)
    cut[offsets] = True
    starts = np.flatnonzero(cut[:-1] & (kind > 0))
    return starts, np.flatnonzero(cut[1:] & (kind > 0)) + 1, np.searchsorted(starts, offsets)


def plain_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to ASCII letters or to the accented letters from U+00C0 to U+00FF."""
    lead = np.append(data == 0xC3, False)[:-1]
    follows = np.append(False, lead[:-1]) & (data != 0x97) & (data != 0xB7)
    lead[:-1] &= follows[1:]
    return (KIND[data] == 1) | lead | follows


class WordEncoder:
    """Encodes lower-cased texts whose tokens never reach over the edges of ``word_parts``, each different part once.

    Names of special tokens are ordinary text, and a null is an empty text.
    """

    def __init__(self, folder: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        if max(vocabulary.values()) >= 1 << 16:
            raise ValueError("the vocabulary has ids of over two bytes")
        self.ends_word = np.zeros(1 << 16, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        """Known parts: sorted hashes, where their ids start, how many, and the ids."""
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, STORED_ID)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, hashes: np.ndarray, parts: list[str], plain: np.ndarray) -> None:
        """Encode new parts: words of plain letters together, each of which ends with a token that ends a word; others one by one."""
        words = [part for part, is_word in zip(parts, plain.tolist(), strict=True) if is_word]
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, STORED_ID)
        counts = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        others = [part for part, is_word in zip(parts, plain.tolist(), strict=True) if not is_word]
        single = [np.array(e.ids, STORED_ID) for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        counts = np.concatenate([counts, np.array([len(x) for x in single], np.int64)])
        first = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, ids, *single])
        hashes = np.concatenate([self.hashes, hashes[plain], hashes[~plain]])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.first = np.concatenate([self.first, first])[order]
        self.count = np.concatenate([self.count, counts])[order]

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts one after the other, and how many each part has."""
        different, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(different) > KNOWN_PARTS:
            self._forget()
        new = ~np.isin(different, self.hashes, assume_unique=True)
        if new.any():
            text, example = data.tobytes(), example[new]
            spelled = [text[a:b].decode() for a, b in zip(starts[example].tolist(), ends[example].tolist(), strict=True)]
            odd = np.concatenate([[0], np.cumsum(~plain_bytes(data))])
            self._learn(different[new], spelled, odd[starts[example]] == odd[ends[example]])
        at = np.searchsorted(self.hashes, different)[which]
        return self.ids[ragged(self.first[at], self.count[at])], self.count[at]


@cache
def word_encoder(folder: str) -> WordEncoder:
    """One encoder for each Python worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(folder)


def curve_points(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The cell of each text on a grid of ``DIMENSIONS`` sides, from the hashes of its words.

    Each coordinate sums one hashed sign for every word.  A text without words lies in the middle.
    """
    points = np.zeros((len(first) - 1, DIMENSIONS), np.uint64)
    for side in range(DIMENSIONS):
        signs = (mix(words + np.uint64(side + 1)) >> np.uint64(63)).astype(np.float64) * 2 - 1
        total = sum_by_text(signs, first) / np.sqrt(np.maximum(np.diff(first), 1))
        points[:, side] = ((1 << BITS) - 1) / (1 + np.exp(-np.clip(total, -30, 30)))
    return points


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve through a grid of ``2 ** bits`` cells a side; each row is a cell.

    From the highest bit down, the cells are turned so that the curve enters and
    leaves each cube as its parent does; the Gray code of the turned cell is its place.
    """
    x = points.T.astype(np.uint64)
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for side in range(len(x)):
            upper = (x[side] >> np.uint64(bit)) & one == 1
            swapped = np.where(upper, np.uint64(0), (x[0] ^ x[side]) & low)
            x[0] ^= np.where(upper, low, swapped)
            if side:
                x[side] ^= swapped
    for side in range(1, len(x)):
        x[side] ^= x[side - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> np.uint64(bit)) & one == 1, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turned
    keys = np.zeros_like(turned)
    for bit in range(bits - 1, -1, -1):
        for side in x:
            keys = (keys << one) | ((side >> np.uint64(bit)) & one)
    return keys.astype(np.int64)


def curve_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, the place on the curve, and the ids of each document with the closing one, two bytes each."""
    folder = tokenizer_folder(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(folder)
        for batch in batches:
            for low, high, data, offsets in text_runs(batch.column(1)):
                data = LOWER[data]
                starts, ends, first = word_parts(data, offsets)
                hashes = span_hashes(prefix_sums(data), starts, ends)
                ids, counts = encoder.encode(data, starts, ends, hashes)
                keys = hilbert_keys(curve_points(hashes, first))
                bounds = np.concatenate([[0], np.cumsum(counts)])[first]
                ids = np.insert(ids, bounds[1:], END)
                bounds = bounds + np.arange(len(bounds))
                packed = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), high - low, [None, pa.py_buffer(2 * bounds.astype(np.int64)), pa.py_buffer(ids)]
                )
                yield pa.record_batch([batch.column(0)[low:high], pa.array(keys), packed.cast(pa.binary())], ["doc_id", "place", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, place long, ids binary")


def _along_the_curve(documents: DataFrame) -> DataFrame:
    """The documents in the order of the curve: each one's range, and the tokens before it in that range."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            n = len(batch)
            tokens = batch.column(2).to_numpy()
            ends = before + np.cumsum(tokens)
            yield pa.record_batch(
                [*batch.columns[:3], pa.array(np.full(n, part, np.int32)), pa.array(ends - tokens)],
                ["doc_id", "ids", "n_tokens", "range", "before"],
            )
            before = int(ends[-1]) if n else before

    order = ["place", "doc_id", F.xxhash64("ids")]  # copies of a text stand at one place and are told apart by their ids
    ranged = documents.repartitionByRange(*order).sortWithinPartitions(*order)
    n_tokens = (F.octet_length("ids") / 2).cast("long").alias("n_tokens")
    return ranged.select("doc_id", "ids", n_tokens).mapInArrow(count, "doc_id long, ids binary, n_tokens long, range int, before long")


def sequence_starts(total: int, limit: int) -> np.ndarray:
    """Where the sequences after the last full one start, and the end: the rest is cut into powers of two."""
    at = total // limit * limit
    starts = [at]
    while at < total:
        at += 1 << (total - at).bit_length() - 1
        starts.append(at)
    return np.array(starts, np.int64)


def pack_along_curve(docs: DataFrame, limit: int = SEQUENCE, tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document: where it starts there, its length, and its sequence and offset.

    All sequences are full; the last tokens, too few for one, fill sequences
    whose lengths are powers of two.  A document is cut wherever a sequence ends.  Empty and
    null texts are documents of one token.  Repeated rows are packed as often as they
    occur, and rows without an id too.  An empty table gives an empty result.
    """
    documents = stored(curve_documents(docs, tokenizer), "curve-documents")  # the range sort reads them twice
    placed = stored(_along_the_curve(documents), "curve-order")
    ranges = placed.groupBy("range").agg(F.sum("n_tokens").alias("n")).orderBy("range").collect()
    ends = np.cumsum([0, *(r.n for r in ranges)])
    start_of = dict(zip((r.range for r in ranges), ends[:-1].tolist(), strict=True))
    tail = sequence_starts(int(ends[-1]), limit)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, ids, part, before in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3, 4)), strict=True):
                first = at = start_of[part] + before
                n = len(ids) // 2
                wide = memoryview(np.frombuffer(ids, STORED_ID).astype("<u4").tobytes())
                while at < first + n:
                    if at < tail[0]:
                        sequence, offset = divmod(at, limit)
                        end = at - offset + limit
                    else:
                        k = int(np.searchsorted(tail, at, "right")) - 1
                        sequence, offset, end = int(tail[0]) // limit + k, at - int(tail[k]), int(tail[k + 1])
                    end = min(end, first + n)
                    crc = zlib.crc32(wide[4 * (at - first) : 4 * (end - first)])
                    rows.append((doc_id, at - first, end - at, crc, n, sequence, offset))
                    at = end
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            names = [field.split()[0] for field in PIECES.split(", ")]
            yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], names)

    return placed.mapInArrow(cut, PIECES)
