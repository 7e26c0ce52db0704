"""Sampled segmentations without replacement: Gumbel top-k over the lattice of vocabulary pieces.

Every way to cut a text into pieces has a probability, the product of its pieces'
weights.  Gumbel noise is added to the log-probabilities and the best k
segmentations are found without listing them all: the best one is a plain sample;
the others lie in regions that leave it at one word, and each region's perturbed
maximum is drawn under that of its parent.  The search always opens the region with
the highest value.  Noise depends on the document id alone, so runs agree.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keyflow.llm.flat import mix, prefix_sums, span_hashes, start_factors, text_runs
from keyflow.llm.tokens import ragged, tokenizer_folder

MODEL_FILE = "piece_bpe_32k.model"
SAMPLES = 2
SLOTS = 1 << 22
#: A small table of these many bits of a hash rules out most byte strings that are no pieces.
LIKELY_BITS = 20
#: Segmentations of one word that are tried at once when most of them are barred.
MOST_TRIES = 1 << 12
#: Bytes of text that are sampled at once.
RUN = 1 << 19
#: Weights follow Zipf's law over the order in which pieces were merged; each byte without a piece costs as a rare piece.
OFFSET, FALLBACK = 100.0, -3.0
#: The power that flattens the weights, as in subword regularisation.
SMOOTHING = 0.25
SPACE_MARK = "▁"
_CUT = np.uint64(0xD1342543DE82EF95)


class Pieces:
    """The vocabulary as a hash table from byte strings to piece ids and log-weights."""

    def __init__(self, folder: str):
        model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, MODEL_FILE))
        ids = range(model.get_piece_size())
        self.bytes = [model.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in ids]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        self.spelled = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.sizes = np.array([len(x) for x in self.bytes])
        lengths = np.array([len(self.bytes[i]) for i in plain])
        data = np.frombuffer(b"".join(self.bytes[i] for i in plain), np.uint8)
        ends = np.cumsum(lengths)
        self.steps = np.union1d(lengths, [1, 2, 3, 4])
        sums = prefix_sums(data)
        plain_hashes = (sums[ends] - sums[ends - lengths]) * start_factors(sums)[ends - lengths]
        self.hashes = mix(plain_hashes)
        self.likely = np.zeros(1 << LIKELY_BITS, bool)
        self.likely[plain_hashes >> np.uint64(64 - LIKELY_BITS)] = True
        self.ids = np.array(plain, np.int32)
        self.weights = -SMOOTHING * np.log(OFFSET + np.arange(len(plain)))
        self.first = np.zeros(SLOTS, np.int32)
        self.second = np.zeros(SLOTS, np.int32)
        slot = (self.hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        self.first[slot] = np.arange(len(plain))
        hidden = np.flatnonzero(self.first[slot] != np.arange(len(plain)))
        self.second[(self.hashes[hidden] >> np.uint64(30) & np.uint64(SLOTS - 1)).astype(np.int64)] = hidden

    def find(self, plain_hashes: np.ndarray, fits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of some unmixed hashes belong to pieces, and the numbers of these pieces; only those that fit are looked up."""
        hits = np.flatnonzero(self.likely[(plain_hashes >> np.uint64(64 - LIKELY_BITS)).view(np.int64)] & fits)
        hashes = mix(plain_hashes[hits])
        a = self.first[(hashes & np.uint64(SLOTS - 1)).astype(np.int64)]
        b = self.second[(hashes >> np.uint64(30) & np.uint64(SLOTS - 1)).astype(np.int64)]
        number = np.where(self.hashes[a] == hashes, a, b)
        real = self.hashes[number] == hashes
        return hits[real], number[real]


class Lattice:
    """The lattices of some words, which come longest first, and samples from them.

    Rows are the places in all words, grouped by their distance to the word's end.  The places that a step of some length leads to from
    one group are thus the first rows of another.  A group has an edge for each row
    and each step that fits into the distance, so the many places near an end take little room.
    """

    def __init__(self, pieces: Pieces, data: np.ndarray, lengths: np.ndarray):
        self.pieces, self.data, self.lengths, self.ends = pieces, data, lengths, np.cumsum(lengths)
        longest = int(lengths.max(initial=0))
        self.counts = np.searchsorted(-lengths, -np.arange(longest + 1), "right")
        self.group = np.cumsum(self.counts) - self.counts
        self.widths = np.searchsorted(pieces.steps, np.arange(longest + 1), "right")
        edges = np.cumsum(self.counts * self.widths)
        self.edges = edges - self.counts * self.widths

        word = np.repeat(np.arange(len(lengths)), lengths)
        left = self.ends[word] - np.arange(len(data))
        size = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
        whole, sums = (data & 0xC0) != 0x80, prefix_sums(data)
        factors = start_factors(sums)
        weights, self.found = np.full(edges[-1], -np.inf), np.full(edges[-1], -1, np.int32)
        for column, length in enumerate(pieces.steps[: self.widths[-1]].tolist()):
            end = self.ends[self.counts[length] - 1]  # shorter words follow
            fits = whole[: end + 1 - length] & (left[: end + 1 - length] >= length)
            if length <= 4:
                bare = np.flatnonzero(fits & (size[: len(fits)] == length))
                weights[self._edge(left[bare], word[bare], column)] = FALLBACK * length
            at, found = pieces.find((sums[length : end + 1] - sums[: end + 1 - length]) * factors[: end + 1 - length], fits)
            edge = self._edge(left[at], word[at], column)
            weights[edge], self.found[edge] = pieces.weights[found], found

        # Log-weight of all ways from each place to its word's end, and running sums of the steps' shares, so that a draw only compares.
        self.rest, self.mass = np.zeros(int(self.counts.sum())), np.empty(edges[-1])
        for back in range(1, longest + 1):
            low, n, width = self.group[back], self.counts[back], self.widths[back]
            own = slice(self.edges[back], edges[back])
            ways = weights[own].reshape(width, n)
            for way, to in zip(ways, self.group[back - pieces.steps[:width]].tolist(), strict=True):
                way += self.rest[to : to + n]
            top = np.maximum(ways.max(0), -1e300)
            share = np.cumsum(np.exp(ways - top), 0)
            with np.errstate(divide="ignore", invalid="ignore"):  # no way leads on from within a character
                self.rest[low : low + n] = np.log(share[-1]) + top
                self.mass[own].reshape(n, width)[:] = (share / share[-1]).T

    def _edge(self, left: np.ndarray, rank: np.ndarray, column: np.ndarray | int) -> np.ndarray:
        return self.edges[left] + column * self.counts[left] + rank

    def draw(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """One segmentation of each word: log-probability, a hash of its cuts, its number of ids, and all ids."""
        active, left, rank = np.arange(len(words)), self.lengths[words], words
        logp, key = -self.rest[self.group[left] + rank], np.zeros(len(words), np.uint64)
        counts, drawn, turn = np.zeros(len(words), np.int64), [], 0
        while len(active):
            turn += 1
            random = (mix(seeds[active] + np.uint64(turn)) >> np.uint64(11)) / 2.0**53
            first = self.edges[left] + rank * self.widths[left]
            column = np.zeros(len(active), np.int64)
            above = np.flatnonzero(self.mass[first] <= random)
            while len(above):
                column[above] += 1
                above = above[self.mass[first[above] + column[above]] <= random[above]]
            step, found = self.pieces.steps[column], self.found[self._edge(left, rank, column)]
            logp[active] += np.where(found >= 0, self.pieces.weights[found], FALLBACK * step)
            key[active] = key[active] * _CUT + step.astype(np.uint64)
            drawn.append((active, counts[active], found, step, self.ends[rank] - left))
            counts[active] += np.where(found >= 0, 1, step)
            left = left - step
            going = np.flatnonzero(left)
            active, left, rank = active[going], left[going], rank[going]
        owner, before, found, step, byte = (np.concatenate(x) for x in zip(*drawn, strict=True))
        place = (np.cumsum(counts) - counts)[owner] + before
        ids, plain = np.empty(counts.sum(), np.int32), found >= 0
        ids[place[plain]] = self.pieces.ids[found[plain]]
        bare = ~plain  # a character without a piece becomes its bytes
        ids[ragged(place[bare], step[bare])] = self.pieces.byte_ids[self.data[ragged(byte[bare], step[bare])]]
        return logp, key, counts, ids


def _gumbel(seeds: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(((mix(seeds) >> np.uint64(11)) + 0.5) / 2.0**53))


def top_samples(lattice: Lattice, words: np.ndarray, first: np.ndarray, keys: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The best k segmentations of each text.

    Text, rank, log-probability, perturbed value and inclusion chance of each, where its ids begin (n + 1), and all ids.
    """
    seeds = mix(keys.astype(np.uint64))
    place = mix(np.arange(len(words)).astype(np.uint64) - np.repeat(first[:-1], np.diff(first)).astype(np.uint64))
    seed = mix(np.repeat(seeds, np.diff(first)) + place)
    # Log-probability, hash of the cuts, number of ids and place of the first id of all sampled words; and their ids.
    drawn: list[tuple[np.ndarray, ...]] = []
    ids: list[np.ndarray] = []
    paths: list[list[np.ndarray]] = [[np.arange(a, b)] for a, b in zip(first[:-1], first[1:], strict=True)]
    values = [[float(g)] for g in _gumbel(seeds + np.uint64(1))]
    regions: list[list[tuple[int, np.ndarray]]] = [[] for _ in paths]
    barred: list[list[set]] = [[set()] for _ in paths]

    def draw(at: np.ndarray, own_seeds: np.ndarray) -> int:
        """Sample the words at some places; returns the number of the first one."""
        logp, cuts, counts, more = lattice.draw(words[at], own_seeds)
        base, ids_base = (len(drawn[0][0]), len(ids[0])) if drawn else (0, 0)
        new = (logp, cuts, counts, ids_base + np.cumsum(counts) - counts)
        drawn[:] = [tuple(np.concatenate(x) for x in zip(*drawn, new, strict=True))]
        ids[:] = [np.concatenate([*ids, more])]
        return base

    def allowed_seeds(at: np.ndarray, bars: list[set], rank: int) -> np.ndarray:
        """For each place a seed whose segmentation isn't barred there; the number of tries doubles from turn to turn."""
        most = max(map(len, bars))
        barred_cuts = np.array([([cut for cut, _ in bar] * most)[:most] for bar in bars], np.uint64)
        found, open_places, tried, tries = np.zeros(len(at), np.uint64), np.arange(len(at)), 0, 1
        while len(open_places):
            salts = np.arange(tried, tried + tries).astype(np.uint64) + np.uint64(rank << 40)
            candidates = mix(seed[at[open_places]][:, None] + salts)
            cuts = lattice.draw(np.repeat(words[at[open_places]], tries), candidates.ravel())[1].reshape(-1, tries)
            free = np.ones(cuts.shape, bool)
            for column in barred_cuts[open_places].T:
                free &= cuts != column[:, None]
            done = free.any(1)
            found[open_places[done]] = candidates[done, free[done].argmax(1)]
            open_places, tried, tries = open_places[~done], tried + tries, min(2 * tries, MOST_TRIES)
        return found

    def split(texts: np.ndarray, starts: np.ndarray) -> None:
        """Cut what is left of each text's newest region into those that leave its sample at each word from its start."""
        newest = [paths[text][-1] for text in texts]
        sizes = np.array([len(path) for path in newest])
        ends, path = np.cumsum(sizes), np.concatenate(newest)
        at = ends - sizes + starts
        logp = drawn[0][0][path]
        before = np.cumsum(logp) - logp
        gone = np.exp(logp)
        for text, cut, chance in zip(texts, drawn[0][1][path[at]].tolist(), gone[at].tolist(), strict=True):
            barred[text][-1] = barred[text][-1] | {(cut, chance)}
        gone[at] = [sum(p for _, p in barred[text][-1]) for text in texts]
        with np.errstate(divide="ignore"):
            mass = before - np.repeat(before[ends - sizes], sizes) + np.log(np.where(gone > 1 - 1e-9, 0, 1 - gone))
        turns = np.array([len(values[text]) + 7 for text in texts], np.uint64)
        noise = _gumbel(np.repeat(mix(seeds[texts] + turns) - at.astype(np.uint64), sizes) + np.arange(len(path)).astype(np.uint64))
        value = np.repeat([values[text][-1] for text in texts], sizes)
        bounds = -np.logaddexp(-value, -(mass + noise))
        for text, start, low, high in zip(texts, starts, at, ends, strict=True):
            regions[text].append((start, bounds[low:high]))

    draw(np.arange(len(words)), seed)
    split(np.arange(len(paths)), np.zeros(len(paths), np.int64))
    for rank in range(1, k):
        opened = []
        for text, own in enumerate(regions):
            value, parent, offset = max((float(v.max()), t, int(v.argmax())) for t, (_, v) in enumerate(own))
            if np.isfinite(value):
                own[parent][1][offset] = -np.inf
                at = own[parent][0] + offset
                path = paths[text][parent]
                bar = barred[text][parent] if not offset else {(int(drawn[0][1][path[at]]), float(np.exp(drawn[0][0][path[at]])))}
                opened.append((text, value, path, at, bar))
        if not opened:
            break
        lengths = np.array([len(path) - at for _, _, path, at, _ in opened])
        starts = np.cumsum(lengths) - lengths
        places = np.concatenate([np.arange(first[t] + at, first[t + 1]) for t, _, _, at, _ in opened])
        own_seeds = mix(seed[places] + np.uint64(rank << 40))
        # The word where a region starts must differ from the segmentations that the region leaves.
        own_seeds[starts] = allowed_seeds(places[starts], [bar for *_, bar in opened], rank)
        base = draw(places, own_seeds)
        new = [np.concatenate([path[:at], base + s + np.arange(n)]) for (_, _, path, at, _), s, n in zip(opened, starts, lengths, strict=True)]
        for (text, value, _, _, bar), path in zip(opened, new, strict=True):
            paths[text].append(path)
            values[text].append(value)
            barred[text].append(bar)
        split(np.array([text for text, *_ in opened]), np.array([at for _, _, _, at, _ in opened]))

    samples = np.array([len(own) for own in paths])
    text = np.repeat(np.arange(len(paths)), samples)
    rank = np.arange(len(text)) - (np.cumsum(samples) - samples)[text]
    path = np.concatenate([path for own in paths for path in own])
    ends = np.cumsum(np.repeat(np.diff(first), samples))
    bounds = np.array([max(v.max() for _, v in own) for own in regions])[text]
    total = np.add.reduceat(drawn[0][0][path], np.concatenate([[0], ends[:-1]]))
    chance = np.where(np.isfinite(bounds), -np.expm1(-np.exp(np.minimum(total - bounds, 50))), 1.0)
    cuts = np.concatenate([[0], np.cumsum(drawn[0][2][path])])[np.concatenate([[0], ends])]
    return text, rank, total, np.concatenate(values), chance, cuts, ids[0][ragged(drawn[0][3][path], drawn[0][2][path])]


def sampled_segmentations(docs: DataFrame, k: int = SAMPLES, tokenizer: str | None = None, decoded: bool = False) -> DataFrame:
    """Up to ``k`` different segmentations of each text, best first.

    Columns: doc_id, sample (from 0), log_prob, perturbed, inclusion (the chance
    to be among the k, given the rest) and piece_ids; with ``decoded`` also text,
    which is read back from the ids.  A text with fewer ways to
    be cut has fewer rows; a null or empty text has the single piece of its leading space.
    Rows without an id draw like those with the id 0.
    """
    folder = tokenizer_folder(tokenizer)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(folder)
        for batch in batches:
            for low, high, data, offsets in text_runs(batch.column(1), RUN):
                data = np.insert(data, offsets[:-1], 32)
                offsets = offsets + np.arange(len(offsets))
                starts = np.flatnonzero(data == 32)
                lengths = np.diff(np.append(starts, len(data)))
                hashes = span_hashes(prefix_sums(data), starts, starts + lengths)
                _, example, words = np.unique(hashes, return_index=True, return_inverse=True)
                order = np.argsort(-lengths[example], kind="stable")
                example, words = example[order], np.argsort(order)[words]
                lattice = Lattice(pieces, data[ragged(starts[example], lengths[example])], lengths[example])
                keys = batch.column(0)[low:high]
                seeds = keys.fill_null(0).to_numpy()
                text, rank, logp, value, chance, cuts, ids = top_samples(lattice, words, np.searchsorted(starts, offsets), seeds, k)
                texts = [spelled_texts(ids, cuts, pieces)] if decoded else []
                yield pa.record_batch(
                    [keys.take(pa.array(text, pa.int32())), pa.array(rank, pa.int32()), pa.array(logp), pa.array(value), pa.array(chance),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int32())), *texts],
                    ["doc_id", "sample", "log_prob", "perturbed", "inclusion", "piece_ids", "text"][: 6 + len(texts)],
                )

    schema = "doc_id long, sample int, log_prob double, perturbed double, inclusion double, piece_ids array<int>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sample, schema + (", text string" if decoded else ""))


def spelled_texts(ids: np.ndarray, cuts: np.ndarray, pieces: Pieces) -> pa.Array:
    """The texts of many segmentations, whose ids lie end to end between ``cuts``, as ``decode`` gives them."""
    sizes = pieces.sizes[ids]
    data = pieces.spelled[ragged((np.cumsum(pieces.sizes) - pieces.sizes)[ids], sizes)]
    ends = np.concatenate([[0], np.cumsum(sizes)])[cuts]
    data = np.delete(data, ends[:-1])  # the space before each text
    offsets = (ends - np.arange(len(ends))).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def decode(ids: list[int], pieces: Pieces) -> str:
    """The text of a segmentation, without the space that was put before it."""
    return b"".join(pieces.bytes[i] for i in ids).decode()[1:]


def decoded_texts(samples: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``samples`` with the column ``text``, decoded from ``piece_ids``; null ids give a null text."""
    folder, at = tokenizer_folder(tokenizer), samples.columns.index("piece_ids")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(folder)
        for batch in batches:
            texts = [decode(ids.values.to_pylist(), pieces) if ids.is_valid else None for ids in batch.column(at)]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return samples.mapInArrow(read, StructType([*samples.schema.fields, StructField("text", StringType())]))
