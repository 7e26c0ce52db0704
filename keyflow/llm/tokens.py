"""Token ids of whole texts, computed once for each different word of a task.

In this vocabulary no token holds a space after its first byte, so a single
space between two visible characters always starts a token.  Texts are cut
there, the parts are told apart by 64-bit hashes, and only new parts are encoded.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

from keyflow.llm.flat import RUN_BYTES, SPACE, prefix_sums, span_hashes, text_runs

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts that are remembered at most, about 50 MB.
KNOWN_PARTS = 1_000_000

WIDE = np.zeros(256, bool)
WIDE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def tokenizer_folder(folder: str | None) -> str:
    """``folder``, or what the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all given ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts begin, and the single spaces between two characters that aren't white space."""
    at = np.flatnonzero(data == 0x20)
    at = at[(at >= 3) & (at < len(data) - 1)]
    after, last, second, third = (data[at + k] for k in (1, -1, -2, -3))
    # White space beyond ASCII starts with C2, E1, E2 or E3; so do some letters, which then stay in longer parts.
    before = SPACE[last] | (second == 0xC2) | WIDE[third] & (second >= 0x80)
    apart = ~(before | SPACE[after] | WIDE[after])
    starts = np.zeros(len(data), bool)
    starts[at[apart]] = True
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


class Encoder:
    """Encodes columns of texts; names of special tokens are ordinary text, and a null is an empty text."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.forget()

    def forget(self) -> None:
        """Known parts: sorted hashes, where their ids start, how many, and the ids."""
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> None:
        """Encode new parts: those that a space starts and none ends together, the others one by one."""
        joined = (data[starts] == 0x20) & (data[ends - 1] > 0x20) & (data[ends - 1] < 0x80)
        joined |= (data[starts] == 0x20) & (data[ends - 1] >= 0x80) & (data[np.maximum(ends - 2, 0)] == 0xC3)
        alone = np.flatnonzero(~joined)
        joined = np.flatnonzero(joined)
        lengths = (ends - starts)[joined]
        text = data[ragged(starts[joined], lengths)].tobytes().decode()
        ids = np.array(self.encoding.encode_ordinary(text), np.uint32)
        cuts = np.concatenate([[0], np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(lengths)) + 1])
        single = [np.array(self.encoding.encode_ordinary(data[starts[i] : ends[i]].tobytes().decode()), np.uint32) for i in alone]
        counts = np.concatenate([np.diff(cuts), [len(x) for x in single]]).astype(np.int64)
        first = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, ids, *single])
        hashes = np.concatenate([self.hashes, hashes[joined], hashes[alone]])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.first = np.concatenate([self.first, first])[order]
        self.count = np.concatenate([self.count, counts])[order]

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Runs of whole texts: first and end row, all their ids, and the offsets of each text's ids."""
        for low, high, data, offsets in text_runs(column, RUN_BYTES // 2):
            starts = part_starts(data, offsets)
            ends = np.append(starts[1:], len(data)) if len(starts) else starts
            hashes = span_hashes(prefix_sums(data), starts, ends)
            different, example, which = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.hashes) + len(different) > KNOWN_PARTS:
                self.forget()
            new = example[~np.isin(different, self.hashes, assume_unique=True)]
            if len(new):
                self._learn(hashes[new], starts[new], ends[new], data)
            at = np.searchsorted(self.hashes, different)[which]
            counts = self.count[at]
            ids = self.ids[ragged(self.first[at], counts)]
            totals = np.concatenate([[0], np.cumsum(counts)])
            yield low, high, ids, totals[np.searchsorted(starts, offsets)]
