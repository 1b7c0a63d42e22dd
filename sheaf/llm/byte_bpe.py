"""Byte-level BPE: encoding by a rank queue over a hierarchical bitmap, and decoding.

A text splits into pre-tokens by a pattern, and each pre-token merges its adjacent pairs,
lowest rank first and leftmost among equals.  ``RankQueue`` holds one bucket of positions per
merge rank and finds the lowest occupied rank by find-first-set on three levels of 64-bit
words, so a step costs the same in a pre-token of a million bytes as in a short one.  Pairs
that a merge has changed stay in their bucket and are skipped when they come up.

Pre-tokens never merge with each other, so all new ones of a batch share one queue.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from sheaf.llm.text_arrays import slices, text_hashes

#: Pre-tokens of the 50k byte-level vocabularies.
PRETOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space before a visible character always starts a pre-token, so texts may be cut there.
CUT = re.compile(r"(?= \S)")
#: A text where some space has no visible character after it.
LOOSE_SPACE = r" ([\pZ\x00-\x20\x{85}]|$)"
SLICE_BYTES = 3 << 20
KNOWN_CHUNKS = 1_000_000
KNOWN_LENGTH = 48
#: Chunks that are encoded at once: an encoder's results take far more memory than their ids.
GROUP_CHUNKS = 1 << 14


class RankQueue:
    """Buckets of positions by merge rank (below 2**18), each a heap; the lowest rank is found by bitmaps."""

    def __init__(self) -> None:
        self.top = 0
        self.middle = [0] * 64
        self.leaves = [0] * 4096
        self.buckets: dict[int, list[int]] = {}

    def open(self, rank: int, positions: list[int]) -> None:
        """Start the bucket of ``rank`` with ``positions`` in ascending order."""
        self.buckets[rank] = positions
        self.leaves[rank >> 6] |= 1 << (rank & 63)
        self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)

    def lowest(self) -> int:
        branch = (self.top & -self.top).bit_length() - 1
        word = self.middle[branch]
        leaf = branch << 6 | (word & -word).bit_length() - 1
        word = self.leaves[leaf]
        return leaf << 6 | (word & -word).bit_length() - 1

    def close(self, rank: int) -> None:
        """Remove the empty bucket of ``rank``."""
        del self.buckets[rank]
        self.leaves[rank >> 6] ^= 1 << (rank & 63)
        if not self.leaves[rank >> 6]:
            self.middle[rank >> 12] ^= 1 << (rank >> 6 & 63)
            if not self.middle[rank >> 12]:
                self.top ^= 1 << (rank >> 12)


def gathered(table: np.ndarray, start: np.ndarray, length: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``table[start[r] : start[r] + length[r]]`` of every r in ``rows``, end to end."""
    lengths = length[rows]
    ends = np.cumsum(lengths)
    return table[np.repeat(start[rows] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


class BytePairs:
    """A vocabulary of bytes and merge ranks; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.split = regex.compile(PRETOKEN)
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        self.pair_ranks = np.full(1 << 16, -1)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.pair_ranks[token[0] << 8 | token[1]] = rank
        by_id = sorted(ranks, key=ranks.get)
        self.token_length = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_length[[ranks[t] for t in by_id]] = [len(t) for t in by_id]
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.token_bytes = np.frombuffer(b"".join(by_id), np.uint8)

    def merged(self, pretokens: list[bytes]) -> list[list[int]]:
        """Ids of each (non-empty) pre-token.

        Tokens are a linked list over the bytes of all pre-tokens: ``end[i]`` is where the token
        at ``i`` ends and the next begins, ``before[i]`` where the one before begins, ``pair[i]``
        the rank of the token at ``i`` with the next, and ``first`` marks where pre-tokens begin.
        """
        data = b"".join(pretokens)
        n = len(data)
        first = bytearray(n + 1)
        at = 0
        for p in pretokens:
            first[at] = 1
            at += len(p)
        first[n] = 1
        ids = [self.byte_ids[b] for b in data]
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        raw = np.frombuffer(data, np.uint8).astype(np.int64)
        ranks = np.append(self.pair_ranks[raw[:-1] << 8 | raw[1:]], -1)
        ranks[np.frombuffer(first, np.uint8)[1:] == 1] = -1
        pair = ranks.tolist()
        queue, rank_of = RankQueue(), self.ranks.get
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0) :]
        for bucket in np.split(order, np.flatnonzero(np.diff(ranks[order])) + 1):
            if len(bucket):
                queue.open(int(ranks[bucket[0]]), bucket.tolist())
        buckets = queue.buckets
        while queue.top:
            rank = lowest = queue.lowest()
            bucket = buckets[rank]
            while bucket and lowest >= rank:  # a merge can bring up a lower rank, which then goes first
                i = heappop(bucket)
                if pair[i] != rank:
                    continue
                gone = end[i]
                stop = end[i] = end[gone]
                ids[i] = rank
                pair[gone] = pair[i] = -1
                changed = []
                if not first[stop]:
                    before[stop] = i
                    changed.append((i, rank_of(data[i : end[stop]])))
                if not first[i]:
                    left = before[i]
                    changed.append((left, rank_of(data[left:stop])))
                for j, new in changed:
                    if new is None:
                        pair[j] = -1
                        continue
                    pair[j] = new
                    if new < lowest:
                        lowest = new
                    waiting = buckets.get(new)
                    if waiting is None:
                        queue.open(new, [j])
                    else:
                        heappush(waiting, j)
            if not bucket:
                queue.close(rank)
        out, i = [], 0
        while i < n:
            own = [ids[i]]
            i = end[i]
            while not first[i]:
                own.append(ids[i])
                i = end[i]
            out.append(own)
        return out

    def encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        """Ids of each chunk, every pre-token encoded separately."""
        split = [self.split.findall(c) for c in chunks]
        new = {p: p.encode() for p in set().union(*split)}
        ids = {p: [self.ranks[b]] for p, b in new.items() if b in self.ranks}
        longer = [p for p in new if p not in ids]
        ids.update(zip(longer, self.merged([new[p] for p in longer])))
        return [ids[row[0]] if len(row) == 1 else [i for p in row for i in ids[p]] for row in split]

    def decode(self, ids: np.ndarray) -> bytes:
        return gathered(self.token_bytes, self.token_start, self.token_length, ids).tobytes()


class ChunkIds:
    """Ids of whole texts (little-endian unsigned 32-bit) from an encoder of short chunks.

    Words repeat: each batch encodes a distinct chunk once, and the first ``KNOWN_CHUNKS``
    short ones, which include the frequent words, are remembered.  A worker keeps them while it
    lives, so they stand in flat arrays, which take a quarter of a dict's memory.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], list[list[int]]]) -> None:
        self.encode_chunks = encode_chunks
        self.known = pa.array([], pa.string())
        self.ids = np.zeros(0, np.uint32)  # of all known chunks, end to end
        self.ends = np.zeros(1, np.int64)  # of each chunk's ids, after a 0
        self.hashes = np.zeros(0, np.uint64)  # ascending
        self.places = np.zeros(0, np.uint32)  # in ``known``, of each hash

    def places_of(self, chunks: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Where each chunk is in ``known``, or -1."""
        at = np.searchsorted(self.hashes, hashes)
        rows = np.flatnonzero(at < len(self.hashes))
        rows = rows[self.hashes[at[rows]] == hashes[rows]]
        places = self.places[at[rows]]
        same = pc.equal(self.known.take(pa.array(places)), chunks.take(pa.array(rows))).to_numpy(zero_copy_only=False)
        found = np.full(len(chunks), -1)
        found[rows[same]] = places[same]
        return found

    def encoded(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks, end to end, and the number of each."""
        ids, length = array("I"), array("q")
        for start in range(0, len(chunks), GROUP_CHUNKS):
            for found in self.encode_chunks(chunks.slice(start, GROUP_CHUNKS).to_pylist()):
                ids.extend(found)
                length.append(len(found))
        return np.frombuffer(ids, np.uint32), np.frombuffer(length, np.int64)

    def of_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array with the ids of all ``chunks`` (distinct), and where each one's begin and how many they are."""
        is_short = pc.less_equal(pc.utf8_length(chunks), KNOWN_LENGTH).to_numpy(zero_copy_only=False)
        short = np.flatnonzero(is_short)
        words = chunks.take(pa.array(short))
        hashes = text_hashes(words)
        places = np.full(len(chunks), -1)
        places[short] = self.places_of(words, hashes)
        fresh = places[short] < 0
        new = np.append(short[fresh], np.flatnonzero(~is_short))
        places[new] = len(self.known) + np.arange(len(new))
        new_ids, new_length = self.encoded(chunks.take(pa.array(new)))
        ids = np.append(self.ids, new_ids)
        ends = np.append(self.ends, self.ends[-1] + np.cumsum(new_length))
        if len(self.known) < KNOWN_CHUNKS:
            self.remember(words.filter(pa.array(fresh)), hashes[fresh], ids, ends)
        return ids, ends[places], ends[places + 1] - ends[places]

    def remember(self, chunks: pa.Array, hashes: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> None:
        """Add new chunks, whose ids follow the known ones in ``ids``."""
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.places = np.insert(self.places, at, order + len(self.known))
        self.known = pa.concat_arrays([self.known, chunks])
        self.ends = ends[: len(self.known) + 1].copy()
        self.ids = ids[: self.ends[-1]].copy()

    def of_texts(self, chunks: pa.Array, at: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Ids of texts that are the ``chunks`` numbered ``at``, end to end; ``ends``: of each text in ``at``, after a 0."""
        ids, start, length = self.of_chunks(chunks)
        all_ids = gathered(ids, start, length, at)
        ends = np.append(0, np.cumsum(length[at]))[ends]
        return [all_ids[i:j].tobytes() for i, j in zip(ends[:-1], ends[1:])]

    def __call__(self, column: pa.Array) -> list[bytes]:
        """Ids of each text; null reads as empty."""
        column = column.cast(pa.string()).fill_null("")
        loose = pc.match_substring_regex(column, LOOSE_SPACE).to_numpy(zero_copy_only=False)
        out: list[bytes] = [b""] * len(column)
        if loose.any():
            rows = np.flatnonzero(loose)
            cut = [pa.array(CUT.split(column[int(row)].as_py()), pa.string()) for row in rows]
            coded = pa.concat_arrays(cut).dictionary_encode()
            ends = np.append(0, np.cumsum([len(c) for c in cut]))
            for row, ids in zip(rows, self.of_texts(coded.dictionary, coded.indices.to_numpy(), ends)):
                out[row] = ids
        if not loose.all():
            parts = pc.split_pattern(column.filter(pa.array(~loose)), " ")
            ends = parts.offsets.to_numpy()
            ends = ends - ends[0]
            coded = parts.flatten().dictionary_encode()
            at = coded.indices.to_numpy().astype(np.int64)
            # The first word of a text has no space before it.
            first = coded.dictionary.take(pa.array(at[ends[:-1]])).dictionary_encode()
            at[ends[:-1]] = len(coded.dictionary) + first.indices.to_numpy()
            spaced = pc.binary_join_element_wise("", coded.dictionary, " ")
            for row, ids in zip(np.flatnonzero(~loose), self.of_texts(pa.concat_arrays([spaced, first.dictionary]), at, ends)):
                out[row] = ids
        return out


@lru_cache(maxsize=2)
def _encoder(rank_lines: bytes) -> tuple[BytePairs, ChunkIds]:
    """One per worker process and vocabulary."""
    pairs = BytePairs({base64.b64decode(t): int(i) for t, i in map(bytes.split, rank_lines.splitlines())})
    return pairs, ChunkIds(pairs.encode_chunks)


def encode_and_decode(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` (binary) of each text.

    ``rank_file`` lists the vocabulary as base64 tokens and ranks; the driver reads it (about a
    megabyte) and sends it with the tasks.  A null or empty text has no ids and decodes to
    nothing; repeated rows are encoded each; every text is encoded whole.
    """
    with open(rank_file, "rb") as f:
        rank_lines = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, ids_of = _encoder(rank_lines)
        for batch in slices(batches, "text", SLICE_BYTES):
            ids = ids_of(batch.column(1))
            decoded = [pairs.decode(np.frombuffer(i, "<u4")) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"]
            )

    rows = docs.select("doc_id", docs[text].alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")
