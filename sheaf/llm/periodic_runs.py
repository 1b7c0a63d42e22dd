"""Periodic runs in texts: the same words over and over, found through Lyndon words.

A run is a stretch of words that repeats with its smallest period and can't be extended.  Every
run contains a Lyndon word of its period's length that is the longest one starting at its place,
under one of two opposite orders of the words.  The groups that a linear-time suffix sorter forms
in its first phase give the length of that longest Lyndon word at every place, so two passes name
all candidates, and extending them as far as the text agrees with itself yields the runs.

Only stretches where groups of four words recur within a short distance can hold a run of four
periods or more.  They are found for many texts at once, and the rest of a text is left alone.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sheaf.llm.text_arrays import mixed, slices

SHORTEST = 6
PERIODS = 4
GRAM = 4
SLICE_BYTES = 1 << 20
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word starting at each place of ``codes`` (values 0 to k-1, each present).

    Places with the same longest Lyndon prefix so far form a group, and groups stand in the order
    of these prefixes.  From the highest group down, each member's prefix is appended to that of
    the nearest earlier place in a lower group, which moves into a new group right above its old
    one.  A place takes part once as a member, so the work is linear in the places.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    members: list[list[int] | None] = [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1)]
    group = array("i", codes.astype(np.int32).tobytes())
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    length, before, done = array("i", [1]) * n, array("i", [-1]) * n, bytearray(n)
    current = len(members) - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        members[current] = None
        for i in own:
            done[i] = 1
        appended: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and done[j]:
                j = before[j]
            before[i] = j
            if j >= 0:
                appended[j] = appended.get(j, 0) + 1
        moving: dict[tuple[int, int], list[int]] = {}
        for j, times in appended.items():
            moving.setdefault((times, group[j]), []).append(j)
        # The fewest copies come last, which puts them right above their old group.
        for times, old in sorted(moving, reverse=True):
            new = len(members)
            places = moving[times, old]
            members.append(places)
            higher = above[old]
            below.append(old)
            above.append(higher)
            above[old] = below[higher] = new
            for j in places:
                group[j] = new
                length[j] += times * length[own[0]]
        current = below[current]
    return np.frombuffer(length, np.int32)


def agreement(words: np.ndarray, a: int, b: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on (``a`` < ``b``)."""
    same, step = 0, 16
    while b + same < len(words):
        right = words[b + same : b + same + step]
        differ = np.flatnonzero(words[a + same : a + same + len(right)] != right)
        if len(differ):
            return same + int(differ[0])
        same += len(right)
        step *= 2
    return same


def runs_of(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``SHORTEST`` words and ``PERIODS`` periods or more, in order."""
    n = len(codes)
    codes = np.unique(codes, return_inverse=True)[1]
    backwards = codes[::-1]
    found = set()
    for ordered in (codes, codes.max(initial=0) - codes):
        period = lyndon_lengths(ordered)
        # A run of four periods has its Lyndon word at least three times in a row.
        at = np.arange(n)
        at = at[at + 2 * period.astype(np.int64) < n]
        at = at[(period[at] == period[at + period[at]]) & (period[at] == period[at + 2 * period[at]])]
        reached: dict[int, int] = {}
        for i, p in zip(at.tolist(), period[at].tolist()):
            if i + p <= reached.get(p, 0):
                continue
            end = i + p + agreement(codes, i, i + p)
            if end < i + 3 * p:
                continue
            start = i - agreement(backwards, n - i - p, n - i)
            reached[p] = end
            if end - start >= max(SHORTEST, PERIODS * p):
                found.add((start, end - start, p))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_stretches(codes: np.ndarray, row: np.ndarray) -> list[tuple[int, int]]:
    """Stretches [start, end) of words that together hold every run of ``runs_of``; none spans two rows.

    In a run of period q every four words recur q words on, all the way up to q + 3 words before
    its end.  Periods are taken together by powers of two.
    """
    n = len(codes) - GRAM + 1
    if n <= 0:
        return []
    gram = row[:n].astype(np.uint64)
    for k in range(GRAM):
        gram = mixed(gram * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n].astype(np.uint64))
    gram_inside = row[:n] == row[GRAM - 1 :]
    order = np.argsort(gram, kind="stable")
    again = np.flatnonzero(gram[order[:-1]] == gram[order[1:]])
    at, distance = order[again], order[again + 1] - order[again]
    kept = gram_inside[at]
    at, distance = at[kept], distance[kept]
    by_place = np.argsort(at)
    at, distance = at[by_place], distance[by_place]
    depth = np.zeros(len(codes) + 1, np.int32)
    longest = 1
    while len(at) and longest < 2 * distance.max():
        near = at[distance <= longest]
        shortest_period = longest // 2 + 1
        needed = max(SHORTEST, PERIODS * shortest_period) - shortest_period - GRAM + 1
        breaks = np.flatnonzero(np.diff(near) != 1) + 1
        starts, ends = np.append(0, breaks), np.append(breaks, len(near)) - 1
        if len(near):
            first, last = near[starts], near[ends] + 1
            long_enough = last - first >= needed
            np.add.at(depth, first[long_enough], 1)
            np.add.at(depth, np.minimum(last[long_enough] + longest + GRAM - 1, len(codes)), -1)
        longest *= 2
    inside = np.cumsum(depth[:-1]) > 0
    # A stretch ends where its row does.
    edge = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0) | np.append(np.diff(row, prepend=row[0]) != 0, False))
    return [(a, b) for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()) if inside[a]]


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of each text.

    ``runs`` lists (``start``, ``length``, ``period``) in words, numbered from 0, of every stretch of
    at least six words and four periods, by start and then period.  ``collapsed`` joins by one space
    the words that are left when each run keeps its first period only.  Words are what stands
    between white space; a null or empty text, or one of white space, has no run and an empty
    ``collapsed``; repeated rows are searched each, an empty table gives no rows, and other columns
    of ``docs`` play no part.  A text is searched whole, in one task.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            words = [t.split() for t in batch.column(1).cast(pa.binary()).fill_null(b"").to_pylist()]
            first = np.cumsum([0] + [len(w) for w in words])
            known: dict[bytes, int] = {}
            codes = np.fromiter((known.setdefault(w, len(known)) for own in words for w in own), np.int32, first[-1])
            runs: list[list[dict[str, int]]] = [[] for _ in words]
            for start, end in repetitive_stretches(codes, np.repeat(np.arange(len(words)), np.diff(first))):
                row = int(np.searchsorted(first, start, "right")) - 1
                runs[row] += [
                    {"start": start - int(first[row]) + s, "length": n, "period": p} for s, n, p in runs_of(codes[start:end])
                ]
            for row, own in enumerate(runs):
                if own:
                    keep = np.zeros(len(words[row]) + 1, np.int64)
                    for run in own:
                        keep[run["start"] + run["period"]] += 1
                        keep[run["start"] + run["length"]] -= 1
                    words[row] = [words[row][i] for i in np.flatnonzero(np.cumsum(keep[:-1]) == 0)]
            run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            collapsed = pa.array([b" ".join(own) for own in words], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(runs, run_type), collapsed], ["doc_id", "runs", "collapsed"]
            )

    rows = docs.select("doc_id", docs[text].alias("text"))
    return rows.mapInArrow(search, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")
