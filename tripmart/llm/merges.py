"""Folding ranked byte-pair merges over many distinct words at once.

A word starts as one token for each byte. Again and again, the adjacent pair of
lowest rank, the leftmost on ties, becomes one token, until no pair has a rank.
"""

from __future__ import annotations

import heapq

import numpy as np

NONE = np.int64(1 << 60)
#: Longer words go through a heap one by one: n log n steps instead of n squared.
LONG = 200


class Merges:
    """Merge rules: the pair ``(left[i], right[i])`` becomes ``result[i]``, rules of smaller ``rank`` first."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, result: np.ndarray):
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        self.result = np.zeros(int(rank.max()) + 1, np.int64)
        self.result[rank] = result
        self.tables = []  # pairs that share a slot go on to the next table
        rank, bits, factor = rank.astype(np.int64), 20, 0x9E3779B97F4A7C15
        while len(keys):
            slots = (keys * np.uint64(factor)) >> np.uint64(64 - bits)
            held_keys, held_ranks = np.full(1 << bits, ~np.uint64(0)), np.full(1 << bits, NONE)
            held_keys[slots] = keys
            placed = held_keys[slots] == keys
            held_ranks[slots[placed]] = rank[placed]
            self.tables.append((np.uint64(factor), np.uint64(64 - bits), held_keys, held_ranks))
            keys, rank = keys[~placed], rank[~placed]
            bits, factor = max(10, bits - 2), factor * 0xD1342543DE82EF95 % (1 << 64) | 1

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``NONE`` for pairs without a rule."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        out = np.full(len(keys), NONE)
        for factor, shift, held_keys, held_ranks in self.tables:
            slots = (keys * factor) >> shift
            hit = held_keys[slots] == keys
            out[hit] = held_ranks[slots[hit]]
        return out

    def fold(self, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Folds words of ``lengths`` tokens each, which follow each other in ``tokens``.

        Returns the merged tokens of all words, and each word's number of them.
        """
        word = np.repeat(np.arange(len(lengths)), lengths)
        long = lengths[word] > LONG
        done = []
        for i in np.flatnonzero(lengths > LONG):
            merged = self._fold_long(tokens[word == i].tolist())
            done.append((np.full(len(merged), i), np.array(merged, np.int64)))
        tokens, word = tokens[~long].astype(np.int64), word[~long]
        rank = np.append(np.where(word[1:] == word[:-1], self.ranks(tokens[:-1], tokens[1:]), NONE), NONE)[: len(word)]
        while len(tokens):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            over = best == NONE
            done.append((word[over], tokens[over]))
            at = np.flatnonzero((rank == best) & ~over)
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])[: len(at)]]
            tokens[at] = self.result[rank[at]]
            stays = ~over
            stays[at + 1] = False
            moved = np.cumsum(stays)[at] - 1
            tokens, word, rank = tokens[stays], word[stays], rank[stays]
            touched = np.concatenate([moved, moved[moved > 0] - 1])
            inner = touched[touched + 1 < len(word)]
            rank[touched] = NONE
            inner = inner[word[inner] == word[inner + 1]]
            rank[inner] = self.ranks(tokens[inner], tokens[inner + 1])
        if not done:
            return tokens, lengths
        word, tokens = (np.concatenate(x) for x in zip(*done))
        return tokens[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))

    def _fold_long(self, parts: list[int]) -> list[int]:
        """One word, by a heap of pairs over a linked list of tokens."""
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        one = lambda a, b: int(self.ranks(np.array([a]), np.array([b]))[0])
        known: dict[tuple[int, int], int] = {}

        def pair(i: int) -> None:
            if i >= 0 and after[i] < end:
                key = parts[i], parts[after[i]]
                if (r := known.get(key)) is None:
                    r = known[key] = one(*key)
                if r != NONE:
                    heapq.heappush(heap, (r, i, *key))

        heap: list[tuple] = []
        for i in range(end - 1):
            pair(i)
        while heap:
            r, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= end or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = int(self.result[r]), -1, after[j]
            if after[j] < end:
                before[after[j]] = i
            pair(before[i])
            pair(i)
        return [p for p in parts if p >= 0]
