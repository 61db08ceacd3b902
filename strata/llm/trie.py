"""A vocabulary trie that moves many words forward at once.

Children are found in one hash map from (node, byte), so that the trie of a
50,000-token vocabulary takes a few megabytes and one step of a million words
is one vectorised lookup.
"""

from __future__ import annotations

import numpy as np

from strata.llm.intmap import IntMap


class Trie:
    """Trie over byte strings; ``values[k]`` is what a match of ``entries[k]`` yields."""

    def __init__(self, entries: list[bytes], values: list[int]):
        children: dict[int, int] = {}
        value = [-1]
        for entry, v in zip(entries, values):
            node = 0
            for byte in entry:
                key = node * 256 + byte
                node = children.get(key, 0)
                if not node:
                    node = children[key] = len(value)
                    value.append(-1)
            value[node] = v
        self.children = IntMap(np.fromiter(children.keys(), np.int64, len(children)),
                               np.fromiter(children.values(), np.int64, len(children)), 0)
        self.value = np.array(value, np.int64)

    def step(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The child of each node for each byte, 0 where there is none."""
        return self.children.get(node * 256 + byte)

    def longest_matches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest match of every word ``data[offsets[i]:offsets[i + 1]]``, all single bytes being entries.

        Returns the word and the value of each match, in order.
        """
        words, found, places = [], [], []
        word = np.flatnonzero(offsets[:-1] < offsets[1:])
        start, stop = offsets[:-1][word].astype(np.int64), offsets[1:][word].astype(np.int64)
        while len(word):
            node, best, end = np.zeros(len(word), np.int64), np.full(len(word), -1, np.int64), start + 1
            live, at = np.arange(len(word)), start.copy()
            while len(live):
                node_live = self.step(node[live], data[at[live]])
                node[live] = node_live
                at[live] += 1
                hit = self.value[node_live] >= 0
                best[live[hit]] = self.value[node_live[hit]]
                end[live[hit]] = at[live[hit]]
                live = live[(node_live > 0) & (at[live] < stop[live])]
            words.append(word)
            found.append(best)
            places.append(start)
            more = end < stop
            word, start, stop = word[more], end[more], stop[more]
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        order = np.argsort(np.concatenate(places), kind="stable")
        return np.concatenate(words)[order], np.concatenate(found)[order]
