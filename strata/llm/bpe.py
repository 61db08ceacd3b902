"""Byte-level BPE: encode by speculation, verify adjacent pairs, merge only what fails.

The merge procedure of BPE is sequential within a word.  Most words, though,
come out the same when the longest known token is taken greedily from the
left.  So the encoder

1. cuts the texts of a slice into pre-tokens with array operations and keeps
   each distinct one once,
2. *speculates*: all of them are matched greedily against the token
   trie, one byte of every word per step,
3. *verifies*: a token sequence is what merging would give exactly when no
   merge crosses any of its inner borders, which is checked for all distinct
   adjacent pairs at once,
4. merges exactly only the words with a failing border.

Decoding concatenates the bytes of the tokens.
"""

from __future__ import annotations

import functools
import hashlib
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strata.llm.arrays import binary_array, flat_bytes, slices
from strata.llm.intmap import IntMap
from strata.llm.store import schema as schema_of
from strata.llm.trie import Trie

NEVER = np.int64(1) << 60

LETTER, NUMBER, WHITE, OTHER, EDGE = 0, 1, 2, 3, 4
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
               0x3000]
# English endings that are pre-tokens of their own after an apostrophe.
ENDINGS = ["s", "t", "m", "d", "re", "ve", "ll"]


@functools.cache
def _classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = WHITE
    return table


def pretokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which pre-tokens start, and how many lie before each text (one entry more than texts).

    A pre-token is a run of letters, of digits or of other characters, each
    with one space before it if there is one, or a run of white space less the
    character that belongs to what follows.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    kind = _classes()[points]
    first = np.zeros(len(points) + 1, dtype=bool)
    first[np.searchsorted(lead, offsets)] = True
    before, after = np.empty_like(kind), np.empty_like(kind)
    before[0], before[1:] = EDGE, kind[:-1]
    before[first[:-1]] = EDGE
    after[-1], after[:-1] = EDGE, kind[1:]
    after[first[1:]] = EDGE
    white = kind == WHITE
    gives = white & (after != WHITE) & (after != EDGE)  # the last white character before something else
    start = (kind != before) | gives
    joined = np.flatnonzero(gives & (points == 0x20)) + 1
    start[joined] = False
    quote = np.flatnonzero((points == 0x27) & start & (after == LETTER))
    for ending in ENDINGS:
        at = quote[quote + len(ending) < len(points)]
        for k, letter in enumerate(ending, 1):
            at = at[(points[at + k] == ord(letter)) & ~first[at + k]]
        start[at + 1] = False
        behind = at + len(ending) + 1
        behind = behind[behind < len(points)]
        start[behind[kind[behind] == LETTER]] = True
    starts = lead[start]
    return starts, np.searchsorted(starts, offsets)


class Encoder:
    """Encodes and decodes with a byte-level BPE vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(printable)]
        # Vocabulary files write each byte as one visible character.
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        vocab = spec["model"]["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * self.size
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(byte_of[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        # Order of creation: bytes first, then merges in their order of priority.
        single = {byte_of[t]: i for t, i in vocab.items() if len(t) == 1}
        self.byte_id = np.array([single[b] for b in range(256)], np.int64)
        self.born = np.full(self.size, -1, np.int64)
        self.left, self.right = np.full(self.size, -1, np.int64), np.full(self.size, -1, np.int64)
        keys, made = np.empty(len(merges), np.int64), np.empty(len(merges), np.int64)
        for rank, (a, b) in enumerate(merges):
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            keys[rank], made[rank] = left * self.size + right, rank
            if self.born[whole] < 0:
                self.born[whole], self.left[whole], self.right[whole] = rank, left, right
        self.rank = IntMap(keys, made, int(NEVER))
        self.whole = np.fromiter((vocab[a + b] for a, b in merges), np.int64, len(merges))
        ordinary = [i for i, b in enumerate(self.bytes_of) if b and i not in self.special.values()]
        self.trie = Trie([self.bytes_of[i] for i in ordinary], ordinary)
        self.token_bytes = pa.array(self.bytes_of, pa.large_binary())

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Priority of merging a and b; NEVER where there is no such merge."""
        return self.rank.get(a * self.size + b)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """True where merging the bytes of tokens a and b never joins across their border.

        Going back in time, the later-made of the two tokens at the border is
        replaced by its part at the border.  A merge across happens when its
        priority comes before the merge that ended either token's own life.
        """
        good = np.ones(len(a), dtype=bool)
        rows, a, b = np.arange(len(a)), a.astype(np.int64), b.astype(np.int64)
        end_a, end_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(rows):
            across = self._rank(a, b)
            bad = (across < end_a) & (across <= end_b) & (across < NEVER)
            good[rows[bad]] = False
            go = ~bad & ((self.born[a] >= 0) | (self.born[b] >= 0))
            rows, a, b, end_a, end_b = rows[go], a[go], b[go], end_a[go], end_b[go]
            back_a = self.born[a] > self.born[b]
            end_a, a = np.where(back_a, self.born[a], end_a), np.where(back_a, self.right[a], a)
            # b is unchanged where a went back, so its own creation time still tells.
            end_b, b = np.where(back_a, end_b, self.born[b]), np.where(back_a, b, self.left[b])
        return good

    def merge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The exact merge procedure for words ``data[offsets[i]:offsets[i + 1]]``: one merge in each word per step.

        Returns word and id of every token, in order.
        """
        ids = self.byte_id[data]
        word = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        done = []

        def ranks(at):
            inside = word[at] == word[at + 1]
            return np.where(inside, self._rank(ids[at], ids[at + 1]), NEVER)

        rank = np.append(ranks(np.arange(len(ids) - 1)), NEVER)
        while len(ids):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(ids))))
            over = best == NEVER
            done.append((word[over], ids[over]))
            at = np.flatnonzero((rank == best) & ~over)
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])] if len(at) else at
            ids[at] = self.whole[rank[at]]
            over[at + 1] = True
            place = np.cumsum(~over) - 1
            ids, word, rank = ids[~over], word[~over], rank[~over]
            changed = np.concatenate((place[at], place[at] - 1))
            changed = changed[(changed >= 0) & (changed < len(ids) - 1)]
            rank[changed] = ranks(changed)
            if len(rank):
                rank[-1] = NEVER
        word, ids = map(np.concatenate, zip(*done)) if done else (word, ids)
        order = np.argsort(word, kind="stable")
        return word[order], ids[order]

    def encode_words(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct pre-tokens, end to end, and the offsets of each."""
        _, buffer_offsets, data = values.buffers()
        data = np.frombuffer(data, np.uint8)
        offsets = np.frombuffer(buffer_offsets, np.int64)[values.offset:values.offset + len(values) + 1]
        word, ids = self.trie.longest_matches(data, offsets)
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(ids[inner] * self.size + ids[inner + 1], return_inverse=True)
        failed = np.zeros(len(values), dtype=bool)
        failed[word[inner[~self.compatible(pairs // self.size, pairs % self.size)[which]]]] = True
        if failed.any():
            again = np.flatnonzero(failed)
            part, cuts = gather(data, offsets[again], offsets[again + 1], np.arange(len(again) + 1))
            exact_word, exact = self.merge(part, cuts)
            right = ~failed[word]
            word, ids = np.concatenate((word[right], again[exact_word])), np.concatenate((ids[right], exact))
            order = np.argsort(word, kind="stable")
            word, ids = word[order], ids[order]
        return ids.astype(np.int32), np.searchsorted(word, np.arange(len(values) + 1))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (null: none), end to end, and the offsets of each text."""
        texts = pc.fill_null(texts, "")
        special = [t for t in self.special if pc.any(pc.match_substring(texts, t)).as_py()]
        if special:
            return self._encode_around(texts, special)
        data, offsets = flat_bytes(texts)
        starts, bounds = pretokens(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        encoded = binary_array(data, np.append(starts, len(data))).dictionary_encode()
        ids, cuts = self.encode_words(encoded.dictionary)
        slot = encoded.indices.to_numpy(zero_copy_only=False)
        return gather(ids, cuts[slot], cuts[slot + 1], bounds)

    def _encode_around(self, texts: pa.Array, special: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Texts that spell out a special token: what lies between is encoded as texts of their own."""
        import re

        pattern = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        parts = [pattern.split(t) for t in texts.to_pylist()]
        ids, cuts = self.encode(pa.array([p for x in parts for p in x[::2]], pa.large_string()))
        out, sizes, k = [], [], 0
        for x in parts:
            n = 0
            for i, p in enumerate(x):
                piece = np.array([self.special[p]], np.int32) if i % 2 else ids[cuts[k]:cuts[k + 1]]
                k += 1 - i % 2
                out.append(piece)
                n += len(piece)
            sizes.append(n)
        return np.concatenate(out), np.concatenate(([0], np.cumsum(sizes)))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts, end to end, and the offsets of each text."""
        return spelled(self.token_bytes, ids, bounds)


def gather(values: np.ndarray, starts: np.ndarray, stops: np.ndarray, bounds: np.ndarray):
    """``values[starts[i]:stops[i]]`` end to end, and the offsets of the groups that ``bounds`` makes of the ranges."""
    sizes = stops - starts
    cuts = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(cuts[-1]) + np.repeat(starts - cuts[:-1], sizes)
    return values[at], cuts[bounds]


def spelled(table: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table's values for all ids, end to end, and the byte offsets that belong to ``bounds``."""
    if not len(ids):
        return np.zeros(0, np.uint8), np.zeros(len(bounds), np.int64)
    taken = table.take(pa.array(ids))
    _, offsets, data = taken.buffers()
    return np.frombuffer(data, np.uint8), np.frombuffer(offsets, np.int64)[bounds]


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder per worker process and vocabulary file."""
    return Encoder(path)


def encode(docs: DataFrame, vocabulary: str, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``ids``, the token ids of each text (null or empty: no ids).

    ``vocabulary`` is a vocabulary file that every executor can open.  A
    special token spelled out in a text gets its own id.  Nothing is added,
    cut off or padded.
    """
    schema = schema_of(docs, keep, "ids array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(vocabulary)
        for batch in slices(batches, text):
            ids, bounds = model.encode(batch[text])
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), lists], [*keep, "ids"])

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)


def round_trip(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document, the number of tokens and digests of the ids and of the text decoded from them.

    ``ids_sha256`` covers the decimal ids joined by commas, ``decoded_sha256``
    the decoded text in UTF-8; both are of nothing for a null or empty text.
    """
    schema = schema_of(docs, [id_col], "n_tokens long, ids_sha256 string, decoded_sha256 string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(vocabulary)
        decimal = pa.array([b"%d," % i for i in range(model.size)], pa.large_binary())

        def digests(data, cuts, less=0):
            view = memoryview(np.ascontiguousarray(data))
            return [hashlib.sha256(view[a:max(a, b - less)]).hexdigest() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

        for batch in slices(batches, text):
            ids, bounds = model.encode(batch[text])
            yield pa.RecordBatch.from_arrays(
                [batch[id_col], pa.array(np.diff(bounds), pa.int64()), pa.array(digests(*spelled(decimal, ids, bounds), 1)),
                 pa.array(digests(*model.decode(ids, bounds)))], schema.names)

    return docs.select(id_col, text).mapInArrow(run, schema)
