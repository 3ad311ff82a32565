"""Byte-level BPE encoding and decoding by a public vocabulary of merge ranks.

A text is split by a pattern and each match is encoded on its own: the
adjacent pair of lowest rank merges first, the leftmost of equal ones, until
no pair is in the vocabulary. The pairs wait in a rank queue: one bucket per
merge rank holds the positions of its pairs in a linked list of parts, and a
two-level bitmap of the filled buckets gives the next rank by find-first-set.
A merge only adds entries; those it made stale are skipped when popped. So a
match of n bytes takes about n steps however long it is, where rescanning for
the lowest pair takes n squared. Long matches have a queue each. Short ones
share one queue, so that a step merges the pairs of one rank in many matches
at once, in numpy.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cutwatch.llm.batches import pieces

#: Contractions, words, numbers and other runs with a leading blank, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

#: Encoded matches kept by a task; beyond that they are forgotten and gathered anew.
MATCHES_KEPT = 400_000
#: Matches from this many bytes on are encoded one by one, shorter ones together.
LONG_MATCH = 256
TEXTS_AT_ONCE = 8 << 20

RESULT = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, as read from a rank file, and the split pattern they were made for."""

    tokens: list[bytes]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read lines of ``<base64 bytes> <rank>``; ranks must run from 0 without gaps."""
        with open(path, "rb") as lines:
            ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
        return cls([ranks[k] for k in range(len(ranks))], pattern)

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens)}

    @cached_property
    def rank_bits(self) -> int:
        """Bits of a rank that count within one word of the bitmap, about half of them."""
        return (len(self.tokens).bit_length() + 1) // 2

    @cached_property
    def byte_pairs(self) -> list[int]:
        """Rank of each pair of single bytes, -1 if it is no token."""
        return [self.ranks.get(bytes(divmod(pair, 256)), -1) for pair in range(1 << 16)]

    @cached_property
    def split(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    @cached_property
    def _flat(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
        return np.frombuffer(b"".join(self.tokens), np.uint8), lengths, np.cumsum(lengths) - lengths

    def encode_match(self, match: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        ranks = self.ranks
        if match in ranks:
            return [ranks[match]]
        n, shift, low = len(match), self.rank_bits, (1 << self.rank_bits) - 1
        after, before = [*range(1, n + 1), n], [*range(-1, n)]
        pair = list(map(self.byte_pairs.__getitem__, map(int.__add__, map((256).__mul__, match), match[1:])))
        pair.append(-1)  # rank of the pair that starts at each part; -1 if none, or if the part is merged away
        buckets: dict[int, list[int]] = {}  # positions by rank, lowest first
        filled: dict[int, int] = {}  # bitmap of the filled buckets, by the ranks' high bits
        summary = 0  # bitmap of the non-zero words of ``filled``
        for at, rank in enumerate(pair):
            if rank >= 0:
                if rank in buckets:
                    buckets[rank].append(at)
                else:
                    buckets[rank] = [at]
                    high = rank >> shift
                    filled[high] = filled.get(high, 0) | 1 << (rank & low)
                    summary |= 1 << high
        while summary:
            high = (summary & -summary).bit_length() - 1
            word = filled[high]
            rank = high << shift | (word & -word).bit_length() - 1
            bucket = buckets[rank]
            at = heappop(bucket)
            if not bucket:
                del buckets[rank]
                filled[high] = word = word & (word - 1)
                if not word:
                    summary &= summary - 1
            if pair[at] != rank:
                continue  # stale: a neighbour has merged since
            gone = after[at]
            end = after[at] = after[gone]
            before[end] = at
            pair[gone] = pair[at] = -1
            for start, stop in ((at, after[end]), (before[at], end)):
                if start < 0 or start == at and end == n:
                    continue
                rank = pair[start] = ranks.get(match[start:stop], -1)
                if rank >= 0:
                    if rank in buckets:
                        heappush(buckets[rank], start)
                    else:
                        buckets[rank] = [start]
                        high = rank >> shift
                        filled[high] = filled.get(high, 0) | 1 << (rank & low)
                        summary |= 1 << high
        ids, at = [], 0
        while at < n:
            ids.append(ranks[match[at : after[at]]])
            at = after[at]
        return ids

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys ``left id * vocabulary size + right id`` of all pairs that make a token, and its rank."""
        found = {}
        for rank, token in enumerate(self.tokens):
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left * len(self.tokens) + right] = rank
        keys = np.array(sorted(found), np.int64)
        return keys, np.array([found[key] for key in keys.tolist()], np.int64)

    def encode_matches(self, matches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many short, non-empty matches, one after the other, and the number of ids of each.

        All matches share one rank queue. A step takes the bucket of the
        lowest rank and merges the leftmost of its pairs in every match; the
        others go back, as that merge may bring a lower rank in their match.
        """
        keys, key_ranks = self.merges
        single = np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int64)
        text = np.frombuffer(b"".join(matches), np.uint8)
        n, sizes = len(text), np.fromiter(map(len, matches), np.int64, len(matches))
        owner = np.repeat(np.arange(len(matches)), sizes)
        last = np.cumsum(sizes) - 1
        after, before = np.arange(1, n + 2), np.arange(-1, n)  # position n stands for none
        after[last], before[last - sizes + 1], after[n], before[n] = n, n, n, n
        token, pair = np.append(single[text], -1), np.full(n + 1, -1)
        shift, low = self.rank_bits, (1 << self.rank_bits) - 1
        buckets: dict[int, list[np.ndarray]] = {}
        filled: dict[int, int] = {}
        summary = 0

        def push(rank: int, at: np.ndarray) -> None:
            nonlocal summary
            if rank in buckets:
                buckets[rank].append(at)
            else:
                buckets[rank] = [at]
                filled[rank >> shift] = filled.get(rank >> shift, 0) | 1 << (rank & low)
                summary |= 1 << (rank >> shift)

        def rate(at: np.ndarray) -> None:
            right = after[at]
            key = token[at] * len(self.tokens) + token[right]
            slot = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            rank = np.where((keys[slot] == key) & (right < n), key_ranks[slot], -1)
            pair[at] = rank
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank, prepend=-1, append=-1)) if len(rank) else []
            for start, stop in zip(cuts[:-1], cuts[1:]):
                push(int(rank[start]), at[start:stop])

        if n:
            rate(np.arange(n))
        while summary:
            high = (summary & -summary).bit_length() - 1
            word = filled[high]
            rank = high << shift | (word & -word).bit_length() - 1
            waiting = buckets.pop(rank)
            filled[high] = word & (word - 1)
            if not filled[high]:
                summary &= summary - 1
            at = waiting[0] if len(waiting) == 1 else np.unique(np.concatenate(waiting))
            at = at[pair[at] == rank]  # the others are stale
            if not len(at):
                continue
            leftmost = np.diff(owner[at], prepend=-1) != 0
            if not leftmost.all():
                push(rank, at[~leftmost])
                at = at[leftmost]
            gone = after[at]
            after[at] = end = after[gone]
            before[end] = at
            before[n] = n
            token[at], token[gone], pair[gone] = rank, -1, -1
            left = before[at]
            rate(np.concatenate([at, left[left < n]]))
        kept = token[:n] >= 0
        return token[:n][kept], np.bincount(owner[kept], minlength=len(matches))

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ``ids`` stand for."""
        flat, lengths, starts = self._flat
        return flat[ranges(starts[ids], lengths[ids])]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Encoder:
    """Encodes texts, and remembers the ids of the matches it has met. A task has its own."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = defaultdict(lambda: len(self.numbers))
        self.starts = self.counts = self.ids = np.zeros(0, np.int64)

    def _learn(self, matches: list[bytes]) -> None:
        long = [k for k, match in enumerate(matches) if len(match) >= LONG_MATCH]
        ids, counts = self.vocabulary.encode_matches([match for match in matches if len(match) < LONG_MATCH])
        if long:
            alone = [self.vocabulary.encode_match(matches[k]) for k in long]
            places = np.setdiff1d(np.arange(len(matches)), long)
            starts, sizes = np.zeros(len(matches), np.int64), np.zeros(len(matches), np.int64)
            starts[places], sizes[places] = np.cumsum(counts) - counts, counts
            sizes[long] = [*map(len, alone)]
            starts[long] = len(ids) + np.cumsum(sizes[long]) - sizes[long]
            ids, counts = np.concatenate([ids, *alone]), sizes
        else:
            starts = np.cumsum(counts) - counts
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the ``len + 1`` offsets between texts."""
        if len(self.numbers) > MATCHES_KEPT:
            self.forget()
        known, split, number = len(self.numbers), self.vocabulary.split, self.numbers.__getitem__
        found = [np.fromiter(map(number, split.findall(text)), np.int32) for text in texts]
        if len(self.numbers) > known:
            self._learn([match.encode() for match in islice(self.numbers, known, None)])
        matches = np.concatenate([np.zeros(0, np.int32), *found])
        ends = np.concatenate([[0], np.cumsum(self.counts[matches])])
        return self.ids[ranges(self.starts[matches], self.counts[matches])], ends[np.cumsum([0, *map(len, found)])]


def encoded(encoder: Encoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each text; null counts as empty."""
    for piece in pieces(texts, TEXTS_AT_ONCE):
        ids, offsets = encoder.encode(piece.fill_null("").to_pylist())
        for start, stop in zip(offsets[:-1], offsets[1:]):
            yield ids[start:stop]


def default_vocabulary(folder: str | None = None) -> Vocabulary:
    """The 50,256-token vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return Vocabulary.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def encode_column(spark: SparkSession, vocabulary: Vocabulary, text: Column) -> Column:
    """Column ``array<int>`` with the token ids of ``text``; null counts as empty, and empty gives no ids."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for texts in batches:
            rows = [row.astype(np.int32) for row in encoded(encoder, texts)]
            offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *rows]))

    return ids(text)


def decode_column(spark: SparkSession, vocabulary: Vocabulary, ids: Column) -> Column:
    """Column ``binary`` with the bytes of an ``array<int>`` of ids; null counts as no ids."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decoded(rows: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(np.array(row.as_py() or [], np.int64)).tobytes() for row in rows], pa.binary())

    return decoded(ids)


def round_trip(spark: SparkSession, vocabulary: Vocabulary, text: Column) -> Column:
    """Encode ``text``, decode the ids, and give the digests of both.

    The column is ``struct<n_tokens long, ids_sha256 string, decoded_sha256
    string>``: the number of ids, the digest of the ids as little-endian
    unsigned 32-bit integers, and that of the decoded bytes, which equals the
    digest of the text. Null counts as empty. Nothing but the digests leaves
    the task, so a corpus can be checked without storing its ids.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for texts in batches:
            rows = [
                (len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(), hashlib.sha256(shared.value.decode(ids)).hexdigest())
                for ids in encoded(encoder, texts)
            ]
            yield pa.array([dict(zip(RESULT.names, row)) for row in rows], RESULT)

    return digests(text)
