"""Token ids packed into training sequences of equal length, by best-fit decreasing.

Every task packs the documents it reads, so nothing is shuffled; a segment tree over capacities
finds the open sequence with the least room that a piece still fits.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from miseplace.llm.bpe import tokenizer_file
from miseplace.llm.texts import blocks

#: Splits text before byte-pair encoding, as the rank file expects.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PACKED = "ids binary, cu_seqlens array<int>, positions binary, doc_ids array<long>, doc_offsets array<int>, n_tokens int"
#: Ids gathered before they are packed, which bounds a task's memory.
_HELD = 4_000_000


class RankTokenizer:
    """Byte-pair encoding by a rank file, with ids as unsigned 16-bit values and a free id to end documents."""

    def __init__(self, path: str, cache_size: int = 1_000_000):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.end = max(ranks.values()) + 1
        if self.end >= 1 << 16:
            raise ValueError(f"{path}: ids don't fit 16 bits")
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.cache: dict[str, bytes] = {}
        self.cache_size = cache_size

    def _ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), np.uint16).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, then the end id.  Chunks between single blanks encode independently and are cached."""
        end = np.uint16(self.end).tobytes()
        if "  " in text:
            return np.frombuffer(self._ids(text) + end, np.uint16)
        if len(self.cache) > self.cache_size:
            self.cache.clear()
        first, *rest = text.split(" ")
        known = self.cache
        found = list(map(known.get, rest))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = known[rest[i]] = self._ids(" " + rest[i])
        return np.frombuffer(b"".join([self._ids(first), *found, end]), np.uint16)

    def decode(self, ids: Iterable[int]) -> str:
        return self.encoding.decode([i for i in ids if i != self.end])


class Capacities:
    """Open sequences by the room they have left; a segment tree finds the least room that suffices."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.open: list[list[int]] = [[] for _ in range(self.size)]
        self.tree = [False] * (2 * self.size)

    def _set(self, room: int) -> None:
        node = room + self.size
        self.tree[node] = bool(self.open[room])
        while node > 1:
            node >>= 1
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        if len(self.open[room]) == 1:
            self._set(room)

    def take(self, length: int) -> tuple[int, int] | None:
        """The sequence with the least room of at least ``length``, and that room."""
        node = length + self.size
        while not self.tree[node]:
            # Up until a subtree to the right remains.
            while node & 1:
                node >>= 1
            if node == 0:
                return None
            node += 1
            if node & (node - 1) == 0:
                return None
        while node < self.size:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.size
        found = self.open[room].pop()
        if not self.open[room]:
            self._set(room)
        return found, room


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pieces of each sequence, longest first into the tightest sequence that holds them."""
    out: list[list[int]] = []
    rooms = Capacities(capacity)
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        length = lengths[piece]
        target, room = rooms.take(length) or (len(out), capacity)
        if target == len(out):
            out.append([])
        out[target].append(piece)
        if room > length:
            rooms.add(room - length, target)
    return out


@functools.lru_cache(maxsize=1)
def _loaded(path: str) -> RankTokenizer:
    return RankTokenizer(path)


def _packed(texts: list[tuple[int, np.ndarray]], capacity: int, pad: int) -> pa.RecordBatch:
    pieces = [(doc, at, ids[at : at + capacity]) for doc, ids in texts for at in range(0, len(ids), capacity)]
    rows: dict[str, list] = {name.split()[0]: [] for name in PACKED.split(", ")}
    for chosen in best_fit([len(p[2]) for p in pieces], capacity):
        own = [pieces[i] for i in chosen]
        lengths = [len(p[2]) for p in own]
        total = sum(lengths)
        ids = np.full(capacity, pad, np.uint16)
        ids[:total] = np.concatenate([p[2] for p in own])
        rows["ids"].append(ids.tobytes())
        rows["cu_seqlens"].append([0, *np.cumsum(lengths).tolist()])
        rows["positions"].append(np.concatenate([np.arange(n, dtype=np.int32) for n in [*lengths, capacity - total]]).tobytes())
        rows["doc_ids"].append([p[0] for p in own])
        rows["doc_offsets"].append([p[1] for p in own])
        rows["n_tokens"].append(total)
    kinds = [pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(rows.values(), kinds)], list(rows))


def _pack(path: str, capacity: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _loaded(path)
        held: list[tuple[int, np.ndarray]] = []
        total = 0
        for batch in blocks(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                held.append((doc, tokenizer.encode(text or "")))
                total += len(held[-1][1])
            if total > _HELD:
                yield _packed(held, capacity, tokenizer.end)
                held, total = [], 0
        if held:
            yield _packed(held, capacity, tokenizer.end)

    return run


def packed_sequences(docs: DataFrame, path: str | None = None, capacity: int = 2048) -> DataFrame:
    """Documents as rows of an id matrix with ``capacity`` columns.

    Per row: ``ids`` (unsigned 16-bit, little-endian, padded with the end id), ``cu_seqlens`` (0 and
    the end of each segment), ``positions`` (32-bit, starting again at each segment), and the
    document and offset each segment comes from.  A document longer than a row continues in
    others, losing nothing.  NULL and empty texts consist of the end id alone.
    """
    return docs.select("doc_id", "text").mapInArrow(_pack(path or tokenizer_file(name="byte_bpe_multi_50k.tiktoken"), capacity), PACKED)


def write_packed(docs: DataFrame, folder: str, path: str | None = None, capacity: int = 2048) -> None:
    """Write the packed rows as Parquet files to a new folder."""
    packed_sequences(docs, path, capacity).write.parquet(folder)


def matrix(rows: Iterable[bytes], dtype: type = np.uint16) -> np.ndarray:
    """Rows of ``ids`` (or, with ``np.int32``, of ``positions``) as one matrix."""
    return np.stack([np.frombuffer(row, dtype) for row in rows])
