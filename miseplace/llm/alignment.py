"""Aligning the tokens that two tokenizers cut the same texts into.

Both tokenizers cover the same bytes, so places where tokens of both end split a text into groups, and
the tokens of a group are linked.  How many documents link two token ids tells which ids correspond.

Neither tokenizer joins a letter to a space that follows it, so a text is cut there into pieces that
are encoded by themselves, each different piece of a block once.  Flattened id lists with their parent
indices, running sums of token lengths and hash joins on end positions give the groups and links of
the pieces; documents add them up.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from miseplace.llm.bpe import byte_letters
from miseplace.llm.texts import blocks, flat, stored

#: Links of documents whose pairs are counted before they are shuffled.
PART_LINKS = 3_000_000
#: Pieces encoded by one call.
AT_ONCE = 20_000
_FIGURES = ["n_a", "n_b", "n_groups", "n_links"]
_FOUND = "part long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<int>, times array<long>, pairs array<long>, docs array<long>"
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
#: How byte-level tokenizers split a text before they merge.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Last two bytes of the white space characters beyond ASCII (and of some other ones).
_WIDE_SPACE = [(0xC2, 0x85), (0xC2, 0xA0), (0x9A, 0x80), *((0x80, x) for x in (*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF)), (0x81, 0x9F)]

Batches = Iterator[pa.RecordBatch]


def _binary(bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    """Byte strings that follow each other in ``data``."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(data)])


def _spread(counts: np.ndarray) -> np.ndarray:
    """The parent of each element of lists with so many elements."""
    return np.repeat(np.arange(len(counts)), counts)


class _Side:
    """One tokenizer: encodes pieces, and knows the bytes of its ids and their decimal spelling."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode, self.tokens = encode, pa.array(tokens, pa.large_binary())
        self.sizes = pc.binary_length(self.tokens).to_numpy()

    def ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flattened ids, and how many each piece has."""
        found, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for start in range(0, len(pieces), AT_ONCE):
            lists = self.encode(pieces[start : start + AT_ONCE])
            counts.append(np.fromiter(map(len, lists), np.int64, len(lists)))
            found.append(np.fromiter(itertools.chain.from_iterable(lists), np.int32, int(counts[-1].sum())))
        return np.concatenate(found), np.concatenate(counts)

    def spells(self, ids: np.ndarray, counts: np.ndarray, bounds: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Whether the tokens of each piece joined are the piece."""
        joined, at = flat(self.tokens.take(pa.array(ids)))
        cuts = at[np.concatenate(([0], np.cumsum(counts)))]
        same = np.diff(cuts) == np.diff(bounds)
        long = np.flatnonzero(same)
        size = np.diff(bounds)[long]
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        differ = joined[np.repeat(cuts[:-1][long], size) + inside] != data[np.repeat(bounds[:-1][long], size) + inside]
        same[np.repeat(long, size)[differ]] = False
        return same


def _byte_encoder(path: str, spelled: list[bytes], special: set[int]):
    """Encodes pieces by the tokenizer file at ``path``.

    Where ids follow the order of merges, tiktoken finds the same tokens faster.  It only gets pieces of
    characters below U+0300, which both libraries class alike.
    """
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True  # their strings in a text are ordinary text
    plain.no_truncation()
    plain.no_padding()
    with open(path, encoding="utf-8") as file:
        merges = json.load(file)["model"]["merges"]
    whole = (plain.token_to_id("".join(x) if isinstance(x, list) else x.replace(" ", "")) for x in merges)
    ordered = all(a < b for a, b in itertools.pairwise(whole))
    ranks = {x: i for i, x in enumerate(spelled) if i not in special}
    fast = Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}) if ordered else None

    def encode(pieces: list[str]) -> list[list[int]]:
        if fast is None:
            return [x.ids for x in plain.encode_batch_fast(pieces, add_special_tokens=False)]
        return [fast.encode_ordinary(x) if max(x) < "\u0300" else plain.encode(x, add_special_tokens=False).ids for x in pieces]

    return encode


@functools.lru_cache(maxsize=2)
def _sides(byte_path: str, piece_path: str) -> tuple[_Side, _Side, list[pa.Array]]:
    """Both tokenizers, and the decimal ids up to the larger vocabulary, before each mark of the written form."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import sentencepiece

    with open(byte_path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    vocabulary = spec["model"]["vocab"] | special
    values = {letter: i for i, letter in enumerate(byte_letters())}
    spelled = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        spelled[i] = token.encode() if token in special else bytes(values[x] for x in token)
    second = sentencepiece.SentencePieceProcessor(model_file=piece_path)
    names = [second.id_to_piece(i) for i in range(second.get_piece_size())]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError("tokens that go on after a space cannot be aligned piece by piece")
    pieces = [bytes([int(x[3:5], 16)]) if second.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
    space = [second.piece_to_id("▁")]
    sides = (
        _Side(_byte_encoder(byte_path, spelled, {*special.values()}), spelled),
        # The second tokenizer puts a space before a text itself, unless the text is empty.
        _Side(lambda texts: [ids or space for ids in second.encode([x[1:] for x in texts], num_threads=1)], pieces),
    )
    written = [pa.array([f"{i}{mark}".encode() for i in range(max(len(names), len(spelled)))], pa.large_binary()) for mark in ",|;"]
    return *sides, written


def _pieces(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts with a space before each, the pieces' bounds, and each text's first piece (n + 1 entries)."""
    spaced = pc.binary_join_element_wise(pa.scalar(" "), pc.fill_null(column, ""), "")
    data, bounds = flat(spaced)
    spaces = np.flatnonzero(data == 32)
    spaces = spaces[spaces > 1]
    before = data[spaces - 1]
    wide = np.zeros(65536, bool)
    wide[[a << 8 | b for a, b in _WIDE_SPACE]] = True
    spaces = spaces[(before > 32) & ~wide[data[spaces - 2].astype(np.int64) << 8 | before]]
    begins = np.zeros(len(data), bool)
    begins[spaces] = begins[bounds[:-1]] = True
    starts = np.flatnonzero(begins)
    return data, np.append(starts, len(data)), np.searchsorted(starts, bounds)


def _table(**columns: np.ndarray) -> pa.Table:
    return pa.table({name: pa.array(x) for name, x in columns.items()})


def _counted_ids(group: np.ndarray, ids: np.ndarray, held: np.ndarray, name: str) -> pa.Table:
    """Different ids of each group and how often it has them, so that a long group makes few links."""
    alone = held[group] == 1
    single = _table(**{"group": group[alone], name: ids[alone], f"n_{name}": np.ones(alone.sum(), np.int64)})
    many = _table(**{"group": group[~alone], name: ids[~alone]}).group_by(["group", name], use_threads=False)
    return pa.concat_tables([single, many.aggregate([([], "count_all")]).rename_columns(single.column_names)])


class _Words:
    """Figures, links and written groups of different pieces, in their order."""

    def __init__(self, words: pa.Array, byte_path: str, piece_path: str):
        first, second, written = _sides(byte_path, piece_path)
        data, bounds = flat(words)
        texts = words.cast(pa.large_string()).to_pylist()
        ids, counts, self.valid = [], [], np.ones(len(words), bool)
        for side in (first, second):
            own, n = side.ids(texts)
            self.valid &= side.spells(own, n, bounds, data)
            ids.append(own)
            counts.append(n)
        ends = []
        for k, side in enumerate((first, second)):
            keep = self.valid[_spread(counts[k])]
            ids[k], counts[k] = ids[k][keep], np.where(self.valid, counts[k], 0)
            parent = _spread(counts[k])
            sums = np.cumsum(side.sizes[ids[k]])
            before = np.concatenate(([0], sums))[np.cumsum(counts[k]) - counts[k]]
            ends.append(sums - before[parent] + bounds[parent])
        # Places where tokens of both sides end close a group.
        shared = _table(end=ends[0]).join(_table(end=ends[1]), "end", join_type="inner", use_threads=False)
        closes = np.sort(shared.column("end").to_numpy())
        group = [np.searchsorted(closes, x) for x in ends]
        held = [np.bincount(g, minlength=len(closes)) for g in group]
        word = np.searchsorted(bounds, closes - 1, "right") - 1
        self.figures = np.stack([*counts, np.bincount(word, minlength=len(words)), np.bincount(word, held[0] * held[1], len(words)).astype(np.int64)])
        sides = [_counted_ids(group[k], ids[k], held[k], name) for k, name in enumerate("ab")]
        links = sides[0].join(sides[1], "group", join_type="inner", use_threads=False)
        column = lambda name: links.column(name).to_numpy()
        self.links = _table(word=word[column("group")], pair=column("a").astype(np.int64) << 32 | column("b"), times=column("n_a") * column("n_b"))
        self.written = self._written(ids, group, held, word, written)

    def _written(self, ids, group, held, word, written) -> pa.Array:
        """Ids of both sides as ``a,a|b;a|b,b;`` for each piece."""
        total = len(ids[0]) + len(ids[1])
        order, mark = np.zeros(total, np.int64), np.zeros(total, np.int64)
        done = [np.concatenate(([0], np.cumsum(h))) for h in held]
        for k in (0, 1):
            last = np.zeros(len(ids[k]), bool)
            last[done[k][1:] - 1] = True
            place = np.arange(len(ids[k])) + done[1 - k][group[k] + k]
            order[place], mark[place] = ids[k], np.where(last, k + 1, 0)
        size = len(written[0])
        data, at = flat(pa.concat_arrays(written).take(pa.array(mark * size + order)))
        tokens = np.bincount(word, held[0] + held[1], len(self.valid)).astype(np.int64)
        return _binary(at[np.concatenate(([0], np.cumsum(tokens)))], data)


def _documents(batch: pa.RecordBatch, byte_path: str, piece_path: str) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    """Finished columns of the documents, and the pairs each links: how many, which, and how often."""
    n = batch.num_rows
    data, bounds, first = _pieces(batch.column("text"))
    coded = _binary(bounds, data).dictionary_encode()
    words, piece = _Words(coded.dictionary, byte_path, piece_path), coded.indices.to_numpy()
    doc = _spread(np.diff(first))
    filled = pc.fill_null(pc.greater(pc.binary_length(batch.column("text")), 0), False).to_numpy(zero_copy_only=False)
    filled &= np.bincount(doc, ~words.valid[piece], n) == 0
    piece, doc = piece[filled[doc]], doc[filled[doc]]
    figures = [np.bincount(doc, row[piece], n).astype(np.int64) for row in words.figures]
    text, at = flat(words.written.take(pa.array(piece)))
    at = at[np.searchsorted(doc, np.arange(n + 1))]
    digests = [hashlib.sha256(text[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
    held = _table(doc=doc, word=piece.astype(np.int64)).group_by(["doc", "word"], use_threads=False).aggregate([([], "count_all")])
    links = held.join(words.links, "word", join_type="inner", use_threads=False)
    links = links.append_column("all", pc.multiply(links.column("count_all"), links.column("times"))).select(["doc", "pair", "all"])
    links = links.group_by(["doc", "pair"], use_threads=False).aggregate([("all", "sum")])
    owner = links.column("doc").to_numpy()
    order = np.argsort(owner, kind="stable")
    found = [links.column(name).to_numpy()[order] for name in ("pair", "all_sum")]
    return [batch.column("doc_id"), *map(pa.array, figures), pa.array(digests)], np.bincount(owner, minlength=n), *found


def _aligned(byte_path: str, piece_path: str):
    """A row per document with its links as places in ``pairs``, and one row per part with its pairs and their document counts."""
    names = [x.split()[0] for x in _FOUND.split(", ")]

    def part_rows(part: int, held: list) -> Batches:
        pairs, place, docs = np.unique(np.concatenate([x[2] for x in held]), return_inverse=True, return_counts=True)
        start = 0
        for columns, counts, own, times in held:
            cuts = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
            links = pa.ListArray.from_arrays(cuts, pa.array(place[start : start + len(own)], pa.int32()))
            start += len(own)
            n = len(counts)
            lists = [links, pa.ListArray.from_arrays(cuts, pa.array(times, pa.int64())), *(pa.nulls(n, pa.list_(pa.int64())),) * 2]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, part)), *columns, *lists], names)
        whole = [pa.array([part]), *(pa.nulls(1, x.type) for x in (*columns, *lists[:2])), *(pa.array([x], pa.list_(pa.int64())) for x in (pairs, docs))]
        yield pa.RecordBatch.from_arrays(whole, names)

    def run(batches: Iterable[pa.RecordBatch]) -> Batches:
        part, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in blocks(batches):
            held.append(_documents(batch, byte_path, piece_path))
            size += len(held[-1][2])
            if size > PART_LINKS:
                yield from part_rows(part, held)
                part, held, size = part + 1, [], 0
        if held:
            yield from part_rows(part, held)

    return run


def _paths(folder: str | None) -> tuple[str, str]:
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _parts(docs: DataFrame, folder: str | None) -> DataFrame:
    return stored(docs.select("doc_id", "text").mapInArrow(_aligned(*_paths(folder)), _FOUND))


def _counted(parts: DataFrame) -> DataFrame:
    """Documents that link each pair of ids, and whether no other pair of its first id has more."""
    listed = parts.where("pairs IS NOT NULL").select(F.explode(F.arrays_zip("pairs", "docs")).alias("x"))
    counts = listed.groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.docs").alias("n_docs"))
    counts = stored(counts.select("pair", F.shiftright("pair", 32).alias("a"), "n_docs"))
    return counts.join(counts.groupBy("a").agg(F.max("n_docs").alias("most")), "a").select("pair", "a", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def token_pairs(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Which token ids of two tokenizers correspond: ``a``, ``b``, ``n_docs`` (documents that link them) and ``best``.

    ``best`` marks the pairs of an ``a`` that most documents hold, ties included.  Texts as in ``aligned_tokens``.
    """
    counted = _counted(_parts(docs, folder))
    return counted.select("a", F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "n_docs", "best")


def _rated(key, docs: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one part with what their links' counts add up to."""
    counts = counts.sort_by("place")
    many, best = counts.column("n_docs").to_numpy(), counts.column("best").to_numpy().astype(np.int64)
    docs = docs.combine_chunks()
    links, times = docs.column("links").combine_chunks(), docs.column("times").combine_chunks()
    place, times = links.flatten().to_numpy(), times.flatten().to_numpy()
    cuts = np.concatenate(([0], np.cumsum(links.value_lengths().to_numpy())))
    sums = [np.concatenate(([0], np.cumsum(x[place] * times))).astype(np.int64) for x in (best, many)] if len(place) else [np.zeros(1, np.int64)] * 2
    figures = [pa.array(np.diff(s[cuts])) for s in sums]
    return pa.Table.from_arrays([*(docs.column(x) for x in ("doc_id", *_FIGURES)), *figures, docs.column("groups_sha256")], [x.split()[0] for x in _ALIGNED.split(", ")])


def aligned_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per document its tokens, groups and links under two tokenizers, and how usual its links are.

    The byte-level tokenizer of ``folder`` encodes a space and the text, the sentence piece one the text.
    ``n_links`` counts linked tokens, ``count_sum`` adds up how many documents link the same ids, and
    ``n_best`` counts links that are their first id's most usual.  ``groups_sha256`` is the digest of the
    ids, written ``a1,a2|b1;a3|b2,b3``.  Texts that are NULL or empty, or that a tokenizer's tokens don't
    spell, have zeros and an empty digest.  Repeated rows count as documents of their own; texts of any
    length are aligned whole.
    """
    parts = _parts(docs, folder)
    places = parts.where("pairs IS NOT NULL").select("part", F.posexplode("pairs").alias("place", "pair"))
    counts = places.join(_counted(parts).select("pair", "n_docs", "best"), "pair").select(F.col("part").alias("of"), "place", "n_docs", "best")
    own = parts.where("pairs IS NULL").drop("pairs", "docs")
    return own.groupBy("part").cogroup(counts.groupBy("of")).applyInArrow(_rated, _ALIGNED)
