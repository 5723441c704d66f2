"""Byte-pair encoding by a segment tree over the ranks of adjacent pairs.

The root of a word's tree holds its leftmost lowest-ranked merge; a merge changes three leaves and
their ancestors.  Words of a batch are encoded together: each step merges once in every word that
still has a mergeable pair.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from miseplace.llm.texts import blocks

ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
_NONE = np.int64(1 << 62)
#: Up to so many words of a size are merged one by one.
FEW = 16
#: Characters beyond Latin letters, usual punctuation, Cyrillic letters and common Han characters.
UNUSUAL = regex.compile("[^\0-\u02ff\u0410-\u044f\u1e00-\u1eff\u2010-\u2027\u2030-\u205e\u20ac\u2122\u3001\u3002\u4e00-\u9fa5]")


def byte_letters() -> list[str]:
    """The printable letter for each byte value: itself where printable, else the next one from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordBpe:
    """A tokenizer file with word-end marks: encodes texts to ids and decodes ids to text."""

    def __init__(self, path: str, cache_size: int = 100_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.end = spec["model"]["end_of_word_suffix"]
        self.names = {i: token for token, i in vocab.items()}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.names |= {i: token for token, i in self.special.items()}
        self.words = regex.compile(next(x["pattern"]["Regex"] for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        letters = byte_letters()
        self.inner = np.array([vocab[x] for x in letters])
        self.final = np.array([vocab[x + self.end] for x in letters])
        pairs = np.array([(vocab[a] << 32 | vocab[b], vocab[a + b if not a.endswith(self.end) else a + b]) for a, b in spec["model"]["merges"]], np.int64)
        order = np.argsort(pairs[:, 0], kind="stable")
        self.pairs, self.merged, self.ranks = pairs[order, 0], pairs[:, 1], order
        self.digits = {i: str(i) for i in self.names}
        self.forget()
        self.cache_size = cache_size
        self.rank_of: dict[int, int] | None = None
        self.path, self.bytes_of = path, {x: i for i, x in enumerate(letters)}

    @functools.cached_property
    def plain(self) -> Tokenizer:
        """The file in its own library, loaded only for texts that need it."""
        return Tokenizer.from_file(self.path)

    def forget(self) -> None:
        """Empty the cache of words."""
        self.ids, self.tokens = {w: str(i) for w, i in self.special.items()}, {w: w for w in self.special}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at], _NONE)

    def learn(self, words: set[str]) -> None:
        """Encode the words that the cache lacks: ids as text, and the tokens they decode to."""
        if len(self.ids) > self.cache_size:
            self.forget()
        new = [w for w in words if w not in self.ids]
        raw = [w.encode() for w in new]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        for bits in range(int(lengths.max(initial=0)).bit_length() + 1):
            group = np.flatnonzero((lengths > (1 << bits) // 2) & (lengths <= 1 << bits))
            step = max(1, (1 << 20) >> bits)
            for k in range(0, len(group), step):
                part = group[k : k + step].tolist()
                merge = self._merge if len(part) > FEW else self._merge_each
                ids, ends = merge([raw[i] for i in part], 1 << bits)
                digits, names = list(map(self.digits.__getitem__, ids)), list(map(self.names.__getitem__, ids))
                start = 0
                for i, end in zip(part, ends):
                    self.ids[new[i]] = " ".join(digits[start:end])
                    self.tokens[new[i]] = " ".join(names[start:end])
                    start = end

    def _merge(self, words: list[bytes], width: int) -> tuple[list[int], list[int]]:
        """Token ids of all words in a row, and where each word's ids end."""
        n, rows = len(words), np.arange(len(words))
        lengths = np.array([len(w) for w in words])
        inside = np.arange(width) < lengths[:, None]
        raw = np.zeros((n, width), np.int64)
        raw[inside] = np.frombuffer(b"".join(words), np.uint8)
        ids = np.where(inside, self.inner[raw], -1)
        ids[rows, lengths - 1] = self.final[raw[rows, lengths - 1]]
        after = np.tile(np.arange(1, width + 1), (n, 1))
        before = np.tile(np.arange(-1, width - 1), (n, 1))
        # Leaf i holds the rank of the pair that starts at symbol i, followed by i itself, so that ties go left.
        tree = np.full((n, 2 * width), _NONE)
        if width > 1:
            tree[:, width : 2 * width - 1] = self._leaf(ids[:, :-1], ids[:, 1:], np.arange(width - 1), width)
        size = width // 2
        while size:
            tree[:, size : 2 * size] = np.minimum(tree[:, 2 * size : 4 * size : 2], tree[:, 2 * size + 1 : 4 * size : 2])
            size //= 2
        live = np.flatnonzero(tree[:, 1] < _NONE) if width > 1 else rows[:0]
        while len(live):
            rank, at = np.divmod(tree[live, 1], width)
            gone = after[live, at]
            ids[live, at] = self.merged[rank]
            ids[live, gone] = -1
            then, prior = after[live, gone], before[live, at]
            after[live, at] = then
            ends = then < width
            before[live[ends], then[ends]] = at[ends]
            following = np.where(ends, ids[live, np.minimum(then, width - 1)], -1)
            preceding = np.where(prior >= 0, ids[live, np.maximum(prior, 0)], -1)
            self._update(tree, live, gone, np.full(len(live), _NONE), width)
            self._update(tree, live, at, self._leaf(ids[live, at], following, at, width), width)
            known = prior >= 0
            self._update(tree, live[known], prior[known], self._leaf(preceding[known], ids[live, at][known], prior[known], width), width)
            live = live[tree[live, 1] < _NONE]
        kept = ids >= 0
        return ids[kept].tolist(), np.cumsum(kept.sum(1)).tolist()

    def _merge_each(self, words: list[bytes], width: int) -> tuple[list[int], list[int]]:
        """The same for a few words, one after another, so that a very long one takes a short step a merge."""
        if self.rank_of is None:
            self.rank_of = dict(zip(self.pairs.tolist(), self.ranks.tolist()))
        out, ends, none = [], [], int(_NONE)
        inner, final, merged = self.inner.tolist(), self.final.tolist(), self.merged
        for word in words:
            n = len(word)
            ids = [*map(inner.__getitem__, word[:-1]), final[word[-1]]]
            after, before = list(range(1, n + 1)), list(range(-1, n - 1))
            leaf = lambda a, b: none if (rank := self.rank_of.get(ids[a] << 32 | ids[b])) is None else rank * width + a
            tree = [none] * width + [leaf(i, i + 1) for i in range(n - 1)] + [none] * (width - n + 1)
            for node in range(width - 1, 0, -1):
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

            def put(at: int, value: int) -> None:
                node = at + width
                tree[node] = value
                while node > 1:
                    node >>= 1
                    value = min(tree[2 * node], tree[2 * node + 1])
                    if tree[node] == value:
                        break
                    tree[node] = value

            while width > 1 and tree[1] < none:
                rank, at = divmod(tree[1], width)
                gone, prior = after[at], before[at]
                then = after[at] = after[gone]
                ids[at], ids[gone] = int(merged[rank]), -1
                put(gone, none)
                put(at, leaf(at, then) if then < n else none)
                if then < n:
                    before[then] = at
                if prior >= 0:
                    put(prior, leaf(prior, at))
            out += [i for i in ids if i >= 0]
            ends.append(len(out))
        return out, ends

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        rank = self._rank(left, right)
        return np.where(rank < _NONE, np.minimum(rank, _NONE // width - 1) * width + at, _NONE)

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, leaves: np.ndarray, values: np.ndarray, width: int) -> None:
        """Set a leaf in each row's tree and renew its ancestors."""
        node = leaves + width
        tree[rows, node] = values
        while width > 1:
            node >>= 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            width >>= 1

    def split(self, text: str) -> list[str]:
        """The words and special tokens of a text, normalised as the file says."""
        out: list[str] = []
        for part in self.specials.split(text):
            if part in self.special:
                out.append(part)
            elif UNUSUAL.search(part):
                # Whether these are letters can depend on the Unicode version, so the file's own library splits the text.
                pieces = self.plain.pre_tokenizer.pre_tokenize_str(self.plain.normalizer.normalize_str(part))
                out += [bytes(map(self.bytes_of.__getitem__, piece)).decode() for piece, _ in pieces]
            elif part:
                # A capital sigma becomes the plain small one, also at a word's end.
                out += self.words.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def encode(self, text: str) -> list[int]:
        words = self.split(text)
        self.learn({*words})
        return [int(i) for w in words for i in self.ids[w].split()]

    def decode(self, ids: Iterable[int]) -> str:
        """Tokens as the vocabulary writes them, parted by blanks."""
        return " ".join(self.names[i] for i in ids)


@functools.lru_cache(maxsize=1)
def _loaded(path: str) -> WordBpe:
    return WordBpe(path)


def _encode(path: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _loaded(path)
        for batch in blocks(batches):
            texts = [model.split(text or "") for text in batch.column("text").to_pylist()]
            model.learn(set().union(*texts))
            counts, digests = [], []
            for text in texts:
                ids, decoded = (" ".join(map(known.__getitem__, text)) for known in (model.ids, model.tokens))
                counts.append(ids.count(" ") + 1 if ids else 0)
                digests.append([hashlib.sha256(x.encode()).hexdigest() for x in (ids, decoded)])
            columns = [pa.array(counts, pa.int64()), *(pa.array([d[k] for d in digests], pa.string()) for k in (0, 1))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        model.forget()

    return run


def _ids(path: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _loaded(path)
        for batch in blocks(batches):
            texts = [model.split(text or "") for text in batch.column("text").to_pylist()]
            model.learn(set().union(*texts))
            ids = [np.array(" ".join(map(model.ids.__getitem__, text)).split(), np.int32) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])
        model.forget()

    return run


def encoded_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token ids of each document; NULL texts have none."""
    return docs.select("doc_id", "text").mapInArrow(_ids(path or tokenizer_file()), "doc_id long, ids array<int>")


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token count of each document, and SHA-256 digests of its ids and of the text decoded from them.

    NULL texts count as empty: no token, the digests of the empty string.
    """
    return docs.select("doc_id", "text").mapInArrow(_encode(path or tokenizer_file()), ENCODED)
