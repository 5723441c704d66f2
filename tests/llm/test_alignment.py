"""Token alignment against a plain version that encodes whole texts, on made-up texts with odd rows."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import sentencepiece
from tokenizers import Tokenizer

from miseplace.llm import alignment
from miseplace.llm.bpe import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]


def tokens(text, first, second, spelled):
    """Ids and end positions of both sides, or nothing when the tokens don't spell the text."""
    whole = (" " + (text or "")).encode()
    a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
    b = second.encode(text) if text else []
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    sides = [[spelled[i] for i in a], [piece(i) for i in b]]
    if not text or any(b"".join(side) != whole for side in sides):
        return [], [], [], []
    ends = [list(accumulate(map(len, side))) for side in sides]
    return a, b, *ends


def groups(a, b, ends_a, ends_b):
    cuts, out, i, j = sorted({*ends_a} & {*ends_b}), [], 0, 0
    for cut in cuts:
        k, m = i, j
        while i < len(a) and ends_a[i] <= cut:
            i += 1
        while j < len(b) and ends_b[j] <= cut:
            j += 1
        out.append((a[k:i], b[m:j]))
    return out


def expected(rows):
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    values = {letter: i for i, letter in enumerate(byte_letters())}
    spelled = {i: bytes(values.get(x, 0) for x in token) for token, i in first.get_vocab().items()}
    found = [(i, *(t := tokens(text, first, second, spelled))[:2], groups(*t)) for i, text in rows]
    links = [Counter((x, y) for xs, ys in g for x in xs for y in ys) for *_, g in found]
    counts = Counter(pair for own in links for pair in own)
    most = {}
    for (x, _), n in counts.items():
        most[x] = max(most.get(x, 0), n)
    out = []
    for (i, a, b, g), own in zip(found, links):
        text = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in g)
        best = sum(n for pair, n in own.items() if counts[pair] == most[pair[0]])
        total = sum(n * counts[pair] for pair, n in own.items())
        digest = hashlib.sha256(text.encode()).hexdigest() if a else ""
        out.append((i, len(a), len(b), len(g), sum(own.values()), best, total, digest))
    return sorted(out), counts


def sample():
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdehnorstéüñß'") for _ in range(rng.randint(1, 9))) for _ in range(150)] + ["the", "don't", "2024", "x-y", "(ok)", "東京", "é", "🍜"]
    gaps = [" "] * 12 + ["  ", "\n", " \n", "\t", " ", "  ", "　", "\x85", "   "]
    rows = [(i, "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(1, 80)))) for i in range(60)]
    odd = [None, "", " ", "  ", "a", " a", "a ", "\n", "<|endoftext|> and <s> </s> <unk>", "▁ literal ▁mark", "\x00 nul \x1c x", "ﬁ ligature ½ Å", "q" * 3000, "日本語の文章です。" * 30, "é x́", "same text", "same text", "﻿ bom", "-- ''s 's"]
    return rows + [(1000 + i, text) for i, text in enumerate(odd)]


def test_equals_alignment_of_whole_texts(texts):
    rows = sample()
    want, counts = expected(rows)
    got = sorted(tuple(r) for r in alignment.aligned_tokens(texts(rows), FOLDER).collect())
    assert got == want
    pairs = alignment.token_pairs(texts(rows), FOLDER)
    assert {(r["a"], r["b"]): r["n_docs"] for r in pairs.collect()} == dict(counts)


def test_no_documents(texts):
    none = texts([(1, "x")]).where("doc_id < 0")
    assert alignment.aligned_tokens(none, FOLDER).count() == 0
    assert [r["n_a"] for r in alignment.aligned_tokens(texts([(1, None)]), FOLDER).collect()] == [0]
