"""Deduplication and joins against brute-force versions, on made-up texts with odd rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from miseplace.functions.checkpoints import ensure_checkpoint_dir
from miseplace.llm import lines, links, ngram_join, sketches, substrings, suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sample(seed=3, n=60):
    """Invented texts: fresh ones, copies with small edits, shared passages, and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    fresh = lambda k: [rng.choice(words) for _ in range(k)]
    passage, rows = fresh(70), []
    for i in range(n):
        kind = rng.random()
        text = fresh(rng.randint(1, 200))
        if kind < 0.3 and rows:
            text = WORD.findall(rng.choice(rows)[1])
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = rng.choice(words)
        elif kind < 0.6:
            text[len(text) // 2 : len(text) // 2] = passage
        rows.append((i * 7 + 1, " ".join(w + "\n" * (rng.random() < 0.05) for w in text)))
    odd = [None, "", " \n ", "one", "two words", "q" * 1000, "q" * 400 + "w", "ab " * 300, "ab " * 300, "é" * 450]
    return rows + [(10_000 + i, text) for i, text in enumerate(odd)]


@pytest.mark.parametrize("seed", [3, 4])
def test_removes_bytes_of_repeated_strings(texts, seed):
    rows, length = sample(seed), 400
    raw = {i: (text or "").encode() for i, text in rows}
    counts = Counter(t[k : k + length] for t in raw.values() for k in range(len(t) - length + 1))
    got = {r["doc_id"]: r for r in suffixes.without_repeats(texts(rows)).collect()}
    for i, text in raw.items():
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if counts[text[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (got[i]["n_bytes"], got[i]["n_removed"], bytes(got[i]["kept"])) == (len(text), sum(gone), kept)
        assert got[i]["n_spans"] == len(re.findall(b"\1+", bytes(gone)))
        assert got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_removes_words_of_earlier_windows(texts):
    rows, size = sample(), 13
    words = {i: WORD.findall(text or "") for i, text in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k : k + size]), i)
    got = {r["doc_id"]: r for r in substrings.without_earlier_windows(texts(rows)).collect()}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - size + 1) if first[tuple(own[k : k + size])] < i for j in range(size)}
        assert got[i]["n_removed"] == len(gone)
        assert got[i]["kept_text"] == " ".join(w for k, w in enumerate(own) if k not in gone)


def groups(sets, threshold):
    """Smallest reachable id by comparing all pairs."""
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("seed", [3, 5])
def test_links_documents_by_shared_ngrams(texts, seed):
    rows = sample(seed)
    words = {i: WORD.findall(text or "") for i, text in rows}
    sets = {i: {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set() for i, w in words.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.ngram_components(texts(rows)).collect()}
    want = groups(sets, 85)
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_sets_are_kept_only_of_texts_that_may_resemble_others(texts, monkeypatch):
    """Invented texts with more n-grams than a sketch has cells: links stay the same, and unique texts are sieved out."""
    rng = random.Random(6)
    fresh = [[f"w{rng.randrange(10**6)}" for _ in range(150)] for _ in range(400)]
    copies = [[*text[:70], "changed", *text[71:]] for text in fresh[:40]]
    rows = [(i, " ".join(text)) for i, text in enumerate(fresh + copies)] + [(900, None), (901, "two words"), (902, "Two words")]
    monkeypatch.setattr(sketches, "LEAST_BITS", 10)
    monkeypatch.setattr(sketches, "MOST_BITS", 14)
    kept, store = [], ngram_join.stored

    def stored(df):
        kept.append(store(df))
        return kept[-1]

    monkeypatch.setattr(ngram_join, "stored", stored)
    got = {r["doc_id"]: r["component_id"] for r in ngram_join.ngram_components(texts(rows)).collect()}
    assert got == {i: i - 400 if 400 <= i < 440 else i for i, _ in rows} | {902: 901}
    assert max(df.where("tokens IS NOT NULL").count() for df in kept if "tokens" in df.columns) < 120


def test_keeps_the_first_of_similar_lines(texts):
    line = "the kitchen closes at ten and opens again at noon on every weekday"
    rows = [(1, f"a first unrelated line of some length here\n{line}"), (2, f"{line}s"), (3, f"{line}\nshort\n"), (4, None), (5, "")]
    found = {r["doc_id"]: r for r in lines.without_repeated_lines(texts(rows)).collect()}
    assert {i: r["text"] for i, r in found.items()} == {1: rows[0][1], 2: "", 3: "short\n", 4: None, 5: ""}
    assert {i: r["lines_removed"] for i, r in found.items()} == {1: 0, 2: 1, 3: 1, 4: 0, 5: 0}


def test_short_lines_are_compared_too(texts):
    rows = [
        (1, "All rights reserved.\nok\n\nopen daily from nine to eleven"),
        (2, "All rights reserved.\nok\n\nfresh bread"),
        (3, "All rights reserved\nno\n \nopen daily from nine to eleve"),
    ]
    found = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(texts(rows)).collect()}
    assert found == {1: rows[0][1], 2: "\nfresh bread", 3: "no\n "}


def test_line_dedup_keeps_little_more_than_the_text(texts, spark):
    """Long invented lines and near copies: what is written meanwhile stays near the size of the text."""
    rng = random.Random(9)
    long = ["".join(rng.choice("abcdefghij ") for _ in range(4000)) for _ in range(60)]
    rows = list(enumerate(long + [line[:-1] + "!" for line in long]))
    folder = ensure_checkpoint_dir(spark).removeprefix("file:")
    written = lambda: sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet"))
    before = written()
    repeated = lines.repeated_lines(texts(rows)).collect()
    assert {r["doc_id"] for r in repeated} == set(range(60, 120))
    assert written() - before < 3 * sum(len(text) for _, text in rows)


def test_exact_repeats_of_lines_are_not_compared(texts, monkeypatch):
    """Invented lines that only repeat exactly, in every part of the table, have hardly a band to look up."""
    rng = random.Random(4)
    same = ["".join(rng.choice("abcdefghij ") for _ in range(60)) for _ in range(500)]
    kept, store = {}, lines.stored

    def stored(df):
        kept[tuple(df.columns)] = store(df)
        return kept[tuple(df.columns)]

    monkeypatch.setattr(lines, "stored", stored)
    assert lines.repeated_lines(texts([(i, "\n".join(same)) for i in range(12)])).count() == 11 * len(same)
    assert kept["key", "band"].count() < len(same)


def test_line_dedup_keeps_clashing_columns(texts):
    clashing = texts([(1, "one line"), (2, "one line")]).selectExpr("*", "7 AS gone", "8 AS line", "9 AS lines_removed", "'x' AS `a.b`")
    found = {r["doc_id"]: r.asDict() for r in lines.without_repeated_lines(clashing).collect()}
    assert [found[2][k] for k in ("text", "gone", "line", "lines_removed", "a.b")] == ["", 7, 8, 1, "x"]


def test_empty_table(texts, spark):
    none = texts([(1, "x")]).where("doc_id < 0")
    for job in (suffixes.without_repeats, substrings.without_earlier_windows, ngram_join.ngram_components, lines.without_repeated_lines):
        assert job(none).count() == 0


def test_small_sketch_comes_in_few_jobs(spark):
    rows = spark.range(1000)
    spark.sparkContext.setJobGroup("sketch", "a sketch of 16 slices")
    try:
        bits = sketches.merged_sketch(rows, lambda batch: batch.column(0).to_numpy().view("uint64"), 1 << 24, (1,), iter)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("sketch")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) < 8
    assert sketches.at_least(bits[0], np.arange(1000, dtype=np.uint64)).all()


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(20)]
    star = [(130, i) for i in range(100, 130)]
    ring = [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    found = links.components(spark.createDataFrame(chain + star + ring + [(300, 300)], "a long, b long"))
    want = {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 131)} | {i: 200 for i in range(201, 209)}
    assert {r["id"]: r["component"] for r in found.collect()} == want
