"""Scores, rules and token ids on made-up texts."""

import collections
import math
import os
import re
import time
import zlib

import numpy as np
from tokenizers import Tokenizer

from miseplace.llm import bpe, decontamination, packing, quality, scoring, toxicity

ODD = [(901, None), (902, ""), (903, " \n\t"), (904, "a<|endoftext|>b"), (905, "ΑΣ don't İ é 12 ½  日本 🎉"), (906, "x" * 5000)]


def prose(n, size=60):
    """Invented texts of a few hundred different words."""
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("aeioustrn"), rng.integers(2, 8))) for _ in range(300)]
    return [(i, " ".join(rng.choice(words, size))) for i in range(n)]


def test_encoding_equals_the_library_and_decodes(texts):
    rows = prose(20) + ODD
    path = bpe.tokenizer_file()
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: r["ids"] for r in bpe.encoded_texts(texts(rows)).collect()}
    for i, text in rows:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == want
        assert bpe.WordBpe(path).decode(want) == library.decode(want, skip_special_tokens=False)


def test_packed_rows_hold_every_text_whole(texts):
    rows = prose(30) + ODD
    packed = packing.packed_sequences(texts(rows), capacity=256).collect()
    tokenizer = packing.RankTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ids, positions = packing.matrix([r["ids"] for r in packed]), packing.matrix([r["positions"] for r in packed], np.int32)
    assert ids.shape == positions.shape == (len(packed), 256)
    parts = collections.defaultdict(dict)
    for row, values, places in zip(packed, ids, positions):
        for a, b, doc, at in zip(row["cu_seqlens"], row["cu_seqlens"][1:], row["doc_ids"], row["doc_offsets"]):
            parts[doc][at] = values[a:b]
            assert places[a:b].tolist() == list(range(b - a))
    for i, text in rows:
        joined = np.concatenate([parts[i][at] for at in sorted(parts[i])])
        assert tokenizer.decode(joined.tolist()) == (text or "") and joined[-1] == tokenizer.end


def test_best_fit_takes_the_tightest_sequence():
    assert best(packing.best_fit([6, 5, 4, 5], 10)) == [[0, 2], [1, 3]]
    assert packing.best_fit([], 10) == []


def best(found):
    return sorted(sorted(x) for x in found)


def test_base_score_counts_training_words_only(texts):
    rows = prose(40) + ODD
    got = {r["doc_id"]: r for r in scoring.held_out_scores(texts(rows)).collect()}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [0] for i, text in rows}
    counts = collections.Counter(w for i, own in words.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in own)
    total = sum(counts.values())
    for i, own in words.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9) and got[i]["score"] < 0


def test_model_outputs_sum_to_one():
    triples = np.array([[0, 0, 1], [0, 1, 2], [1, 2, 0]])
    table = scoring.train(triples, np.array([5.0, 5.0, 5.0]), steps=50).log_probabilities()
    assert np.allclose((10.0**table).sum(-1), 1, atol=1e-4)
    assert table[0, 1, 2] > table[0, 1, 1]


def test_toxic_texts_score_high_on_held_out_rows(texts, spark):
    rows = [(i, text + (" vile vile scum" if i % 5 == 0 else "")) for i, text in prose(300)] + ODD
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(901, None)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.held_out_toxicity(texts(rows), labels).collect()}
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got.values())
    assert all(got[i]["predicted"] == (i % 5 == 0 and i < 300) for i, _ in rows)


def test_maximal_segments_against_all_spans():
    rng = np.random.default_rng(2)
    for _ in range(50):
        at = np.flatnonzero(rng.random(30) < 0.3).tolist()
        gains = rng.uniform(0.1, 2, len(at)).tolist()
        values = np.full(30, -0.3)
        values[at] = gains
        sums = np.concatenate(([0], np.cumsum(values)))
        best = max((sums[b] - sums[a] for a in range(30) for b in range(a + 1, 31)), default=0)
        found = toxicity.maximal_segments(at, gains, 0.3)
        assert math.isclose(max((s for *_, s in found), default=best), best, abs_tol=1e-9)


def test_maximal_segments_of_a_long_harmless_text():
    n = 30_000
    start = time.process_time()
    found = toxicity.maximal_segments(list(range(0, 40 * n, 40)), [2.0] * n, 0.1)
    assert len(found) == n and time.process_time() - start < 2


def test_quality_drops_symbol_junk_and_short_texts(texts):
    junk = [(500 + i, " ".join(w + "***" for w in text.split())) for i, (_, text) in enumerate(prose(5))]
    got = {r["doc_id"]: r for r in quality.quality_verdicts(texts(prose(60) + junk + ODD)).collect()}
    assert all(got[i]["kept"] for i in range(60))
    assert not any(got[i]["kept"] for i, _ in junk + ODD)


def test_quality_limits_follow_each_language(spark):
    # Made-up texts: German ones have longer words, so words that are usual there stand out in English.
    long = lambda text, n: " ".join(w * 2 if k < n else w for k, w in enumerate(text.split()))
    rows = [(i, long(text, 60 if i % 2 else 0), "de" if i % 2 else "en", "web") for i, text in prose(600)]
    rows += [(1000, long(prose(1)[0][1], 60), "en", "web"), (1001, long(prose(1)[0][1], 60), "de", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"]: r["kept"] for r in quality.quality_verdicts(docs).collect()}
    assert not kept[1000] and kept[1001]
    assert sum(kept.values()) >= 0.95 * len(rows)


def test_finds_benchmark_items_inside_texts(texts, spark):
    items = [(1, "Which river passes the old mill near town? The Elbe."), (2, "Name three grains used in bread baking. Rye wheat spelt."), (3, None), (4, "")]
    rows = prose(20) + [(100, f"{prose(1)[0][1]} {items[0][1]} {prose(1)[0][1]}"), (101, "Which river passes the old mill near town?"), (102, None)]
    found = decontamination.benchmark_leaks(texts(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(100, 1)]


def test_leak_scores_do_not_depend_on_how_items_are_split(texts, spark, monkeypatch):
    items = [(i, text + ("" if i % 3 else " the common closing words")) for i, text in prose(12, 12)] + [(50, prose(1, 30)[0][1]), (51, "")]
    rows = [(100 + i, f"{prose(1)[0][1]} {text.rsplit(' ', 2)[0]} {prose(1)[0][1]}") for i, text in items]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = lambda: {(r["doc_id"], r["item_id"]): (r["passage"], round(r["score"], 9)) for r in decontamination.benchmark_leaks(texts(rows), benchmark).collect()}
    whole = found()
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 4)
    assert len(whole) >= 12 and found() == whole


def test_scores_bring_word_counts_as_columns(texts, monkeypatch):
    docs = texts(prose(20) + ODD)
    monkeypatch.setattr(type(docs), "toPandas", lambda df: (_ for _ in ()).throw(AssertionError("rows were brought one by one")))
    assert scoring.held_out_scores(docs).count() == 20 + len(ODD)
