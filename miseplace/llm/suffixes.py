"""Removing byte strings that occur more than once, by sorting suffixes.

Not every suffix is sorted.  Among the suffixes within any repeated string, the one whose first
``CORE`` bytes have the smallest fingerprint is chosen by content alone, so equal strings choose the
same one.  Chosen suffixes are range-partitioned at sampled splitters by their leading bytes, sorted
by multikey quicksort and compared with their neighbours, across partition bounds too.  A suffix
alone with its core proves every string through it unique.  Where neighbours differ around a
shared core, the strings themselves are compared by fingerprint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from miseplace.llm.texts import blocks, flat, mix, prefix_sums, runs, span_hashes, stored

#: Bytes by which chosen suffixes are compared; must stay below the length of removed strings.
CORE = 200
_PLACE = np.uint64((1 << 24) - 1)
#: Strings of one text examined at a time, and runs or strings gathered before they are passed on.
_PART, _HELD_RUNS, _HELD_STRINGS = 1 << 22, 400_000, 3_000_000
#: Documents whose suffixes are sampled for the splitters.
SAMPLED_DOCUMENTS = 2000
#: ALONE takes part in the sort, COPIED too though known to repeat, COPY only reports a known repeat.
_ALONE, _COPIED, _COPY = 0, 1, 2
_ROW = "bucket int, lead long, core long, whole long, doc_id long, first int, strings int, times int, state int"
_FOUND = "bucket int, edge int, core long, whole long, doc_id long, first int, strings int, repeated boolean, open boolean"
_SPANS = "array<struct<at:int,n:int>>"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, ~np.uint64(0))
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, 1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def chosen_suffixes(data: np.ndarray, bounds: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of consecutive strings of ``length`` bytes that choose the same suffix content.

    ``first`` string and number of ``strings`` of each run, the ``suffix`` it chose, how many
    suffixes of that content it holds (``times``), the ``core`` fingerprint and that of the ``whole`` run.
    """
    empty = {k: np.zeros(0, t) for k, t in (("first", np.int64), ("strings", np.int64), ("suffix", np.int64), ("times", np.int64), ("core", np.uint64), ("whole", np.uint64))}
    if len(data) < length:
        return empty
    sums = prefix_sums(data)
    at = np.arange(len(data) - CORE + 1)
    cores = span_hashes(sums, at, at + CORE)
    least = sliding_least(cores & ~_PLACE | at.astype(np.uint64), length - CORE + 1)
    change = np.ones(len(least), bool)
    change[1:] = least[1:] != least[:-1]
    change[bounds[(bounds > 0) & (bounds < len(least))]] = True
    # No string crosses the end of its text.
    lengths = np.diff(bounds)
    valid = np.zeros(len(least) + 1, np.int64)
    long = lengths >= length
    np.add.at(valid, bounds[:-1][long], 1)
    np.add.at(valid, bounds[:-1][long] + lengths[long] - length + 1, -1)
    valid = np.cumsum(valid[:-1]) > 0
    change[1:] |= valid[1:] != valid[:-1]
    first = np.flatnonzero(change)
    stop = np.append(first[1:], len(least))
    keep = valid[first]
    first, stop = first[keep], stop[keep]
    if not len(first):
        return empty
    suffix = (least[first] & _PLACE).astype(np.int64)
    core = cores[suffix]
    # Periodic text chooses one suffix after another of the same content: one run.
    joined = np.concatenate(([False], (core[1:] == core[:-1]) & (first[1:] == stop[:-1]) & ~np.isin(first[1:], bounds)))
    begins = np.flatnonzero(~joined)
    last = np.append(begins[1:], len(first)) - 1
    first, times, suffix, core = first[begins], last - begins + 1, suffix[begins], core[begins]
    strings = stop[last] - first
    whole = mix(span_hashes(sums, first, first + strings + length - 1) + (suffix - first).astype(np.uint64))
    return {"first": first, "strings": strings, "suffix": suffix, "times": times, "core": core, "whole": whole}


def _parts(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """Documents, offset, bytes and bounds of each block; a very long text comes in overlapping parts."""
    for batch in blocks(batches):
        docs = batch.column("doc_id").to_numpy()
        data, bounds = flat(batch.column("text"))
        if len(data) <= 2 * _PART or len(docs) > 1:
            yield docs, 0, data, bounds
        else:
            for at in range(0, len(data), _PART):
                part = data[at : at + _PART + length - 1]
                yield docs, at, part, np.array([0, len(part)])


def _suffix_rows(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for docs, offset, data, bounds in _parts(batches, length):
            found = chosen_suffixes(data, bounds, length)
            text = np.searchsorted(bounds, found["first"], "right") - 1
            lead = np.zeros(len(text), np.uint64)
            for i in range(8):
                lead = lead << np.uint64(8) | data[found["suffix"] + i]
            yield found | {"lead": lead, "doc_id": docs[text], "first": found["first"] - bounds[text] + offset}

    return run


def _order_keys(rows: dict[str, np.ndarray]) -> np.ndarray:
    """Leading bytes, core and document as byte strings that compare in that order; ties of a core part by document."""
    keys = np.column_stack([rows[k].astype(np.uint64) for k in ("lead", "core", "doc_id")])
    return np.ascontiguousarray(keys.astype(">u8")).view("S24").ravel() if len(keys) else np.zeros(0, "S24")


def splitters(docs: DataFrame, length: int, buckets: int) -> np.ndarray:
    """Evenly spaced suffixes of a sample of documents."""
    share = min(1.0, SAMPLED_DOCUMENTS / max(docs.count(), 1))

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _suffix_rows(length)(batches):
            yield pa.RecordBatch.from_arrays([pa.array([k.ljust(24, b"\0") for k in _order_keys(rows).tolist()], pa.binary())], ["key"])

    found = np.sort(np.array([bytes(r[0]) for r in docs.sample(share, seed=11).select("doc_id", "text").mapInArrow(keys, "key binary").collect()], "S24"))
    return found[np.linspace(0, len(found), buckets + 1)[1:-1].astype(int)] if len(found) else found


def _scatter(length: int, cuts: np.ndarray):
    """Rows for the sort.  Equal runs that a task holds together are settled: one of them goes on to the sort."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, np.ndarray]] = []

        def passed() -> pa.RecordBatch:
            rows = {k: np.concatenate([h[k] for h in held]) for k in held[0]}
            held.clear()
            order = np.lexsort((rows["first"], rows["doc_id"], rows["whole"], rows["core"]))
            rows = {k: v[order] for k, v in rows.items()}
            again = np.concatenate(([False], (rows["core"][1:] == rows["core"][:-1]) & (rows["whole"][1:] == rows["whole"][:-1])))
            state = np.where(again, _COPY, np.where(np.append(again[1:], False), _COPIED, _ALONE))
            bucket = np.searchsorted(cuts, _order_keys(rows), "right")
            bucket[again] = mix(rows["doc_id"][again].astype(np.uint64)) % np.uint64(len(cuts) + 1)
            names = [x.split()[0] for x in _ROW.split(", ")]
            rows |= {"bucket": bucket, "state": state}
            kinds = [pa.int64() if x.endswith("long") else pa.int32() for x in _ROW.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(rows[k].view(np.int64) if rows[k].dtype == np.uint64 else rows[k]).cast(kind) for k, kind in zip(names, kinds)], names)

        for rows in _suffix_rows(length)(batches):
            held.append(rows)
            if sum(len(h["lead"]) for h in held) > _HELD_RUNS:
                yield passed()
        if sum(len(h["lead"]) for h in held):
            yield passed()

    return run


def multikey_sort(keys: list[np.ndarray]) -> np.ndarray:
    """Order of rows by their first key, then, only within ranges that are equal so far, by each next one."""
    order = np.argsort(keys[0], kind="quicksort")
    sorted_key = keys[0][order]
    tied = np.concatenate(([False], sorted_key[1:] == sorted_key[:-1]))
    for key in keys[1:]:
        within = np.flatnonzero(tied | np.append(tied[1:], False))
        if not len(within):
            break
        part = np.cumsum(~tied[within])
        own = key[order[within]]
        again = np.lexsort((own, part))
        order[within] = order[within][again]
        own = own[again]
        tied[within] &= np.concatenate(([False], own[1:] == own[:-1]))
    return order


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts a bucket and compares neighbours; its first and last suffix are reported for the next comparison."""
    table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    rows = {k: table.column(k).to_numpy() for k in table.column_names}
    copies = {k: v[rows["state"] == _COPY] for k, v in rows.items()}
    rows = {k: v[rows["state"] != _COPY] for k, v in rows.items()}
    order = multikey_sort([rows[k].view(np.uint64) if k != "first" else rows[k] for k in ("lead", "core", "whole", "doc_id", "first")])
    rows = {k: v[order] for k, v in rows.items()}
    same = rows["core"][1:] == rows["core"][:-1]
    equal = same & (rows["whole"][1:] == rows["whole"][:-1])
    either = lambda x: np.append(False, x) | np.append(x, False) if len(order) else np.zeros(0, bool)
    repeated = either(equal) | (rows["state"] == _COPIED)
    unsure = either(same & ~equal) | (rows["times"] > 1)
    edge = np.zeros(len(order), np.int32)
    if len(order):
        edge[0], edge[-1] = 1, 2
        edge[0] = 3 if len(order) == 1 else 1
    told = repeated | unsure | (edge > 0)
    kept = {k: np.concatenate((rows[k][told], copies[k])) for k in rows}
    n = len(copies["first"])
    kept |= {"edge": np.append(edge[told], np.zeros(n, np.int32)), "repeated": np.append(repeated[told], np.ones(n, bool)), "open": np.append(unsure[told], copies["times"] > 1)}
    names = [x.split()[0] for x in _FOUND.split(", ")]
    yield pa.RecordBatch.from_arrays([pa.array(kept[k]) for k in names], names)


def _across_bounds(found: DataFrame) -> DataFrame:
    """Compares the last suffix of each bucket with the first of the next; two rows a bucket at most."""
    edges = sorted(found.where("edge > 0").collect(), key=lambda r: (r["bucket"], r["edge"] % 3))
    out = []
    for a, b in zip(edges, edges[1:]):
        if a["bucket"] != b["bucket"] and a["core"] == b["core"]:
            equal = a["whole"] == b["whole"]
            out += [(r["doc_id"], r["first"], r["strings"], equal, not equal) for r in (a, b)]
    return found.sparkSession.createDataFrame(out, "doc_id long, first int, strings int, repeated boolean, open boolean")


def _by_document(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("spans"))


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    joined = texts.join(spans.hint("shuffle_hash"), "doc_id", "left")
    return joined.select("doc_id", "text", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"))


def _spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and length of every span."""
    counts = np.diff(column.offsets.to_numpy())
    at, n = (column.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
    return np.repeat(np.arange(len(counts)), counts), at, n


def _strings(length: int):
    """Fingerprints of the strings in open runs: settled spans of those met twice here, and one open row for each content."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def passed() -> pa.RecordBatch:
            keys, docs, at = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order = np.lexsort((at, docs, keys))
            keys, docs, at = keys[order], docs[order], at[order]
            again = np.concatenate(([False], keys[1:] == keys[:-1]))
            met = again | np.append(again[1:], False)
            place = np.lexsort((at[met], docs[met]))
            d, a = docs[met][place], at[met][place]
            begins = np.flatnonzero(np.concatenate(([True], (d[1:] != d[:-1]) | (a[1:] != a[:-1] + 1)))) if len(d) else np.zeros(0, np.int64)
            own = mix(d[begins].astype(np.uint64) * np.uint64(0x9E3779B1) + a[begins].astype(np.uint64))
            columns = [np.append(keys[~again], own).view(np.int64), np.append(docs[~again], d[begins]), np.append(at[~again], a[begins]).astype(np.int32)]
            known = np.append(np.zeros((~again).sum(), np.int32), np.diff(np.append(begins, len(d))).astype(np.int32))
            return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(known)], ["key", "doc_id", "at", "known"])

        for batch in blocks(batches):
            row, first, n = _spans(batch.column("spans"))
            if len(row):
                data, bounds = flat(batch.column("text"))
                at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                of = np.repeat(row, n)
                at, of = np.divmod(np.unique(at * batch.num_rows + of), batch.num_rows)
                starts = bounds[of] + at
                inside = starts + length <= bounds[of + 1]
                starts, at, of = starts[inside], at[inside], of[inside]
                held.append((span_hashes(prefix_sums(data), starts, starts + length), batch.column("doc_id").to_numpy()[of], at))
            if sum(len(x[0]) for x in held) > _HELD_STRINGS:
                yield passed()
        if sum(len(x[0]) for x in held):
            yield passed()

    return run


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per document the ``spans`` (first string, number of strings) of ``length`` bytes that also start elsewhere."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = splitters(texts, length, buckets)
    rows = texts.mapInArrow(_scatter(length, cuts), _ROW).repartitionById(len(cuts) + 1, F.col("bucket"))
    found = stored(rows.mapInArrow(_compare, _FOUND))
    found = found.select("doc_id", "first", "strings", "repeated", "open").unionByName(_across_bounds(found))
    spans = F.col("first").alias("at"), F.col("strings").alias("n")
    unsure = _with_spans(texts, _by_document(found.where("open").select("doc_id", *spans)))
    strings = unsure.mapInArrow(_strings(length), "key long, doc_id long, at int, known int")
    met = strings.withColumn("met", F.count(F.when(F.col("known") == 0, 1)).over(Window.partitionBy("key"))).where("known > 0 OR met > 1")
    exact = met.select("doc_id", "at", F.greatest("known", F.lit(1)).alias("n"))
    return _by_document(found.where("repeated").select("doc_id", *spans).unionByName(exact))


def _cut(length: int, with_rest: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, bounds = flat(batch.column("text"))
            row, at, n = _spans(batch.column("spans"))
            start = bounds[row] + at
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, np.minimum(start, bounds[row + 1]), 1)
            np.add.at(change, np.minimum(start + n + length - 1, bounds[row + 1]), -1)
            gone = np.cumsum(change[:-1]) > 0
            cuts = [runs(gone[a:b]) for a, b in zip(bounds, bounds[1:])]
            rest = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds, bounds[1:])]
            removed = [int((ends - starts).sum()) for starts, ends in cuts]
            columns = [pa.array(np.diff(bounds)), pa.array(removed, pa.int64()), pa.array([len(x[0]) for x in cuts], pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in rest], pa.string())]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            if with_rest:
                columns, names = [*columns, pa.array(rest, pa.binary())], [*names, "kept"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    return run


def without_repeats(docs: DataFrame, length: int = 400, with_rest: bool = True) -> DataFrame:
    """Every document without the bytes covered by a string of ``length`` bytes that also starts elsewhere.

    All occurrences go, those within one document included; strings are judged on the input.
    ``kept`` holds the remaining UTF-8 bytes (which may start within a character).  NULL texts are
    empty, texts shorter than ``length`` stay whole, and repeated rows count as further occurrences.
    """
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_rest
    return _with_spans(docs.select("doc_id", "text"), repeated_spans(docs, length)).mapInArrow(_cut(length, with_rest), schema)
