"""Quality rules whose limits follow each language and source.

Every text is measured, the measures of each (language, source) go into mergeable KLL quantile
sketches, and a text is dropped when a measure lies beyond the upper fence of its group: its own
high quantile, or less where junk is so common that it reaches that quantile.  Small groups take the
fence of their language, from the merged sketches of its sources.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from miseplace.llm.texts import SPACE, blocks, covered, mix, prefix_sums, span_hashes, stored, words

MEASURES = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
#: Values a sketch keeps at its densest; its quantiles are then off by about a thousandth of the texts.
SKETCH_SIZE = 4096
#: Each ratio with the fence of groups whose values tell nothing: no spread, or more junk than the high quantile leaves out.
RATIOS = {"symbols_per_word": 0.1, "dup_line_share": 0.4, "repeat_word_share": 0.4, "chars_per_word": 12.0}


def _earlier(text: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks keys equal to an earlier one of their text, and keys equal to any other one of it."""
    own = keys ^ mix(text.astype(np.uint64))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    again, shared = np.zeros(len(own), bool), np.zeros(len(own), bool)
    again[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return again, shared


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        found = words(batch.column("text"))
        n, data = batch.num_rows, found.data
        inside = np.concatenate(([0], np.cumsum(~SPACE[data] & ((data & 0xC0) != 0x80))))
        symbols = np.concatenate(([0], np.cumsum(_SYMBOL[data])))
        at, keys = found.windows(3)
        _, shared = _earlier(found.text[at], keys)
        repeated = covered(len(found.starts), at[shared], 3)
        # Lines end at each \n and at the end of each text.
        ends = np.union1d(np.flatnonzero(data == 10), found.bounds[1:])
        starts = np.concatenate(([0], np.where((ends < len(data)) & (data[np.minimum(ends, max(len(data) - 1, 0))] == 10), ends + 1, ends)))[:-1] if len(data) else ends
        filled = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
        starts, ends = starts[filled], ends[filled]
        of = np.searchsorted(found.bounds, starts, "right") - 1
        again, _ = _earlier(of, span_hashes(prefix_sums(data), starts, ends))
        out = [np.diff(x[found.bounds]) for x in (inside, symbols)]
        counts = [np.bincount(x, minlength=n) for x in (of[again], found.text[repeated], of)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("lang"), batch.column("source"), *(pa.array(x, pa.int64()) for x in (found.counts, *out, *counts))],
            [x.split()[0] for x in MEASURES.split(", ")],
        )


def measures(docs: DataFrame) -> DataFrame:
    """Counts per text: words, code points in words, symbols, repeated lines and words, lines (NULL: all 0)."""
    return docs.select("doc_id", "lang", "source", "text").mapInArrow(_measure, MEASURES)


def base_failed() -> Column:
    """Fewer than 50 words, or over half of the words in repeated windows of three."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def fences(ratios: DataFrame, spread: float, least_rows: int, top: float) -> DataFrame:
    """Upper fence of each ratio per language and source: its ``top`` quantile.

    Where junk reaches that quantile, the fence is the median and ``spread`` times the way to the
    upper quartile, which junk hardly moves, or the ratio's own of ``RATIOS`` if that is more.
    """
    size = F.lit(SKETCH_SIZE)
    by_source = ratios.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(F.col(c), size).alias(c) for c in RATIOS))
    by_lang = by_source.groupBy("lang").agg(*(F.kll_merge_agg_double(F.col(c), SKETCH_SIZE).alias(f"lang_{c}") for c in RATIOS))

    def fence(c: str, usual: float) -> Column:
        sketch = F.when(F.col("n") >= least_rows, F.col(c)).otherwise(F.col(f"lang_{c}"))
        mid, high, most = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75, top))
        robust = F.greatest(F.lit(usual), mid + spread * (high - mid))
        return F.when(most > mid, F.least(most, robust)).otherwise(robust).alias(f"fence_{c}")

    of_source, of_lang = by_source.alias("s"), by_lang.withColumnRenamed("lang", "of_lang")
    return of_source.join(of_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        F.col("lang").alias("fence_lang"), F.col("source").alias("fence_source"), *(fence(c, usual) for c, usual in RATIOS.items())
    )


def quality_verdicts(docs: DataFrame, spread: float = 3.0, least_rows: int = 200, top: float = 0.99) -> DataFrame:
    """Measures and verdict of every document (``doc_id``, ``text``, ``lang``, ``source``; others are ignored).

    ``kept`` is false for texts that fail the base rule or exceed a fence of their language and
    source.  NULL and empty texts have no words and fail; NULL languages and sources are groups.
    """
    n = F.greatest(F.col("n_words"), F.lit(1))
    ratios = stored(measures(docs)).withColumns(
        {
            "base_failed": base_failed(),
            "symbols_per_word": F.col("n_symbols") / n,
            "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
            "repeat_word_share": F.col("n_repeat_words") / n,
            "chars_per_word": F.col("word_chars") / n,
        }
    )
    limits = fences(ratios.where(~F.col("base_failed")), spread, least_rows, top)
    within = ~F.col("base_failed")
    for c, usual in RATIOS.items():
        within = within & (F.col(c) <= F.coalesce(F.col(f"fence_{c}"), F.lit(usual)))
    same = F.col("lang").eqNullSafe(F.col("fence_lang")) & F.col("source").eqNullSafe(F.col("fence_source"))
    return ratios.join(limits, same, "left").withColumn("kept", within).drop("fence_lang", "fence_source", "lang", "source")
