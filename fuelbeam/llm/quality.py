"""Rule-based text quality: a threshold table compiled into Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelbeam.llm.words import WORD_BREAKS

SYMBOLS = "#*$%&|<>"
STOP_WORD_LANGS = ("en", "de", "fr", "es")
# Frequent function words of these languages.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "avec dans de des du elle en est et il la le les ne par pas pour que qui sur un une "
    "como con del el es las lo los más no para por se su una y"
).split()


class Threshold(NamedTuple):
    """Texts of at least ``min_words`` words, in one of ``langs`` if given, must have ``measure`` within ``low..high``."""

    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 10
    langs: tuple[str, ...] | None = None


THRESHOLDS = (
    Threshold("mean_word_chars", low=2.5, high=12.0),
    Threshold("symbols_per_word", high=0.3),
    Threshold("stop_word_ratio", low=0.05, min_words=50, langs=STOP_WORD_LANGS),
    Threshold("duplicate_line_ratio", high=0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also inside its lambdas."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column, size: int = 5) -> Column:
    """Number of words in ``size``-word windows that occur twice or more in the text."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.coalesce(F.least(F.lit(size), F.get(starts, i + 1) - p), F.lit(size)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def starts_of_repeats(by_hash: Column) -> Column:
        def repeated(x: Column, i: Column) -> Column:
            before, after = F.get(by_hash, i - 1), F.get(by_hash, i + 1)
            same = F.coalesce(before["h"] == x["h"], F.lit(False)) | F.coalesce(after["h"] == x["h"], F.lit(False))
            return F.when(same, x["p"])

        return F.sort_array(F.array_compact(F.transform(by_hash, repeated)))

    def count(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("p"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            _let(_let(placed, starts_of_repeats), covered)
        )

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - size), lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(size)])
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < size, 0).otherwise(_let(_let(hashes, windows), count)).cast("long")


def measure_quality(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = tuple(STOP_WORDS),
) -> DataFrame:
    """Add word, symbol, line and repetition counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or over a fifth of the words lie in
    repeated 5-word windows. ``kept``: not failed, and every threshold holds.
    Thresholds for certain languages pass over texts whose ``lang_col`` is
    null, missing or another one.
    A null or blank text has no words and fails. Rows are judged one by one,
    so repeated rows agree; input columns with the names of results are
    replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    results = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    row = F.struct(*[c for c in docs.columns if c not in results])
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, WORD_BREAKS), lambda w: w != "")
    lang = F.col(lang_col) if lang_col in docs.columns else F.lit(None).cast("string")
    split = docs.select(row.alias("row"), lang.alias("lang"), text.alias("text"), words.alias("words"), lines.alias("lines"))
    plain = F.array(*[F.lit(w) for w in stop_words])
    counted = split.select(
        "row",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("words", lambda w: F.array_contains(plain, F.lower(w)))).alias("n_stop_words"),
    )
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measures = {
        "mean_word_chars": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
        "symbols_per_word": F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
        "stop_word_ratio": F.col("n_stop_words") / F.greatest("n_words", F.lit(1)),
        "duplicate_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    holds = F.lit(True)
    for t in thresholds:
        inside = F.lit(True)
        if t.low is not None:
            inside &= measures[t.measure] >= t.low
        if t.high is not None:
            inside &= measures[t.measure] <= t.high
        applies = F.col("n_words") >= t.min_words
        if t.langs is not None:
            applies &= F.coalesce(F.col("lang").isin(*t.langs), F.lit(False))
        holds &= inside | ~applies
    return counted.select(
        "row.*",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & holds).alias("kept"),
    )
