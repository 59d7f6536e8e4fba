"""Audits how the sources of each language differ in their use of terms.

Within one source the divergence of a term depends only on two numbers: how
often the source has it and how often the language has it. Terms are counted
into cells of such number pairs and the measure is evaluated once per cell.
Cells with equal values are merged and ranked by the terms they hold, and only
those that reach the wanted ranks are written out as terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelbeam.llm.storage import written

# Lower-cases ASCII letters and turns every other ASCII character into a space.
_LETTERS = bytes(c | 32 if chr(c).isalpha() else 32 for c in range(128)) + bytes(range(128, 256))
_CHUNK = 1 << 20
_MOST_COUNTED = 500_000
SCALE = 1_000_000_000


def chunks(text: str) -> Iterator[list[bytes]]:
    """The terms of a text: runs of letters and of characters beyond ASCII, lower-cased in ASCII; about a megabyte at a time."""
    data = text.encode().translate(_LETTERS)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + _CHUNK)
        end = end if end >= 0 else len(data)
        yield data[at:end].split()
        at = end


def term_counts(docs: DataFrame, lang_col: str, source_col: str, text_col: str) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences and documents of each term, in several parts."""
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")) for c in (lang_col, source_col, text_col)])

    def emit(counted: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, in_docs) in counted.items():
            columns = [[lang] * len(n), [source] * len(n), list(n), list(n.values()), list(map(in_docs.__getitem__, n))]
            types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(columns, types)]
            columns[2] = columns[2].cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        size = 0
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                n, in_docs = counted[lang.as_py(), source.as_py()]
                size -= len(n)
                distinct: set[bytes] = set()
                for terms in chunks(text.as_py()):
                    n.update(terms)
                    distinct.update(terms)
                in_docs.update(distinct)
                size += len(n)
                if size > _MOST_COUNTED:
                    yield from emit(counted)
                    counted.clear()
                    size = 0
        yield from emit(counted)

    return rows.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def _share(count: Column, base: Column) -> Column:
    """``1 + floor(SCALE * (count + 1) / base)``, exact for any counts."""
    scaled = (count + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    exact = F.call_function("div", scaled, base.cast("decimal(19,0)"))
    # Products below 2**63 need no decimals, which are slow.
    return 1 + F.when(count < 2**63 // SCALE - 1, F.call_function("div", (count + 1) * SCALE, base)).otherwise(exact)


def _divergence(count: Column, base: Column, other: Column, other_base: Column) -> Column:
    p, q = _share(count, base), _share(other, other_base)
    return F.call_function("div", (p - q) * (p - q), q)


def audit_sources(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    min_docs: int = 3,
    most_terms: int = 200,
) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source differs from others and from its language.

    Each language keeps the terms found in at least ``min_docs`` of its
    documents. A source with ``count`` occurrences of a term gives it the share
    ``p = 1 + floor(SCALE * (count + 1) / (N + V))``, where N adds up its counts
    of the V kept terms; the whole language gives it the share ``q`` likewise.
    The divergence of a term is ``floor((p - q) ** 2 / q)``.

    Rows of part ``pair`` compare a source with each other source of the
    language: ``value`` adds up the divergence over all kept terms, with that
    source's share as ``q``. Rows of part ``term`` list the ``most_terms``
    terms that diverge most among those that the source has and uses more than
    the language does. Ranks start at 1; equal values follow the UTF-8 order of
    their items.

    Null languages, sources and texts are read as ''. A source without terms
    is compared like any other. Repeated rows count each time. An empty table
    gives an empty result.
    """
    # Terms are shuffled once: both sums below keep the partitioning.
    counts = term_counts(docs, lang_col, source_col, text_col).repartition("lang", "term").groupBy("lang", "source", "term")
    by_term = counts.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("uses")
    )
    terms = written(by_term.where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    uses = terms.select("lang", "term", "total", F.inline("uses"))
    cells = written(uses.groupBy("lang", "source", "n", "total").agg(F.count(F.lit(1)).alias("m")), "term-cells")

    # One row per source, with the divisor of its shares.
    sources = docs.select(F.coalesce(lang_col, F.lit("")).alias("lang"), F.coalesce(source_col, F.lit("")).alias("source")).distinct()
    langs = sources.select("lang").distinct().join(
        terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("total").alias("total")), "lang", "left"
    ).select("lang", F.coalesce("kept", F.lit(0)).alias("kept"), F.coalesce(F.col("kept") + F.col("total"), F.lit(0)).alias("lang_base"))
    used = cells.groupBy("lang", "source").agg(F.sum(F.col("n") * F.col("m")).alias("_n"), F.sum("m").alias("own"))
    groups = (
        sources.join(used, ["lang", "source"], "left").join(langs, "lang")
        .select("lang", "source", "kept", "lang_base", F.coalesce("own", F.lit(0)).alias("own"), (F.coalesce("_n", F.lit(0)) + F.col("kept")).alias("base"))
    )
    groups = written(groups, "source-sizes")
    return _pairs(terms, cells, groups).unionByName(_terms(uses, cells, groups, most_terms))


def _pairs(terms: DataFrame, cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Part ``pair``: the summed divergence of each source from each other one of its language.

    Most terms are missing from most sources. So every pair first gets the sum
    it would have if no term were in both, from the sources' own counts, and
    then the difference made by the terms that are.
    """
    left = groups.select("lang", "source", "kept", F.col("own").alias("a_own"), F.col("base").alias("a_base"))
    right = groups.select("lang", F.col("source").alias("item"), F.col("own").alias("b_own"), F.col("base").alias("b_base"))
    pairs = left.join(right, "lang").where("source <> item")

    def value(a: Column, b: Column) -> Column:
        return F.when(F.col("kept") > 0, _divergence(a, F.col("a_base"), b, F.col("b_base"))).otherwise(0)

    none, a, b = F.lit(0), F.col("a"), F.col("b")
    neither = pairs.select("lang", "source", "item", ((F.col("kept") - F.col("a_own") - F.col("b_own")) * value(none, none)).alias("value"))
    counts = cells.groupBy("lang", "source", "n").agg(F.sum("m").alias("m"))
    only_a = pairs.join(counts.withColumnRenamed("n", "a"), ["lang", "source"])
    only_b = pairs.join(counts.select("lang", F.col("source").alias("item"), F.col("n").alias("b"), "m"), ["lang", "item"])
    # Terms that the same sources use equally often are one profile.
    profiles = terms.where(F.size("uses") > 1).groupBy("lang", "uses").agg(F.count(F.lit(1)).alias("m"))
    both = (
        profiles.select("lang", "uses", "m", F.inline("uses")).withColumnsRenamed({"n": "a"})
        .select("lang", "source", "a", "m", F.inline("uses").alias("item", "b")).where("source <> item")
        .groupBy("lang", "source", "item", "a", "b").agg(F.sum("m").alias("m"))
    )
    shared = both.join(pairs, ["lang", "source", "item"])
    parts = [
        neither,
        only_a.select("lang", "source", "item", (F.col("m") * value(a, none)).alias("value")),
        only_b.select("lang", "source", "item", (F.col("m") * value(none, b)).alias("value")),
        shared.select(
            "lang", "source", "item", (F.col("m") * (value(a, b) - value(a, none) - value(none, b) + value(none, none))).alias("value")
        ),
    ]
    summed = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return summed.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank")
    )


def _terms(uses: DataFrame, cells: DataFrame, groups: DataFrame, most_terms: int) -> DataFrame:
    """Part ``term``: the terms that each source uses most beyond its language."""
    cells = cells.join(groups, ["lang", "source"])
    n, total = (F.col("n"), F.col("base")), (F.col("total"), F.col("lang_base"))
    cells = cells.where(_share(*n) > _share(*total)).select("lang", "source", "n", "total", "m", _divergence(*n, *total).alias("value"))
    values = cells.groupBy("lang", "source", "value").agg(F.sum("m").alias("m"))
    falling = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Each value stands for a term at least, so no more values than terms are needed.
    first = values.withColumn("_nth", F.row_number().over(falling)).where(F.col("_nth") <= most_terms)
    before = F.sum("m").over(falling) - F.col("m")
    reached = first.withColumn("_before", before).where(F.col("_before") < most_terms).select("lang", "source", "value")
    wanted = cells.drop("m").join(reached, ["lang", "source", "value"])
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    ranked = uses.join(wanted, ["lang", "source", "n", "total"]).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most_terms).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"
    )
