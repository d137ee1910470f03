"""How far the sources of a language diverge in their use of words.

Every source is compared with every other of its language over all terms of
the language, which is far more work than reading the counts.  The comparison
is cut into a cube: a task owns one block of sources, another block of
sources, and one block of terms.  The counts of a source and term block are
copied to every task that needs them, each task sums the divergence over its
own terms, and the sums are added up along the terms.

Frequencies and divergences are whole numbers, so no order of adding changes
them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridload.llm.staging import materialise

#: Documents of a language that a term must occur in.
LEAST_DOCUMENTS = 3

#: Terms reported for each source.
REPORTED_TERMS = 200

#: Frequencies are given in parts of this.
WHOLE = 1_000_000_000

#: Sources and terms in one block of the cube; they bound a task's memory.
SOURCE_BLOCK = 64
TERM_BLOCK = 8_192

#: Distinct terms that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 1_000_000

#: Letters and all bytes beyond ASCII stay, A to Z as a to z; the rest separates terms.
TERM_BYTES = bytes(b if b > 0x7F or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` and ``documents`` of every term per lang and source.

    Every lang and source also has a row with the empty term, even if its
    texts hold no term.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences, holders = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in occurrences.items():
                own = holders[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(terms), pa.string()),
                        pa.array([source] * len(terms), pa.string()),
                        pa.array([term.decode() for term in terms], pa.string()),
                        pa.array(terms.values(), pa.int64()),
                        pa.array([own[term] for term in terms], pa.int64()),
                    ],
                    ["lang", "source", "term", "n", "documents"],
                )

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = text.encode().translate(TERM_BYTES).split()
                occurrences[lang, source].update(terms)
                occurrences[lang, source][b""] = 0
                holders[lang, source].update(set(terms))
            if sum(map(len, occurrences.values())) > COUNTED_AT_ONCE:
                yield from counted()
                occurrences.clear()
                holders.clear()
        yield from counted()

    texts = documents.select("lang", "source", "text")
    counts = texts.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def frequency(n: Column, total: Column, terms: Column) -> Column:
    """The share of a term in parts of :data:`WHOLE`, with one added to every count and to the result."""
    wide = lambda value: value.cast("decimal(28,0)")
    share = F.call_function("div", wide(n + 1) * F.lit(WHOLE).cast("decimal(10,0)"), wide(total) + wide(terms))
    return 1 + share


def gain(p: Column, q: Column) -> Column:
    """The divergence of one term: how far ``p`` lies from ``q``, squared, in parts of ``q``."""
    return F.call_function("div", (p - q) * (p - q), q)


def pair_sums(cell: pa.Table) -> pa.Table:
    """Partial divergences of all ordered pairs of sources across the two source blocks of one cell.

    A row without a term describes a source: ``p`` is its frequency of terms
    that it lacks and ``terms`` the number of terms in the block.
    """
    terms, is_source = cell["term"].combine_chunks(), np.array(cell["term"].is_null())
    sources = cell.filter(pa.array(is_source))
    names, sides = sources["source"].to_pylist(), sources["side"].to_numpy()
    place = {name: i for i, name in enumerate(names)}
    coded = terms.filter(pa.array(~is_source)).dictionary_encode()
    used = len(coded.dictionary)

    # The last column stands for all terms of the block that none of these sources has.
    p = np.repeat(sources["p"].to_numpy()[:, None], used + 1, axis=1)
    counted = cell.filter(pa.array(~is_source))
    p[[place[name] for name in counted["source"].to_pylist()], coded.indices.to_numpy()] = counted["p"].to_numpy()
    weight = np.ones(used + 1, np.int64)
    weight[-1] = (sources["terms"][0].as_py() if names else 0) - used

    pairs = []
    for i, own in enumerate(p):
        others = np.flatnonzero((sides != sides[i]) | (cell["low"][0].as_py() == cell["high"][0].as_py()))
        others = others[others != i]
        sums = ((own - p[others]) ** 2 // p[others]) @ weight
        pairs += zip([names[i]] * len(others), [names[j] for j in others], sums.tolist())
    source, item, value = zip(*pairs) if pairs else ((), (), ())
    lang = pa.array([cell["lang"][0].as_py()] * len(pairs), pa.string())
    return pa.table([lang, pa.array(source, pa.string()), pa.array(item, pa.string()), pa.array(value, pa.int64())], ["lang", "source", "item", "value"])


def source_divergence(
    documents: DataFrame, lang_column: str = "lang", source_column: str = "source", text_column: str = "text"
) -> DataFrame:
    """Ranked divergences of every source: from each other source of its language, and term by term.

    Rows with part ``pair`` compare a source with another, ``item``, over all
    terms; rows with part ``term`` name the terms that a source uses more than
    its language does, up to rank :data:`REPORTED_TERMS`.  Terms are runs of
    letters and characters beyond ASCII, and count if enough documents of the
    language hold them.  Null in any column counts as ''.  A source without
    terms takes part like any other.  Repeated rows count as often as they
    are there.  An empty table gives no rows.
    """
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = documents.select(filled(lang_column).alias("lang"), filled(source_column).alias("source"), filled(text_column).alias("text"))
    counts = materialise(term_counts(rows), "term-counts")

    shared = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    vocabulary = materialise(shared.where(F.col("documents") >= LEAST_DOCUMENTS).select("lang", "term", "lang_n"), "vocabulary")
    kept = materialise(counts.select("lang", "source", "term", "n").join(vocabulary, ["lang", "term"]), "kept-terms")

    languages = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    nothing = F.lit(0).cast("long")
    sources = materialise(
        counts.where("term = ''")
        .select("lang", "source")
        .join(totals, ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .select("lang", "source", *(F.coalesce(name, nothing).alias(name) for name in ("total", "terms", "lang_total"))),
        "sources",
    )
    frequencies = kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term",
        frequency(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        frequency(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    terms = frequencies.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gain(F.col("p"), F.col("q")).alias("value"))
    pairs = source_pairs(frequencies, sources, vocabulary).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).union(ranked(terms).where(F.col("rank") <= REPORTED_TERMS))


def source_pairs(frequencies: DataFrame, sources: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The divergence of every source from each other source of its language: lang, source, item and value."""
    blocks = sources.groupBy("lang").agg(
        F.ceil(F.count("*") / SOURCE_BLOCK).cast("int").alias("source_blocks"),
        F.greatest(F.lit(1), F.ceil(F.max("terms") / TERM_BLOCK)).cast("int").alias("term_blocks"),
    )
    dealt = lambda name, count: F.pmod(F.xxhash64(name), F.col(count)).cast("int")
    sizes = (
        vocabulary.join(blocks, "lang")
        .groupBy("lang", dealt("term", "term_blocks").alias("term_block"))
        .agg(F.count("*").alias("terms"))
    )
    lacking = F.when(F.col("all_terms") > 0, frequency(F.lit(0), F.col("total"), F.col("all_terms"))).otherwise(1)
    described = (
        sources.withColumnRenamed("terms", "all_terms")
        .join(blocks, "lang")
        .withColumn("term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
        .join(sizes, ["lang", "term_block"], "left")
        .select(
            "lang", "source", F.lit(None).cast("string").alias("term"), lacking.alias("p"),
            F.coalesce("terms", F.lit(0)).cast("long").alias("terms"), "source_blocks", "term_block",
        )
    )
    slices = (
        frequencies.join(blocks, "lang")
        .select("lang", "source", "term", "p", F.lit(0).cast("long").alias("terms"), "source_blocks", dealt("term", "term_blocks").alias("term_block"))
        .union(described)
        .withColumn("side", dealt("source", "source_blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)))
        .select("lang", "source", "term", "p", "terms", "term_block", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    )
    partial = slices.groupBy("lang", "low", "high", "term_block").applyInArrow(pair_sums, "lang string, source string, item string, value long")
    return partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
