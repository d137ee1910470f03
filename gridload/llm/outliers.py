"""Quality rules that reject statistical outliers among documents.

Each document becomes a short vector of transformed statistics.  For every
language and source the minimum-covariance-determinant method estimates the
centre and spread of the ordinary documents: starting from medians, it
repeatedly keeps the three quarters of a group nearest to the current centre
and estimates anew from them, so junk cannot pull the estimate towards itself.
A document is rejected when its Mahalanobis distance is too large.

All of it is built-in column expressions.  One pass of estimation is one
aggregation of sums per group and distance bin, so a group of any size is
summed where its rows are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridload.llm.staging import materialise

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: A failing document has fewer words, or more than this percentage in repeated three-word windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Statistics of the vector with the least standard deviation taken for each,
#: since many are the same for nearly all clean documents.
FEATURES = {
    "log_words": 0.25,
    "word_length": 0.2,
    "symbols": 0.03,
    "repeated_words": 0.15,
    "repeated_lines": 0.12,
    "capitals": 0.08,
}

KEPT_SHARE = 0.75
PASSES = 4

#: Smaller groups are estimated together with the other small groups of their language,
#: then by their whole language, then by all documents.
MIN_GROUP = 200

#: The part that holds all documents.
EVERYTHING = "{}"

#: Median and rejection limit of squared distances: quantiles of the chi-squared
#: distribution with one degree of freedom per feature at 0.5 and 1 - 1e-9.
MEDIAN_DISTANCE = 5.348
MAX_DISTANCE = 54.0

#: Enough for a place in the longest array.
POSITION_BITS = 31


def word_statistics(documents: DataFrame, text: Column) -> DataFrame:
    """Add counts over words (runs without white space) to ``documents``.

    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (words inside
    three-word windows that occur at least twice) and n_capitals.  A null or
    blank text has zeros.
    """
    own = "_statistics_{}".format
    text = F.coalesce(text, F.lit(""))
    with_word = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0)
    found = documents.withColumns({own("words"): F.array_remove(F.split(text, SPACE), ""), own("lines"): with_word})
    words = F.col(own("words"))

    # A window is its hash with the place of its first word in the low bits, so
    # that sorting numbers brings equal windows together.  Other windows may share
    # what is left of the hash, so the few found this way are sorted by their words.
    place = (1 << POSITION_BITS) - 1
    window = F.transform(
        words,
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(~place).bitwiseOR(i.cast("long")),
    )
    found = found.withColumn(own("windows"), F.sort_array(F.slice(window, 1, F.greatest(F.size(words) - 2, F.lit(0)))))
    windows = F.col(own("windows"))
    same = lambda a, b: F.coalesce(a == b, F.lit(False))
    beside = lambda items, key: F.filter(
        items, lambda x, i: same(key(x), key(F.get(items, i + 1))) | same(key(x), key(F.get(items, i - 1)))
    )
    start = lambda w: w.bitwiseAND(place).cast("int")
    with_words = lambda w: F.struct(F.array(*(F.get(words, start(w) + k) for k in range(3))).alias("words"), start(w).alias("start"))
    alike = F.transform(beside(windows, lambda w: F.shiftright(w, POSITION_BITS)), with_words)
    found = found.withColumn(own("alike"), F.sort_array(alike))
    starts = F.transform(beside(F.col(own("alike")), lambda x: x["words"]), lambda x: x["start"])
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda s: F.array(s, s + 1, s + 2))))
    long_count = lambda count: count.cast("long")
    return found.withColumns(
        {
            "n_words": long_count(F.size(words)),
            "word_chars": long_count(F.length(F.array_join(words, ""))),
            "n_symbols": long_count(F.regexp_count(text, F.lit(SYMBOLS))),
            "n_dup_lines": long_count(F.size(own("lines")) - F.size(F.array_distinct(own("lines")))),
            "n_repeat_words": long_count(F.size(covered)),
            "n_capitals": long_count(F.regexp_count(text, F.lit("[A-Z]"))),
        }
    ).drop(own("words"), own("lines"), own("windows"), own("alike"))


def feature_vector() -> dict[str, Column]:
    """The features of a row of word statistics; shares are spread by the arcsine of their root."""
    share = lambda part, whole: F.asin(F.sqrt(F.least(F.lit(1.0), F.col(part) / F.greatest(F.col(whole), F.lit(1)))))
    return {
        "log_words": F.log1p("n_words"),
        "word_length": F.log1p(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))) * 2,
        "symbols": share("n_symbols", "word_chars"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "repeated_lines": F.asin(F.sqrt(F.col("n_dup_lines") / (F.col("n_dup_lines") + 10))),
        "capitals": share("n_capitals", "word_chars"),
    }


def squared_distance(names: Sequence[str]) -> Column:
    """Mahalanobis distance from a group's centre, by the inverse of its covariance."""
    off = [F.col(name) - F.col(f"m_{i}") for i, name in enumerate(names)]
    terms = [
        F.col("inverse")[i][j] * off[i] * off[j] * (1.0 if i == j else 2.0) for i in range(len(names)) for j in range(i + 1)
    ]
    return sum(terms, F.lit(0.0))


def with_inverse(moments: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Turn each group's means ``m_i`` and covariances ``c_i_j`` into means and the ``inverse`` covariance.

    The diagonal is raised by the square of each feature's least deviation.
    Sweeping a matrix on every pivot in turn leaves its negative inverse.
    """
    size = range(len(floors))
    covariance = F.array(
        *(F.array(*(F.col(f"c_{max(i, j)}_{min(i, j)}") + (floors[i] ** 2 if i == j else 0.0) for j in size)) for i in size)
    )

    def swept(matrix: Column, k: Column) -> Column:
        pivot = F.greatest(matrix[k][k], F.lit(1e-12))

        def entry(value: Column, i: Column, j: Column) -> Column:
            return (
                F.when((i == k) & (j == k), -1.0 / pivot)
                .when((i == k) | (j == k), value / pivot)
                .otherwise(value - matrix[i][k] * matrix[k][j] / pivot)
            )

        return F.transform(matrix, lambda row, i: F.transform(row, lambda value, j: entry(value, i, j)))

    negative = F.aggregate(F.sequence(F.lit(0), F.lit(len(floors) - 1)), covariance, swept)
    inverse = F.transform(negative, lambda row: F.transform(row, lambda value: -value))
    return moments.select("part", *(f"m_{i}" for i in size), inverse.alias("inverse"))


def first_estimate(vectors: DataFrame, names: Sequence[str], floors: Sequence[float]) -> DataFrame:
    """Medians as the centre and the middle half of each feature as its spread, without correlations."""
    quartiles = vectors.groupBy("part").agg(
        *(F.percentile_approx(x, [0.25, 0.5, 0.75], 2000).alias(f"q_{i}") for i, x in enumerate(names))
    )
    deviation = lambda i: (F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349
    moments = quartiles.select(
        "part",
        *(F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(len(names))),
        *(
            (deviation(i) * deviation(i) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
            for i in range(len(names))
            for j in range(i + 1)
        ),
    )
    return with_inverse(moments, floors)


def distance_bins(vectors: DataFrame, estimate: DataFrame, names: Sequence[str]) -> DataFrame:
    distance = squared_distance(names)
    return vectors.join(estimate, "part").withColumn("bin", F.round(F.log(F.greatest(distance, F.lit(0.0)) + 1e-3) * 20).cast("int"))


def next_estimate(vectors: DataFrame, estimate: DataFrame, names: Sequence[str], floors: Sequence[float]) -> DataFrame:
    """Estimate each group anew from the share of it that is nearest to the last estimate."""
    size = range(len(names))
    sums = (
        distance_bins(vectors, estimate, names)
        .groupBy("part", "bin")
        .agg(
            F.count("*").alias("n"),
            *(F.sum(names[i]).alias(f"s_{i}") for i in size),
            *(F.sum(F.col(names[i]) * F.col(names[j])).alias(f"s_{i}_{j}") for i in size for j in range(i + 1)),
        )
    )
    running, whole = Window.partitionBy("part").orderBy("bin"), Window.partitionBy("part")
    nearest = sums.withColumns(
        {"nearer": F.sum("n").over(running) - F.col("n"), "all": F.sum("n").over(whole)}
    ).where(F.col("nearer") < KEPT_SHARE * F.col("all"))
    total = nearest.groupBy("part").agg(*(F.sum(x).alias(x) for x in sums.columns if x not in ("part", "bin")))
    moments = total.select(
        "part",
        *((F.col(f"s_{i}") / F.col("n")).alias(f"m_{i}") for i in size),
        *(
            (F.col(f"s_{i}_{j}") / F.col("n") - F.col(f"s_{i}") * F.col(f"s_{j}") / F.col("n") / F.col("n")).alias(f"c_{i}_{j}")
            for i in size
            for j in range(i + 1)
        ),
    )
    return with_inverse(moments, floors)


def distance_scale(vectors: DataFrame, estimate: DataFrame, names: Sequence[str]) -> DataFrame:
    """The estimate with ``scale``: each group's median squared distance by its expected value, at least 1."""
    counts = distance_bins(vectors, estimate, names).groupBy("part", "bin").agg(F.count("*").alias("n"))
    running, whole = Window.partitionBy("part").orderBy("bin"), Window.partitionBy("part")
    median = (
        counts.withColumns({"upto": F.sum("n").over(running), "all": F.sum("n").over(whole)})
        .where(F.col("upto") >= F.col("all") / 2)
        .groupBy("part")
        .agg(F.greatest(F.lit(1.0), F.exp(F.min("bin") / 20) / MEDIAN_DISTANCE).alias("scale"))
    )
    return estimate.join(median, "part")


def groups_with_parts(measured: DataFrame) -> DataFrame:
    """Each language and source with the ``part`` of the documents that it is measured by.

    ``parts`` are those that its own documents help to estimate: that one, and
    the whole language where some small source needs it.
    """
    languages = Window.partitionBy("language")
    large, n = F.col("n") >= MIN_GROUP, F.col("n")
    whole = F.to_json(F.struct(F.col("language").alias("whole")))
    part = (
        F.when(large, F.to_json(F.struct("language", "origin")))
        .when(F.sum(F.when(large, 0).otherwise(n)).over(languages) >= MIN_GROUP, F.to_json(F.struct("language")))
        .when(F.sum(n).over(languages) >= MIN_GROUP, whole)
        .otherwise(EVERYTHING)
    )
    groups = measured.groupBy("language", "origin").agg(F.count_if(~F.col("base_failed")).alias("n")).withColumn("part", part)
    whole_used = F.max(F.col("part") == whole).over(languages)
    parts = F.when(whole_used, F.array_distinct(F.array("part", whole))).otherwise(F.array("part"))
    return groups.select("language", "origin", "part", parts.alias("parts"))


def quality_verdicts(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language: str = "lang",
    source: str = "source",
) -> DataFrame:
    """One row per input row: id, word statistics, base_failed, distance and kept.

    ``distance`` is the scaled squared Mahalanobis distance within the row's
    group.  Documents that fail the base rules are not kept and take no part in
    the estimates.  A null language or source is a group of its own.  A group
    with fewer than :data:`MIN_GROUP` documents is measured by the smallest of
    these that has as many: the small groups of its language together, the
    whole language, all documents.  Distance is null only if every document
    fails the base rules.  Repeated rows get equal verdicts.
    """
    measured = word_statistics(
        documents.select(
            F.col(id_column).alias("id"),
            F.coalesce(F.col(language), F.lit("")).alias("language"),
            F.coalesce(F.col(source), F.lit("")).alias("origin"),
            F.col(text_column).alias("text"),
        ),
        F.col("text"),
    ).drop("text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = materialise(measured.withColumn("base_failed", failed).withColumns(feature_vector()), "word-statistics")

    names, floors = list(FEATURES), list(FEATURES.values())
    groups = materialise(groups_with_parts(measured), "outlier-groups")
    if not groups.where(F.col("part") == EVERYTHING).isEmpty():
        groups = groups.withColumn("parts", F.array_union("parts", F.array(F.lit(EVERYTHING))))
    grouped = measured.join(groups, ["language", "origin"])
    vectors = grouped.where("not base_failed").select(F.explode("parts").alias("part"), *names)

    estimate = first_estimate(vectors, names, floors)
    for _ in range(PASSES):
        estimate = materialise(next_estimate(vectors, estimate, names, floors), "outlier-estimates")
    # Written, so that its size is known and a small one is broadcast instead of gathering each part in one task.
    estimate = materialise(distance_scale(vectors, estimate, names), "outlier-scales")

    distance = squared_distance(names) / F.col("scale")
    return (
        grouped.join(estimate, "part", "left")
        .withColumn("distance", distance)
        .select(
            F.col("id").alias(id_column),
            *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"),
            (~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)).alias("kept"),
            "distance",
        )
    )
