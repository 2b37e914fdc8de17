"""Reject documents that are empty, repetitive or statistical outliers.

Each text gets simple statistics. Two fixed rules come first. The rest is
judged by robust multivariate outlier detection: for every language and source,
the minimum covariance determinant (MCD) estimate describes the bulk of the
documents, and a document far from it by Mahalanobis distance is rejected.

The estimate is found by concentration steps. From each of two robust starts,
the closest part of the documents gives a new mean and covariance, and so on;
the start with the smaller determinant wins. The steps are grouped aggregates
over a small table of statistics, so no group is ever held by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.llm.storage import stored
from chatlake.llm.text import split_words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"

# Share of the documents that the estimate rests on, and concentration steps.
CORE_SHARE = 0.75
STEPS = 3
# Strata with fewer judged documents use their language's estimate, and languages
# with fewer that of all documents. Only a corpus with fewer gives no verdict.
MIN_STRATUM = 100
# The smallest spread a feature is credited with, so that a feature which is
# nearly constant in a stratum doesn't make tiny deviations count. In feature
# order: symbols per character, word length, repeated words, breaks.
MIN_SPREAD = (0.02, 0.05, 0.08, 0.05)
# Distance, in robust standard deviations, beyond which a document is rejected.
MAX_DISTANCE = 10.0

_DIMENSIONS = len(MIN_SPREAD)


def _repeated_words(words: Column, ordered: Column) -> Column:
    """Starts of three-word windows that occur at least twice, in order.

    ``ordered`` holds one number per window, sorted: its hash with the lowest
    part replaced by its position, so equal windows are neighbours. Neighbours
    that agree in the hash part are compared word by word.
    """
    n = F.size(words).cast("long")

    def both(a: Column, b: Column) -> Column:
        equal = (a - a % n) == (b - b % n)
        for step in range(3):
            equal = equal & (
                F.get(words, (a % n).cast("int") + step) == F.get(words, (b % n).cast("int") + step)
            )
        return F.when(equal, F.array(a % n, b % n))

    pairs = F.filter(F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)), both), F.isnotnull)
    return F.sort_array(F.array_distinct(F.flatten(pairs)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Pack each row as ``document`` and add ``statistics`` of its whole text.

    Store the result before filtering on it: a filter on a statistic makes
    Spark compute it once more.
    """
    text = F.coalesce(F.col("document.text"), F.lit(""))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    split = packed.select(
        "document",
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t-\r]")).alias("lines"),
        (F.size(F.split(text, f"[{SYMBOLS}]", -1)) - 1).alias("n_symbols"),
    )
    hashed = split.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    n = F.size("words")

    twos = F.zip_with("hashes", F.slice("hashes", 2, n), lambda a, b: F.xxhash64(a, b))
    threes = F.zip_with(twos, F.slice("hashes", 3, n), lambda a, b: F.xxhash64(a, b))

    def placed(key: Column, at: Column) -> Column:
        positive = F.shiftrightunsigned(key, 2)
        return positive - positive % n + at

    keyed = hashed.withColumn(
        "ordered",
        F.when(n >= 3, F.sort_array(F.transform(F.slice(threes, 1, F.greatest(n - 2, F.lit(0))), placed)))
        .otherwise(F.array().cast("array<bigint>")),
    )
    marked = keyed.withColumn("starts", _repeated_words(F.col("words"), F.col("ordered")))
    covered = F.zip_with(
        "starts",
        F.slice("starts", 2, F.size("starts")),
        lambda start, following: F.least(F.coalesce(following - start, F.lit(3)), F.lit(3)),
    )
    return marked.select(
        "document",
        F.struct(
            n.cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.col("n_symbols").cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_repeat_words"),
        ).alias("statistics"),
    )


def base_failed() -> Column:
    """The fixed rules: too few words, or more than half of them repeated."""
    s = "statistics"
    return (F.col(f"{s}.n_words") < MIN_WORDS) | (
        F.col(f"{s}.n_repeat_words") * 100 > F.col(f"{s}.n_words") * MAX_REPEATED_PERCENT
    )


def _features() -> Column:
    """Transformed statistics: rates per word or character on a bounded or log scale."""
    s = F.col("statistics")
    words = F.greatest(s["n_words"], F.lit(1))
    return F.array(
        F.sqrt(s["n_symbols"] / F.greatest(s["word_chars"], F.lit(1))),
        F.log(F.greatest(s["word_chars"], F.lit(1)) / words),
        F.sqrt(s["n_repeat_words"] / words),
        F.sqrt(s["n_dup_lines"] / words),
    )


def _stratum(*columns: str) -> Column:
    """One text per combination of ``columns``; nulls are groups too."""
    keys = [F.coalesce(F.col(f"document.{c}"), F.lit("\0")) for c in columns]
    return F.concat_ws("\1", F.lit(str(len(columns))), *keys)


def _strata() -> list[Column]:
    """A document's strata, the narrowest first."""
    return [_stratum("lang", "source"), _stratum("lang"), _stratum()]


def _distance() -> Column:
    """Mahalanobis distance: the length of the deviation after scaling it to unit spread."""
    scaled = [
        " + ".join(f"scaling[{i * _DIMENSIONS + j}] * (features[{j}] - mean[{j}])" for j in range(i + 1))
        for i in range(_DIMENSIONS)
    ]
    return F.expr("sqrt(" + " + ".join(f"pow({value}, 2)" for value in scaled) + ")")


def _moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mean, inverse Cholesky factor of the covariance and log determinant per group."""
    size = range(_DIMENSIONS)
    pairs = [(i, j) for i in size for j in range(i + 1)]
    sums = rows.groupBy(*keys).agg(
        *[F.expr(f"avg(features[{i}]) AS m{i}") for i in size],
        *[F.expr(f"covar_pop(features[{i}], features[{j}]) AS c{i}{j}") for i, j in pairs],
    )
    # Each expression may use the ones before it. l: the factor; w: its inverse,
    # which turns deviations into independent ones of unit spread.
    steps = []
    for i, j in pairs:
        rest = f"c{i}{j}" + "".join(f" - l{i}{k} * l{j}{k}" for k in range(j))
        if i == j:
            steps.append(f"sqrt(greatest({rest} + {MIN_SPREAD[i] ** 2:.8f}D, 1e-12D)) AS l{i}{i}")
        else:
            steps.append(f"({rest}) / l{j}{j} AS l{i}{j}")
    for i, j in pairs:
        rest = ("1D" if i == j else "0D") + "".join(f" - l{i}{k} * w{k}{j}" for k in range(j, i))
        steps.append(f"({rest}) / l{i}{i} AS w{i}{j}")
    square = [f"w{i}{j}" if j <= i else "0D" for i in size for j in size]
    return sums.selectExpr("*", *steps).selectExpr(
        *keys,
        f"array({', '.join(f'm{i}' for i in size)}) AS mean",
        f"array({', '.join(square)}) AS scaling",
        f"{' + '.join(f'ln(l{i}{i})' for i in size)} AS log_det",
    )


def fit(rows: DataFrame) -> DataFrame:
    """MCD estimates from rows with ``document`` (lang, source), ``statistics`` and
    ``features``.

    Returns one row per stratum that has enough documents: stratum, mean and
    scaling. Rows that fail the fixed rules don't take part.
    """
    points = stored(
        rows.where(~base_failed())
        .select("features", F.array(*_strata()).alias("strata"))
        .select("features", F.explode("strata").alias("stratum")),
        "quality-points",
    )
    # Starts: medians with median-based spreads, and plain moments.
    quartiles = points.groupBy("stratum").agg(
        F.count("*").alias("n"),
        *[
            F.percentile_approx(F.col("features")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}")
            for i in range(_DIMENSIONS)
        ],
    )
    spread = [
        F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(MIN_SPREAD[i]))
        for i in range(_DIMENSIONS)
    ]
    diagonal = [
        1 / spread[i] if i == j else F.lit(0.0) for i in range(_DIMENSIONS) for j in range(_DIMENSIONS)
    ]
    robust = quartiles.where(F.col("n") >= MIN_STRATUM).select(
        "stratum",
        F.lit(0).alias("start"),
        F.array(*[F.col(f"q{i}")[1] for i in range(_DIMENSIONS)]).alias("mean"),
        F.array(*diagonal).alias("scaling"),
        F.lit(0.0).alias("log_det"),
    )
    plain = _moments(points, ["stratum"]).select(
        "stratum", F.lit(1).alias("start"), "mean", "scaling", "log_det"
    )
    estimates = stored(
        robust.unionByName(plain.join(robust.select("stratum"), "stratum", "left_semi")),
        "quality-start",
    )
    for _ in range(STEPS):
        placed = points.join(estimates, "stratum").select(
            "stratum", "start", "features", _distance().alias("distance")
        )
        reach = stored(
            placed.groupBy("stratum", "start").agg(
                F.percentile_approx("distance", CORE_SHARE, 1000).alias("reach")
            ),
            "quality-reach",
        )
        core = placed.join(reach, ["stratum", "start"]).where(F.col("distance") <= F.col("reach"))
        estimates = stored(_moments(core, ["stratum", "start"]), "quality-step")
    best = F.min_by(F.struct("mean", "scaling"), F.struct("log_det", "start"))
    return stored(
        estimates.groupBy("stratum").agg(best.alias("best")).select("stratum", "best.*"),
        "quality-estimates",
    )


def judge(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` (null without an estimate) and ``kept``."""
    placed = rows
    for i, stratum in enumerate(_strata()):
        own = estimates.select(
            F.col("stratum").alias(f"stratum_{i}"), F.struct("mean", "scaling").alias(f"estimate_{i}")
        )
        placed = placed.join(own, stratum == F.col(f"stratum_{i}"), "left")
    best = F.coalesce(*[F.col(f"estimate_{i}") for i in range(len(_strata()))])
    placed = placed.withColumn("best", best).select(*rows.columns, "best.*")
    far = F.coalesce(F.col("distance") > MAX_DISTANCE, F.lit(False))
    return (
        placed.withColumn("distance", _distance())
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~far)
        .select("document", "statistics", "base_failed", "distance", "kept")
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: its statistics and the verdict.

    A null text has no words and fails. Null languages and sources form groups
    of their own. Repeated rows are judged alike; other columns are ignored.
    """
    measured = stored(
        with_statistics(docs.select("doc_id", "text", "lang", "source")).select(
            F.struct("document.doc_id", "document.lang", "document.source").alias("document"),
            "statistics",
            _features().alias("features"),
        ),
        "quality-statistics",
    )
    return judge(measured, fit(measured)).select(
        "document.doc_id", "statistics.*", "base_failed", "kept", "distance"
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged.

    All rows of a rejected doc_id go; rows without an id stay.
    """
    rejected = stored(quality_report(docs).where("NOT kept").select("doc_id").distinct(), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
