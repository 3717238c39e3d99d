"""Document quality: fixed rules, then robust outliers among documents of one language and source.

Each text is described by counts. The counts become a vector of logarithms and
shares, and for every language and source a minimum-covariance-determinant
estimate gives the centre and spread of its ordinary documents: starting from
medians, it refits on the three quarters of the documents that lie nearest,
again and again. A document far from the centre in Mahalanobis distance is
rejected.

NULL texts count as empty and fail the fixed rules. NULL languages and sources
are groups like any other. A group of one or a few documents has its own centre
and the smallest spread, so it keeps them. Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.llm.text import SPACE, words
from costline.sources.snapshots import snapshot_path, write_snapshot

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 3  # words
#: Smallest standard deviation of each statistic. Most documents have no symbols
#: or repeats at all, and the first one that has a few is no outlier.
LEAST_SPREAD = (0.5, 0.1, 0.05, 0.15, 0.15)
NEAREST = 0.75  # share of a group's documents that its estimate rests on
STEPS = 3  # refits; each can only shrink the determinant, and later ones hardly do


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` packed as ``row``, and the counts of its text.

    ``n_words`` and ``word_chars`` (code points) describe words between ASCII
    white space, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` lines
    with a word that equal an earlier line, and ``n_repeat_words`` words inside
    three-word windows that occur twice or more in the text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # One select per step: what a lambda reads from outside must be a column, or it is worked out for every item.
    found = docs.select(F.struct("*").alias("row"), text.alias("t"), words(text).alias("w"))
    found = found.select(
        "row", F.size("w").cast("long").alias("n_words"), F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split("t", "\n"), lambda x: x.rlike("[^ \\t-\\r]")).alias("lines"),
        F.transform(F.slice("w", 1, F.greatest(F.size("w") - (WINDOW - 1), F.lit(0))),
                    lambda x, i: F.xxhash64(x, *[F.get(F.col("w"), i + k) for k in range(1, WINDOW)])).alias("windows"))
    # Sorting long numbers is quick, so each window becomes one: the upper bits of its hash, then its place.
    # Equal windows then stand side by side. ``places`` is a power of two above every place.
    found = found.withColumn("places", F.pow(F.lit(2.0), F.ceil(F.log2(F.size("windows") + F.lit(1)))).cast("long"))
    found = found.withColumn("packed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: h.bitwiseAND(-F.col("places")).bitwiseOR(i.cast("long"))))))
    same = lambda a, b: F.coalesce(a.bitwiseXOR(b).bitwiseAND(-F.col("places")) == 0, F.lit(False))
    twice = F.filter("packed", lambda x, i: same(x, F.get("packed", i + 1)) | same(x, F.get("packed", i - 1)))
    found = found.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(F.col("places") - 1))))
    # Each repeated window covers the words up to the next one, its own width at most.
    gaps = F.transform("starts", lambda at, i: F.least(F.get("starts", i + 1) - at, F.lit(WINDOW)))
    covered = F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b)
    return found.select("row", *COUNTS[:3],
                        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), F.size("lines").alias("n_lines"))


def _statistics() -> list[Column]:
    """The vector that is judged: logarithms of sizes, square roots of shares."""
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return [F.log1p("n_words"), F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))),
            share("n_symbols", "word_chars"), share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words")]


SIZE = len(LEAST_SPREAD)
PAIRS = [(i, j) for i in range(SIZE) for j in range(i + 1)]


def _distance(points: DataFrame, estimates: DataFrame, how: str = "inner") -> DataFrame:
    """``points`` with the squared Mahalanobis distance ``far`` from the estimate of their group.

    The covariance's Cholesky factor and the distance are worked out a column at
    a time, each from the ones before it.
    """
    factors = estimates
    for i, j in PAIRS:
        rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        factors = factors.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    factors = factors.select("of", *[f"m{i}" for i in range(SIZE)], *[f"l{i}{j}" for i, j in PAIRS])
    found = points.join(factors, points.group.eqNullSafe(factors.of), how)
    for i in range(SIZE):
        rest = F.col("x")[i] - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * F.col(f"y{k}") for k in range(i)), F.lit(0.0))
        found = found.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    return found.select(*points.columns, sum(F.col(f"y{i}") * F.col(f"y{i}") for i in range(SIZE)).alias("far"))


def _estimate(points: DataFrame) -> DataFrame:
    """Mean and covariance of each group's points, no spread being under the smallest."""
    x = F.col("x")
    return points.groupBy(F.col("group").alias("of")).agg(
        *[F.avg(x[i]).alias(f"m{i}") for i in range(SIZE)],
        *[(F.covar_pop(x[i], x[j]) + (LEAST_SPREAD[i] ** 2 if i == j else 0.0)).alias(f"c{i}{j}") for i, j in PAIRS])


def ordinary(points: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate for each ``group`` of the vectors ``x``.

    Each refit is written to the shared work folder: a few numbers a group, and
    of a known size, which lets Spark join them without moving the points.
    """
    kept = lambda estimates: write_snapshot(estimates, snapshot_path(points.sparkSession, "quality-estimates"))
    median = points.groupBy(F.col("group").alias("of")).agg(
        *[F.percentile_approx(F.col("x")[i], 0.5).alias(f"m{i}") for i in range(SIZE)])
    estimates = kept(median.withColumns({f"c{i}{j}": F.lit(LEAST_SPREAD[i] ** 2 if i == j else 0.0) for i, j in PAIRS}))
    for _ in range(STEPS):
        placed = _distance(points, estimates)
        reach = placed.groupBy(F.col("group").alias("of")).agg(F.percentile_approx("far", NEAREST).alias("reach"))
        estimates = kept(_estimate(placed.join(reach, placed.group.eqNullSafe(reach.of)).where("far <= reach")))
    return estimates


def quality_verdicts(docs: DataFrame, carry: list[str] | None = None, min_words: int = 50, max_repeat_percent: int = 50,
                     max_distance: float = 6.0, text_col: str = "text",
                     group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The columns ``carry`` (all, if None) packed as ``row``, the text's counts, ``base_failed`` and ``kept``.

    Documents under ``min_words`` words, or with more than ``max_repeat_percent``
    per cent of them in repeated windows, fail the fixed rules. Others are kept
    if they lie within ``max_distance`` of their group's centre.

    The counts and what is carried are written once to the shared work folder,
    so texts are read once; refits read only the vectors.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    row = "row" if carry is None else F.struct(*[F.col(f"row.{c}") for c in carry]).alias("row")
    counted = write_snapshot(text_counts(docs, text_col).select(
        row, *COUNTS, failed.alias("base_failed"), F.struct(*[F.col(f"row.{c}") for c in group_cols]).alias("group"),
        F.array(*_statistics()).alias("x")), snapshot_path(docs.sparkSession, "quality-counts"))
    estimates = ordinary(counted.where("NOT base_failed").select("group", "x"))
    # Groups without any document that passes the fixed rules have no estimate and need none.
    judged = _distance(counted, estimates, "left")
    return judged.select("row", *COUNTS, "base_failed",
                         (~F.col("base_failed") & F.coalesce(F.col("far") <= max_distance ** 2, F.lit(False))).alias("kept"))
