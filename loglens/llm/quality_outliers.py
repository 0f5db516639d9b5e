"""Quality rules: plain text rules plus robust multivariate outliers.

Every document gets five text statistics. Two plain rules reject it outright
(too short, or mostly repeated eight-word passages). Among the rest, the
statistics of each language and source are compared with a
minimum-covariance-determinant (MCD) estimate of that group's centre and
covariance: the estimate comes from the half of the group that lies closest
to it, so junk documents cannot stretch it, and a document whose Mahalanobis
distance from it is extreme is rejected. The search for that half starts from
several places; of the halves found, the one with the smallest determinant
counts.

Everything is a built-in column expression or aggregation. A group is only
ever reduced to sums and percentiles, so its size does not matter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.lineage import Intermediates
from loglens.operators.lookup import bounded_broadcast

#: The transformed statistics that the distance is measured on.
FEATURES = ("word_length", "symbols", "repeated_lines", "repeated_words", "stuttered_words")
#: Spread that a statistic has at least, so that a group in which it hardly varies does not reject small deviations.
LEAST_SPREAD = (0.10, 0.05, 0.20, 0.20, 0.10)
#: Squared distance up to which a document is kept: 99.9 % of a chi-square distribution with 5 degrees of freedom.
MAX_DISTANCE2 = 20.52
#: The search starts at these percentiles of all statistics, and moves to the closest half of each group so often.
STARTS, STEPS = (0.5, 0.25, 0.75), 3
#: Makes the covariance of the closest half of normally distributed rows an estimate for all of them: 0.5 / P(chi-square with 7 degrees <= the median of that with 5).
HALF_TO_ALL = 1.912
#: Words that a document needs, and the percentage of its words that repeated windows may cover.
LEAST_WORDS, MOST_REPEATED = 20, 30

GAP = r"[ \x09-\x0D]+"
GAP_CHARS = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(GAP_CHARS))
    return F.when(trimmed != "", F.split(trimmed, GAP)).otherwise(F.array().cast("array<string>"))


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the statistics of every text. NULL counts as empty.

    ``word_chars``: characters in words. ``n_symbols``: characters of
    ``#*$%&|<>``. ``n_dup_lines``: lines with a word that equal an earlier
    line. ``n_repeat_words``: words inside eight-word windows that occur at
    least twice in the text, the first occurrence included. ``n_stuttered``:
    words equal to the word before.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^ \x09-\x0D]"))
    base = docs.select(
        *keep,
        words_of(text).alias("_words"),
        lines.alias("_lines"),
        F.length(F.regexp_replace(text, GAP, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    )
    own = [*keep, "word_chars", "n_symbols"]
    hashed = base.select(
        *own,
        F.size("_words").cast("long").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hash"),
    )
    own += ["n_words", "n_dup_lines"]
    stuttered = F.filter("_hash", lambda h, i: h == F.get("_hash", i - 1))
    windows = hashed.select(*own, F.size(stuttered).cast("long").alias("n_stuttered"), F.when(
        F.col("n_words") > 8,
        F.transform(F.sequence(F.lit(0), F.size("_hash") - 8), lambda i: F.xxhash64(*(F.get("_hash", i + k) for k in range(8)))),
    ).alias("_windows"))
    own += ["n_stuttered"]
    # Only texts in which a window repeats go on to the sort.
    ordered = windows.select(*own, F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ).alias("_sorted"))
    at = lambda k: F.get("_sorted", k)["h"]
    starts = ordered.select(*own, F.sort_array(F.transform(
        F.filter(F.transform("_sorted", lambda x, k: F.struct(x["i"].alias("i"), ((x["h"] == at(k - 1)) | (x["h"] == at(k + 1))).alias("again"))), lambda x: x["again"]),
        lambda x: x["i"],
    )).alias("_starts"))
    covered = F.aggregate(
        "_starts", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-8).alias("last")),
        lambda a, x: F.struct((a["n"] + F.least(F.lit(8), x - a["last"])).alias("n"), x.alias("last")),
        lambda a: a["n"],
    )
    return starts.select(*own, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _features() -> list[Column]:
    """Logarithms and square roots bring the statistics near to a normal
    shape; shares are damped for short texts, where they vary by chance."""
    words = F.col("n_words") + 50.0
    return [
        F.log((F.col("word_chars") + 250.0) / words),
        F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 100.0)),
        F.sqrt(F.col("n_dup_lines") / (F.col("n_dup_lines") + 20.0)),
        F.sqrt(F.col("n_repeat_words") / words),
        F.sqrt(F.col("n_stuttered") / words),
    ]


def _estimate(rows: DataFrame) -> DataFrame:
    """Per group and start: the means ``c`` of the features, and the Cholesky factor
    ``l`` of their covariance with the least spread added."""
    n = len(FEATURES)
    out = rows.groupBy("group", "start").agg(
        *(F.avg(f"x{i}").alias(f"c{i}") for i in range(n)),
        *((F.covar_pop(f"x{i}", f"x{j}") * HALF_TO_ALL).alias(f"v{i}{j}") for i in range(n) for j in range(i + 1)),
    )
    for j in range(n):
        for i in range(j, n):
            rest = F.col(f"v{i}{j}") + (LEAST_SPREAD[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return out.select("group", "start", *(f"c{i}" for i in range(n)), *(f"l{i}{j}" for i in range(n) for j in range(i + 1)))


def _distance2() -> Column:
    """Squared Mahalanobis distance of x from c: solve L z = x - c and sum the squares of z."""
    z: list[Column] = []
    for i in range(len(FEATURES)):
        rest = F.col(f"x{i}") - F.col(f"c{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * z[k]
        z.append(rest / F.col(f"l{i}{i}"))
    return reduce(lambda a, b: a + b, (v * v for v in z))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the statistics, ``base_failed``,
    ``distance2`` (NULL where a plain rule failed) and ``kept``.

    ``docs`` needs doc_id, text, lang and source; other columns are ignored.
    NULL text counts as empty and fails; NULL languages and sources form
    groups of their own; equal rows get equal verdicts. In a group of one or
    of equal documents nothing stands out, so none is rejected by distance.
    An empty table gives an empty result.
    """
    tables = Intermediates(docs.sparkSession)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    group = F.to_json(F.struct("lang", "source")).alias("group")
    rows = tables.save(
        text_statistics(docs.select("doc_id", "text", group), "doc_id", "group").withColumn("base_failed", failed)
    )
    measured = rows.where(~F.col("base_failed")).select("group", *(x.alias(f"x{i}") for i, x in enumerate(_features())))
    n = range(len(FEATURES))
    # Estimates have one row per group and start. They are stored and counted, then broadcast, so the rows of a large group stay where they are.
    # The starts: percentiles as the centre, the least spread in every direction.
    centres = measured.groupBy("group").agg(*(F.percentile_approx(f"x{i}", list(STARTS), 1000).alias(f"p{i}") for i in n))
    estimate = tables.save(centres.select("group", F.explode(F.sequence(F.lit(0), F.lit(len(STARTS) - 1))).alias("start"), *(f"p{i}" for i in n)).select(
        "group", "start", *(F.get(f"p{i}", "start").alias(f"c{i}") for i in n),
        *(F.lit(LEAST_SPREAD[i] if i == j else 0.0).alias(f"l{i}{j}") for i in n for j in range(i + 1)),
    ))
    for _ in range(STEPS):
        near = measured.join(bounded_broadcast(estimate), "group").select("group", "start", *(f"x{i}" for i in n), _distance2().alias("d2"))
        half = tables.save(near.groupBy("group", "start").agg(F.percentile_approx("d2", 0.5, 1000).alias("half")))
        estimate = tables.save(_estimate(near.join(bounded_broadcast(half), ["group", "start"]).where("d2 <= half")))
    # The product of the diagonal is the root of the determinant.
    determinant = reduce(lambda a, b: a * b, (F.col(f"l{i}{i}") for i in n))
    terms = [c for c in estimate.columns if c not in ("group", "start")]
    best = estimate.groupBy("group").agg(F.min_by(F.struct(*terms), F.struct(determinant, "start")).alias("best"))
    estimate = tables.save(best.select("group", "best.*"))
    judged = rows.select("*", *(x.alias(f"x{i}") for i, x in enumerate(_features()))).join(bounded_broadcast(estimate), "group", "left")
    distance = F.when(~F.col("base_failed"), _distance2())
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stuttered", "base_failed",
        distance.alias("distance2"),
        (~F.col("base_failed") & (distance <= MAX_DISTANCE2)).alias("kept"),
    )
