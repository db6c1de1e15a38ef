"""Documents whose text statistics are unlike those of their language and source.

A document is described by a few statistics of its words and lines, each transformed to be
roughly symmetric. For every group the minimum-covariance-determinant estimate of location and
scatter is fitted: of all documents the half that lies closest together counts, so that junk
does not shape the estimate that it is judged by. A document is rejected if its Mahalanobis
distance from that centre is too large.

Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.stages import stored
from orderlake.llm.tables import read_table

#: Characters that separate words, and those that count as symbols, as patterns.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Least standard deviation of each transformed statistic. More than half of all clean texts can
#: have no symbol or repeated line at all; without a floor any single one would be an outlier.
LEAST_SPREAD = {"word_length": 0.25, "symbols": 0.1, "repeated_lines": 0.25, "repeated_words": 0.12}

#: Concentration steps. Each can only lower the determinant, and the first few do nearly all of it.
STEPS = 4

#: The closest half of a normal sample in four dimensions has this share of the full covariance.
HALF_SHARE = 0.474

#: Squared distance beyond which a document is an outlier. The chi-squared distribution with
#: four degrees of freedom exceeds it once in a million.
MAX_DISTANCE = 33.4


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add word and line statistics of ``text`` (null: no words) to the documents.

    n_words; word_chars, the characters in words; n_symbols; n_dup_lines, the lines with a word
    that equal an earlier one; n_repeat_words, the words in windows of three that the text holds
    twice or more. Same-named columns are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Sorting each window's hash with its place brings equal windows together. Neighbours with
    # equal hashes are compared word by word.
    windows = F.expr("""
        transform(sequence(1, size(_words) - 2),
                  i -> named_struct('hash', xxhash64(_words[i - 1], _words[i], _words[i + 1]), 'place', i))""")
    equal = """
        w.hash = _windows[{0}].hash AND slice(_words, w.place, 3) = slice(_words, _windows[{0}].place, 3)"""
    again = F.expr(f"""
        sort_array(transform(filter(_windows, (w, i) ->
            i > 0 AND {equal.format("i - 1")} OR i < size(_windows) - 1 AND {equal.format("i + 1")}),
            w -> bigint(w.place)))""")
    covered = F.expr("""
        aggregate(_again, named_struct('n', 0L, 'end', 0L),
                  (s, p) -> named_struct('n', s.n + p + 3 - greatest(s.end, p), 'end', p + 3), s -> s.n)""")
    return (
        docs.withColumn("_words", words)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOL)).cast("long"))
        .withColumn("n_dup_lines", (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))
        .withColumn("_windows", F.when(F.size("_words") > 3, F.sort_array(windows)).otherwise(F.array().cast("array<struct<hash:bigint,place:int>>")))
        .withColumn("_again", again)
        .withColumn("n_repeat_words", covered)
        .drop("_words", "_windows", "_again")
    )


def _features() -> dict[str, Column]:
    """Transformed statistics that make up a document's vector, each near zero spread when clean."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbols": F.log1p(10 * F.col("n_symbols") / words),
        "repeated_lines": F.log1p("n_dup_lines"),
        "repeated_words": F.col("n_repeat_words") / words,
    }


def _with_distance(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance under each group's centre and triangular factor."""
    joined = rows.join(fit, rows["_lang"].eqNullSafe(fit["_fit_lang"]) & rows["_source"].eqNullSafe(fit["_fit_source"]), "left")
    names = list(LEAST_SPREAD)
    for i, x in enumerate(names):
        rest = F.col(f"_x_{x}") - F.col(f"_mean_{x}")
        for j in range(i):
            rest = rest - F.col(f"_l_{i}_{j}") * F.col(f"_y_{j}")
        joined = joined.withColumn(f"_y_{i}", rest / F.col(f"_l_{i}_{i}"))
    distance = sum((F.col(f"_y_{i}") * F.col(f"_y_{i}") for i in range(len(names))), F.lit(0.0))
    return joined.withColumn("_distance", distance)


def _factored(groups: DataFrame) -> DataFrame:
    """Replace covariances ``_c_i_j`` by the factor L of their matrix, with L L' equal to it."""
    names = list(LEAST_SPREAD)
    for i in range(len(names)):
        for j in range(i + 1):
            rest = F.col(f"_c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"_l_{i}_{k}") * F.col(f"_l_{j}_{k}")
            least = LEAST_SPREAD[names[i]]
            factor = F.sqrt(F.greatest(rest, F.lit(least * least))) if i == j else rest / F.col(f"_l_{j}_{j}")
            groups = groups.withColumn(f"_l_{i}_{j}", factor)
    kept = [f"_mean_{x}" for x in names] + [f"_l_{i}_{j}" for i in range(len(names)) for j in range(i + 1)]
    return groups.select(F.col("_lang").alias("_fit_lang"), F.col("_source").alias("_fit_source"), *kept)


def robust_fit(rows: DataFrame, steps: int = STEPS) -> DataFrame:
    """Minimum-covariance-determinant centre and factored scatter of each language and source.

    Starts from medians and quartile distances; each step then takes the closest half of a group
    by the last estimate and fits its mean and covariance. All of it is grouped aggregation that
    combines before the shuffle, so a source with most of the rows is no hot spot.
    """
    names = list(LEAST_SPREAD)
    quartiles = rows.groupBy("_lang", "_source").agg(*[
        F.percentile_approx(f"_x_{x}", [0.25, 0.5, 0.75], 10_000).alias(f"_q_{x}") for x in names])
    start = {f"_mean_{x}": F.col(f"_q_{x}")[1] for x in names}
    for i, x in enumerate(names):
        for j in range(i + 1):
            start[f"_c_{i}_{j}"] = F.pow((F.col(f"_q_{x}")[2] - F.col(f"_q_{x}")[0]) / 1.35, 2) if i == j else F.lit(0.0)
    fit = stored(_factored(quartiles.withColumns(start)), "outlier-fit")
    for _ in range(steps):
        near = _with_distance(rows, fit)
        half = near.groupBy("_lang", "_source").agg(F.percentile_approx("_distance", 0.5, 10_000).alias("_half")).select(
            F.col("_lang").alias("_half_lang"), F.col("_source").alias("_half_source"), "_half")
        inner = near.join(
            half, near["_lang"].eqNullSafe(half["_half_lang"]) & near["_source"].eqNullSafe(half["_half_source"])
        ).where("_distance <= _half")
        moments = [F.avg(f"_x_{x}").alias(f"_mean_{x}") for x in names] + [
            (F.covar_pop(f"_x_{names[i]}", f"_x_{names[j]}") / HALF_SHARE).alias(f"_c_{i}_{j}")
            for i in range(len(names)) for j in range(i + 1)]
        fit = stored(_factored(inner.groupBy("_lang", "_source").agg(*moments)), "outlier-fit")
    return fit


def judge(statistics: DataFrame) -> DataFrame:
    """Add base_failed, distance and kept to documents with their statistics, lang and source.

    base_failed: fewer than 50 words, or over half of the words in repeated windows. Documents
    that pass are compared with their group: distance is the squared Mahalanobis distance, and
    kept tells whether it is within bounds. A null lang or source is a group of its own.
    Repeated rows all count and get the same verdict.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = statistics.withColumn("base_failed", base_failed).withColumns(
        {"_lang": F.col("lang"), "_source": F.col("source")} | {f"_x_{k}": x for k, x in _features().items()})
    rows = stored(rows, "text-statistics")
    passed = rows.where("NOT base_failed").select("_lang", "_source", *[f"_x_{x}" for x in LEAST_SPREAD])
    judged = _with_distance(rows, robust_fit(passed))
    kept = ~F.col("base_failed") & (F.coalesce("_distance", F.lit(0.0)) <= MAX_DISTANCE)
    return judged.select(*statistics.columns, "base_failed", F.col("_distance").alias("distance"), kept.alias("kept"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line statistics of every document, and whether it fits its language and source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge(text_statistics(docs).drop("text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
