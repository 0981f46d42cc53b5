"""Quality rules: robust multivariate outliers among the documents' statistics.

For each language and source, a minimum-covariance-determinant estimate gives
the centre and spread of the statistics of its typical documents: starting from
medians, the mean and covariance of the closest documents are taken again and
again, so that outliers have no say in them.  Documents too far from the centre,
by Mahalanobis distance, are rejected.  Everything here is a DataFrame
expression or an aggregate; a group is never gathered.
"""

from __future__ import annotations

from math import exp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch

WHITE = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
#: Words in a window that may be repeated.
WINDOW = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Transformed statistics.
SIZE = 4


def text_statistics(docs: DataFrame, text_col: str, **keep: Column) -> DataFrame:
    """``keep`` and counts of words, their characters, symbols, repeated lines and repeated words of each document.

    A null text counts as empty.  A word is repeated if it stands in a window of
    five words that the text holds twice or more.
    """
    trimmed = F.btrim("text", F.lit(WHITE))
    count = F.size("hashes")
    windows = F.transform("hashes", lambda x, i: F.xxhash64(x, *[F.get("hashes", i + k) for k in range(1, WINDOW)]))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    # Equal windows are neighbours once sorted.
    ordered = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    again = F.filter("ordered", lambda x, i: x["w"].eqNullSafe(F.get("ordered", i - 1)["w"])
                     | x["w"].eqNullSafe(F.get("ordered", i + 1)["w"]))
    covered = F.array_distinct(F.flatten(F.transform(again, lambda x: F.sequence(x["i"], x["i"] + WINDOW - 1))))
    counts = {
        "n_words": count, "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)), "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines"))}
    return (docs.select(F.coalesce(text_col, F.lit("")).alias("text"), F.struct(*[c.alias(k) for k, c in keep.items()]).alias("kept"))
            .select("kept", "text", lines.alias("lines"), F.when(trimmed == "", F.array().cast("array<string>"))
                    .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("words"))
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
            .select("kept", *[c.cast("long").alias(k) for k, c in counts.items()],
                    F.slice(windows, F.lit(1), F.greatest(count - (WINDOW - 1), F.lit(0))).alias("windows"))
            .withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered))
            .select("kept.*", *counts, F.when(F.col("ordered").isNull(), 0).otherwise(F.size(covered)).cast("long")
                    .alias("n_repeat_words")))


def _below(x: float, half: int) -> float:
    """Chi-squared distribution function for ``2 * half`` degrees of freedom."""
    term = total = 1.0
    for k in range(1, half):
        term *= x / 2 / k
        total += term
    return 1 - exp(-x / 2) * total


def _chi_squared(share: float, half: int) -> float:
    """The value below which a chi-squared variable with ``2 * half`` degrees of freedom lies with this probability."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _below(middle, half) < share else (low, middle)
    return high


def _distance(values: list[Column], centre: list[Column], cov: dict[tuple[int, int], Column]) -> tuple[dict[str, Column], Column]:
    """Squared Mahalanobis distance by Cholesky factors: the factors of a group in order, and a row's distance from them."""
    factors: dict[str, Column] = {}
    for i in range(SIZE):
        for j in range(i + 1):
            rest = cov[j, i]
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            factors[f"l{i}{j}"] = F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}")
    steps: list[Column] = []
    for i in range(SIZE):
        rest = values[i] - centre[i]
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * steps[k]
        steps.append(rest / F.col(f"l{i}{i}"))
    return factors, sum((s * s for s in steps[1:]), steps[0] * steps[0])


def robust_distances(rows: DataFrame, scratch: Scratch, core: float = 0.75, steps: int = 4, floor: float = 0.1) -> DataFrame:
    """Add ``distance``, the squared robust distance from the centre of the row's ``group``, to stored rows.

    ``x0`` to ``x3`` hold the transformed statistics.  Rows that aren't ``typical``
    get a distance but take no part in the estimates.  Each of the ``steps`` takes
    the mean and covariance of the share ``core`` of rows that were closest.
    ``floor`` is a spread in each statistic that never counts as unusual; it
    keeps groups of few or equal documents from rejecting all others.
    """
    x = [F.col(f"x{i}") for i in range(SIZE)]
    pairs = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]
    cut = _chi_squared(core, SIZE // 2)
    scale = core / _below(cut, SIZE // 2 + 1)  # the closest rows spread less than all
    used = rows.filter("typical")
    centres = scratch.store(used.groupBy("group").agg(*[F.percentile_approx(c, 0.5, 1000).alias(f"m{i}") for i, c in enumerate(x)]))
    apart = sum(((x[i] - F.col(f"m{i}")) ** 2 for i in range(1, SIZE)), (x[0] - F.col("m0")) ** 2)
    for step in range(steps):
        near = used.join(centres, "group").withColumn("d", apart)
        limits = scratch.store(near.groupBy("group").agg(F.percentile_approx("d", core, 1000).alias("limit")))
        moments = (near.join(limits, "group").filter("d <= limit").groupBy("group")
                   .agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(x)],
                        *[F.covar_pop(x[i], x[j]).alias(f"c{i}{j}") for i, j in pairs]))
        cov = {(i, j): F.col(f"c{i}{j}") * scale + (floor * floor if i == j else 0.0) for i, j in pairs}
        factors, apart = _distance(x, [F.col(f"m{i}") for i in range(SIZE)], cov)
        for name, factor in factors.items():
            moments = moments.withColumn(name, factor)
        centres = scratch.store(moments.select("group", *[f"m{i}" for i in range(SIZE)], *factors))
    return rows.join(centres, "group", "left").withColumn("distance", apart).select(*rows.columns, "distance")


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", least_words: int = 10, most_repeated: int = 20, rejected: float = 1e-6) -> DataFrame:
    """``id_col``, the text statistics, ``base_failed``, ``distance`` and ``kept`` for each document.

    ``base_failed`` marks texts of fewer than ``least_words`` words, or with more
    than ``most_repeated`` percent of repeated words.  Of the others, those are
    rejected whose robust distance a normal document exceeds with probability
    ``rejected``.  A null text counts as empty; null languages and sources form
    groups of their own.
    """
    scratch = Scratch(docs.sparkSession, "quality_rules")
    words = F.greatest("n_words", F.lit(1))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    features = [
        F.log((F.col("word_chars") + 100) / (F.col("n_words") + 20)),  # a few words tell little about word length
        F.log1p(F.col("n_symbols") / words),
        F.log1p(10 * F.col("n_dup_lines") / words),
        F.col("n_repeat_words") / words]
    group = F.struct(F.col(lang_col).isNull(), F.coalesce(lang_col, F.lit("")), F.col(source_col).isNull(), F.coalesce(source_col, F.lit("")))
    rows = scratch.store(text_statistics(docs, text_col, id=F.col(id_col), group=F.to_json(group)).select(
        "id", "group", *STATISTICS, failed.alias("base_failed"), (~failed).alias("typical"),
        *[f.alias(f"x{i}") for i, f in enumerate(features)]))
    far = F.coalesce(F.col("distance") > _chi_squared(1 - rejected, SIZE // 2), F.lit(False))
    return robust_distances(rows, scratch).select(
        F.col("id").alias(id_col), *STATISTICS, "base_failed", (~F.col("base_failed") & ~far).alias("kept"), "distance")
