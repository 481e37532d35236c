"""Per-group regression tests as distributed aggregates.

Word-rating association fits, for each vocabulary word, rating on the word's relative
frequency, without and with a control (verified purchase), all variables z-scored and no
intercept. That reduces to correlations, so each fit needs only a handful of sums:

    without control  beta = r_xy,  R2 = r_xy^2,  dof = n - 2
    with control     beta = (r_xy - r_xz r_yz) / (1 - r_xz^2)
                     b    = (r_yz - r_xz r_xy) / (1 - r_xz^2)
                     R2   = beta r_xy + b r_yz,  dof = n - 3
    both             t = beta sqrt(dof / (1 - R2)),  p = one-sided Student-t tail of t

Reviews without the word have x = 0 and add nothing to any sum over x, so the per-word sums
run over the sparse (review, word) rows only and the reviews x vocabulary grid is never built.
The corpus moments of rating and control are one-row scalar subqueries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.functions.stats import (ROUNDING, ZERO_VARIANCE_TOLERANCE, t_from_r2,
                                       t_tail_one_sided)


def _add_model(df: DataFrame, beta: Column, r2: Column, dof: Column, suffix: str) -> DataFrame:
    """Add ``beta, t, p``; all NULL where ``beta`` is or ``dof`` is not positive."""
    beta_name, t_name = f"beta{suffix}", f"t{suffix}"
    settled = F.when(F.abs(beta) < ROUNDING, F.lit(0.0)).otherwise(beta)
    df = df.withColumns({beta_name: F.when(dof > 0, settled), "_r2": r2})
    df = df.withColumn(t_name, t_from_r2(F.col(beta_name), F.col("_r2"), dof))
    return df.withColumn(f"p{suffix}", t_tail_one_sided(F.col(t_name), dof)).drop("_r2")


def add_plain_model(df: DataFrame, suffix: str = "") -> DataFrame:
    """Standardised regression of y on x from the columns ``n`` and ``r_xy``."""
    r = F.col("r_xy")
    beta = F.when(F.lit(1.0) - r * r < ROUNDING, F.signum(r)).otherwise(r)
    return _add_model(df, beta, r * r, (F.col("n") - 2).cast("double"), suffix)


def add_controlled_model(df: DataFrame, suffix: str = "") -> DataFrame:
    """Standardised regression of y on x and a control z, from the columns ``n``, ``r_xy``,
    ``r_xz`` and ``r_yz``. ``beta``, ``t`` and ``p`` are those of x; NULL when x and z are
    collinear."""
    xy, xz, yz = F.col("r_xy"), F.col("r_xz"), F.col("r_yz")
    df = df.withColumn("_own", F.lit(1.0) - xz * xz)
    df = df.withColumns({"_bx": F.when(F.col("_own") >= ROUNDING, (xy - xz * yz) / F.col("_own")),
                         "_bz": F.when(F.col("_own") >= ROUNDING, (yz - xz * xy) / F.col("_own"))})
    r2 = F.col("_bx") * xy + F.col("_bz") * yz
    fitted = _add_model(df, F.col("_bx"), r2, (F.col("n") - 3).cast("double"), suffix)
    return fitted.drop("_own", "_bx", "_bz")


def word_rating_tests(observations: DataFrame, frequencies: DataFrame, n_tests: int = 1000,
                      y: str = "y", z: str = "z", by: Sequence[str] = ()) -> DataFrame:
    """Per-word tests from sparse frequencies.

    ``observations`` has one row per review with numeric ``y`` (rating) and ``z`` (control);
    ``frequencies`` has rows ``word, x, y, z`` for the non-zero relative frequencies. With
    ``by``, both hold these columns and each of their groups is a study of its own.
    Returns by, word, n, beta, t, p, p_corrected and the last four with suffix ``_controlled``.
    A model's values are NULL when a variance is zero, the word is collinear with the control
    or there are too few observations.

    The per-word sums are raw (sum x, x^2, xy, xz), so the aggregate needs no corpus values. The
    corpus moments join the at most ``n_tests`` words of a group afterwards.
    """
    moments = {"n": F.count("*"), "my": F.avg(y), "mz": F.avg(z), "vy": F.var_pop(y),
               "vz": F.var_pop(z), "cyz": F.covar_pop(y, z), "y_varies": F.min(y) < F.max(y),
               "z_varies": F.min(z) < F.max(z)}
    corpus = observations.groupBy(*by).agg(*[m.alias(name) for name, m in moments.items()])
    x, c = F.col("x"), F.col
    sums = frequencies.groupBy(*by, "word").agg(
        F.sum(x).alias("sx"), F.sum(x * x).alias("sxx"), F.sum(x * c(y)).alias("sxy"),
        F.sum(x * c(z)).alias("sxz"))
    if by:
        step = sums.join(corpus, list(by))
    else:
        step = sums.select("*", *[corpus.select(name).scalar().alias(name) for name in moments])
    step = step.withColumns({"_mx": c("sx") / c("n"), "_mxx": c("sxx") / c("n")})
    step = step.withColumn("_vx", c("_mxx") - c("_mx") * c("_mx"))
    x_varies = c("_vx") > F.lit(ZERO_VARIANCE_TOLERANCE) * c("_mxx")
    step = step.withColumns({
        "r_xy": F.when(x_varies & c("y_varies"),
                       (c("sxy") / c("n") - c("my") * c("_mx")) / F.sqrt(c("_vx") * c("vy"))),
        "r_xz": F.when(x_varies & c("z_varies"),
                       (c("sxz") / c("n") - c("mz") * c("_mx")) / F.sqrt(c("_vx") * c("vz"))),
        "r_yz": F.when(c("y_varies") & c("z_varies"), c("cyz") / F.sqrt(c("vy") * c("vz")))})
    fitted = add_controlled_model(add_plain_model(step), "_controlled")
    out = [*by, "word", "n"]
    for suffix in ("", "_controlled"):
        out += [f"beta{suffix}", f"t{suffix}", f"p{suffix}",
                (c(f"p{suffix}") * F.lit(float(n_tests))).alias(f"p_corrected{suffix}")]
    return fitted.select(*out)


def top_associations(tests: DataFrame, k: int = 20) -> DataFrame:
    """Four ranked lists, {without, with} control x {positive, negative} beta, each ordered by
    |beta| desc, p_corrected asc, word asc, first k: model, direction, rank, word, beta,
    p_corrected. NULL or zero betas are in no list."""
    models = F.array(
        F.struct(F.lit("without_control").alias("model"), F.col("beta").alias("beta"),
                 F.col("p_corrected").alias("p_corrected")),
        F.struct(F.lit("with_control").alias("model"), F.col("beta_controlled").alias("beta"),
                 F.col("p_corrected_controlled").alias("p_corrected")))
    long = tests.select("word", F.inline(models)).where(F.col("beta") != 0)
    long = long.withColumn("direction",
                           F.when(F.col("beta") > 0, "positive").otherwise("negative"))
    order = Window.partitionBy("model", "direction").orderBy(
        F.desc(F.abs("beta")), F.asc("p_corrected"), F.asc("word"))
    ranked = long.withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("model", "direction", "rank", "word", "beta",
                                                   "p_corrected")


def _correlations(df: DataFrame, by: str, **columns: str) -> DataFrame:
    """Per group of ``by``: ``n`` and ``r_<a><b>`` for each pair of the named columns, NULL when
    one of them is constant."""
    pairs = list(combinations(columns, 2))
    sums = df.groupBy(by).agg(
        F.count("*").alias("n"),
        *[F.var_pop(c).alias(f"_v{k}") for k, c in columns.items()],
        *[(F.min(c) < F.max(c)).alias(f"_varies{k}") for k, c in columns.items()],
        *[F.covar_pop(columns[a], columns[b]).alias(f"_c{a}{b}") for a, b in pairs])
    return sums.select(by, "n", *[
        F.when(F.col(f"_varies{a}") & F.col(f"_varies{b}"),
               F.col(f"_c{a}{b}") / (F.sqrt(f"_v{a}") * F.sqrt(f"_v{b}"))).alias(f"r_{a}{b}")
        for a, b in pairs])


def grouped_ols(df: DataFrame, by: str, x: str, y: str, control: str | None = None) -> DataFrame:
    """Per group: n and the standardised slope of y on x with t and the one-sided p-value,
    holding ``control`` fixed if given. NULL when a variance is zero, x and the control are
    collinear or there are too few rows. Columns by, n, beta, t, p."""
    if control is None:
        fitted = add_plain_model(_correlations(df, by, x=x, y=y))
    else:
        fitted = add_controlled_model(_correlations(df, by, x=x, y=y, z=control).withColumns(
            {"r_xz": F.when(F.col("r_xy").isNotNull(), F.col("r_xz"))}))
    return fitted.select(by, "n", "beta", "t", "p")
