"""Robust LOWESS (Cleveland, 1979) evaluated at each distinct value of an integer column of any cardinality.

Each local regression uses two thirds of the rows, so a naive fit would compare all pairs of rows.
On either side of a point, however, the tricube weight is a polynomial. A block of values therefore
contributes only through its power sums, and each side decomposes into at most two aligned blocks of each
power-of-two width. The cost per point is logarithmic, and the result is exact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapledger.operators.joins import broadcast_if_small, lookup
from lapledger.operators.ordering import with_count_below, with_running_totals
from lapledger.operators.quantiles import exact_quantiles
from lapledger.sources.folders import checkpoint_dataframe

ROBUSTNESS_ITERATIONS = 3

_TRICUBE_DEGREE = 9


def robust_lowess(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return each distinct ``x`` with its ``row_count`` and the smoothed value of ``y`` as ``smooth``.

    Falls back to the mean of ``y`` at that point if fewer than two ``x`` values have positive weight.
    """
    frequency = F.count("*").alias("times")
    xy_df = checkpoint_dataframe(
        df.groupBy(F.col(x).cast("long").alias("x"), F.col(y).alias("y")).agg(frequency)
    )
    points_df = xy_df.groupBy("x").agg(
        F.sum("times").alias("row_count"), F.expr("sum(times * y) / sum(times) AS mean")
    )
    points_df = checkpoint_dataframe(points_df)
    min_x, max_x = (
        bound or 0 for bound in points_df.agg(F.min("x"), F.max("x")).first()
    )
    blocks_df = checkpoint_dataframe(
        _get_neighbourhood_blocks(_compute_bandwidths(points_df), min_x, max_x)
    )

    def fit_curve(weighted_df: DataFrame) -> DataFrame:
        fits_df = _fit_local_regressions(
            blocks_df, _compute_power_sums(weighted_df, min_x, max_x)
        )
        return checkpoint_dataframe(
            points_df.join(fits_df, "x", "left").selectExpr(
                "x", "row_count", "nvl(line, mean) AS smooth"
            )
        )

    curve_df = fit_curve(xy_df.withColumn("weight", F.col("times").cast("double")))
    for _ in range(ROBUSTNESS_ITERATIONS):
        residuals_df = lookup(
            xy_df, broadcast_if_small(curve_df), ["x"], "inner"
        ).withColumn("miss", F.expr("abs(y - smooth)"))
        median = (
            exact_quantiles(residuals_df, [], "miss", {"median": 0.5}, repeats="times")
            .first()
            .median
        )
        if median is None or median < 1e-9:
            break
        bisquare_weight = F.pow(
            1 - F.pow(F.least(F.col("miss") / (6 * median), F.lit(1.0)), 2), 2
        )
        curve_df = fit_curve(
            residuals_df.withColumn("weight", bisquare_weight * F.col("times"))
        )
    return curve_df.select(
        F.col("x").cast(df.schema[x].dataType).alias(x), "row_count", "smooth"
    )


def _compute_bandwidths(points_df: DataFrame) -> DataFrame:
    """Compute each point's distance to its k-th nearest neighbour, where k is two thirds of the row count.

    The neighbours form a contiguous span in sorted order: one of the two whose midpoints bracket the point.
    """
    ranked_df = with_running_totals(
        points_df.withColumn("no", F.lit(1)), [], ["x"], ["row_count", "no"]
    )
    ranked_df = checkpoint_dataframe(
        ranked_df.withColumn("no", F.col("running_no") - 1)
    )
    last_row = F.expr(
        "running_row_count - row_count + greatest(2 * total_row_count div 3, 1)"
    )
    spans_df = (
        ranked_df.withColumn("row", last_row)
        .filter("row <= total_row_count")
        .selectExpr("no", "x AS low", "row")
    )
    spans_df = with_count_below(
        spans_df, F.col("row"), ranked_df.select("running_row_count"), "last"
    )
    spans_df = checkpoint_dataframe(
        lookup(
            spans_df, ranked_df.selectExpr("no AS last", "x AS high"), ["last"], "inner"
        )
    )

    indexed_df = with_count_below(
        points_df.select("x"),
        2 * F.col("x"),
        spans_df.selectExpr("low + high"),
        "after",
    )
    candidates_df = lookup(
        indexed_df.selectExpr("x", "explode(array(after - 1, after)) AS no"),
        spans_df,
        ["no"],
        "inner",
    )
    return candidates_df.groupBy("x").agg(
        F.expr("min(greatest(x - low, high - x)) AS radius")
    )


def _get_neighbourhood_blocks(
    bandwidths_df: DataFrame, min_x: int, max_x: int
) -> DataFrame:
    """Split each neighbourhood into maximal dyadic blocks below the point (``side`` -1) and at or above it (1)."""
    max_level = (max_x - min_x).bit_length()
    left_range = f"struct(-1 AS side, greatest(x - radius + 1 - {min_x}L, 0) AS start, x - {min_x}L AS stop)"
    right_range = f"struct(1 AS side, x - {min_x}L AS start, least(x + radius - {min_x}L, {1 << max_level}L) AS stop)"
    sides_df = bandwidths_df.filter("radius > 0").selectExpr(
        "*", f"inline(array({left_range}, {right_range}))"
    )
    ranges_df = sides_df.selectExpr(
        "*", f"explode(sequence(0, {max_level})) AS level"
    ).selectExpr(
        "*",
        "shiftright(start - 1, level) + 1 AS first",
        "shiftright(stop, level) AS after",
    )
    unpaired = "array_compact(array(IF(first % 2 = 1, first, NULL), IF(after % 2 = 1, after - 1, NULL)))"
    return ranges_df.filter("first < after").selectExpr(
        "x", "radius", "side", "level", f"explode({unpaired}) AS block"
    )


def _compute_power_sums(xy_df: DataFrame, min_x: int, max_x: int) -> DataFrame:
    """Compute per-block sums of weights ``w`` and weighted values ``v``, multiplied by powers of ``x - origin``."""
    points_df = (
        xy_df.filter("weight > 0")
        .groupBy("x")
        .agg(F.sum("weight").alias("w"), F.expr("sum(weight * y) AS v"))
    )
    members_df = points_df.selectExpr(
        "*", f"explode(sequence(0, {(max_x - min_x).bit_length()})) AS level"
    )
    members_df = checkpoint_dataframe(
        members_df.withColumn("block", F.expr(f"shiftright(x - {min_x}L, level)"))
    )
    # Use an origin inside the block to keep the powers small.
    origins_df = members_df.groupBy("level", "block").agg(F.min("x").alias("origin"))
    sum_exprs = (
        f"sum({name} * pow(x - origin, {k})) AS {name}{k}"
        for name in "wv"
        for k in range(_TRICUBE_DEGREE + 3)
    )
    by_block = lookup(members_df, origins_df, ["level", "block"], "inner").groupBy(
        "level", "block", "origin"
    )
    return by_block.agg(F.count("*").alias("carriers"), *map(F.expr, sum_exprs))


def _fit_local_regressions(blocks_df: DataFrame, power_sums_df: DataFrame) -> DataFrame:
    """Evaluate each point's weighted least-squares fit as ``line`` if at least two points have positive weight."""
    terms_df = lookup(blocks_df, power_sums_df, ["level", "block"], "inner")
    terms_df = terms_df.selectExpr(
        "*", "double(origin - x) AS c", "side / pow(radius, 3) AS s"
    )
    # The tricube weight is (1 - s * (c + t)^3)^3, where t is the distance from the block origin.
    base = ["(1 - s * c * c * c)", "(-3 * s * c * c)", "(-3 * s * c)", "(-s)"]
    tricube = _multiply_polynomials(_multiply_polynomials(base, base), base)
    terms_df = terms_df.selectExpr(
        "*", *(f"{term} AS k{power}" for power, term in enumerate(tricube))
    )

    def moment_expr(name: str, power: int) -> str:
        return (
            " + ".join(f"k{k} * {name}{k + power}" for k in range(_TRICUBE_DEGREE + 1))
            + f" AS {name}_t{power}"
        )

    moments = [
        moment_expr("w", 0),
        moment_expr("w", 1),
        moment_expr("w", 2),
        moment_expr("v", 0),
        moment_expr("v", 1),
    ]
    window = Window.partitionBy("x")
    centre = F.try_divide(
        F.sum(F.expr("c * w_t0 + w_t1")).over(window), F.sum("w_t0").over(window)
    )
    terms_df = terms_df.selectExpr("x", "c", "carriers", *moments).withColumn(
        "centre", centre
    )
    slope = "try_divide(sum(d * v_t0 + v_t1), sum(d * d * w_t0 + 2 * d * w_t1 + w_t2))"
    fit_expr = f"IF(sum(carriers) > 1, try_divide(sum(v_t0), sum(w_t0)) - first(centre) * {slope}, NULL) AS line"
    return (
        terms_df.withColumn("d", F.expr("c - centre"))
        .groupBy("x")
        .agg(F.expr(fit_expr))
    )


def _multiply_polynomials(left: Sequence[str], right: Sequence[str]) -> list[str]:
    """Multiply two polynomials whose coefficients are SQL expressions, lowest power first."""
    terms = [[] for _ in range(len(left) + len(right) - 1)]
    for i, left_coeff in enumerate(left):
        for j, right_coeff in enumerate(right):
            terms[i + j].append(f"{left_coeff} * {right_coeff}")
    return [f"({' + '.join(products)})" for products in terms]
