"""Monthly price index with listing fixed effects.

The model is log price = listing effect + month effect, fitted by least squares with a ridge penalty of 1 on the month
effects. Eliminating the listing effects leaves one linear equation per month, (L + I) b = r. Here r sums each month's
log prices, demeaned by listing, and L is the Laplacian of a graph in which months are linked by shared listings.
The solver is matrix-free: each product with L is one Spark pass that collects only one value per month to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    count,
    get,
    inline,
    lit,
    log,
    struct,
    unix_date,
)

from nightledger.functions.dates import month_start
from nightledger.functions.literals import array_literal
from nightledger.model.calendar import nights
from nightledger.storage.scratch import materialize

# In exact arithmetic, conjugate gradient converges in at most one iteration per unknown.
_STEPS_PER_MONTH = 4
_TOLERANCE = 1e-12


def mix_adjusted_index(calendar: DataFrame) -> DataFrame:
    """Compute a monthly ``price_index`` with a geometric mean of 100, plus counts of priced nights and listings."""
    listing_window = Window.partitionBy("listing_id")
    listing_months = (
        nights(calendar)
        .filter(col("daily_price") > 0)
        .groupBy("listing_id", month_start("date").alias("month"))
        .agg(count("*").alias("nights"), F.sum(log("daily_price")).alias("logs"))
        .withColumn("share", col("nights") / F.sum("nights").over(listing_window))
        .withColumn(
            "excess", col("logs") - col("share") * F.sum("logs").over(listing_window)
        )
    )
    listing_months = materialize(listing_months.drop("logs"))
    monthly = listing_months.groupBy("month").agg(
        F.sum("nights").alias("nights"),
        count("*").alias("listings"),
        F.sum("excess").alias("excess"),
    )
    totals = sorted(
        monthly.select(unix_date("month").alias("day"), "nights", "excess").collect()
    )
    month_idx = (
        array_position(
            array_literal([row.day for row in totals], "int"), unix_date("month")
        )
        - 1
    ).cast("int")
    # Collect one array per listing (at most one entry per month) so matrix-vector products avoid shuffling these rows.
    months = collect_list(struct(month_idx.alias("slot"), "nights", "share")).alias(
        "months"
    )
    listing_weights = materialize(
        listing_months.groupBy("listing_id").agg(months).select("months")
    )
    rhs = np.array([row.excess for row in totals])
    diagonal = np.array([row.nights + 1.0 for row in totals])
    effects = _conjugate_gradient(
        lambda vector: _laplacian_matvec(listing_weights, vector) + vector,
        rhs,
        diagonal,
    )
    price_index = get(
        array_literal((100 * np.exp(effects)).tolist(), "double"), month_idx
    )
    return monthly.select(
        "month", "nights", "listings", price_index.alias("price_index")
    )


def _laplacian_matvec(listing_weights: DataFrame, vector: np.ndarray) -> np.ndarray:
    values = array_literal(vector.tolist(), "double")
    listing_mean = aggregate(
        "months",
        lit(0.0),
        lambda acc, month: acc + month["share"] * values[month["slot"]],
    )
    listing_months = listing_weights.withColumn("own_mean", listing_mean).select(
        "own_mean", inline("months")
    )
    product = listing_months.groupBy("slot").agg(
        F.sum(col("nights") * (values[col("slot")] - col("own_mean")))
    )
    return np.array([total for _, total in sorted(product.collect())])


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system given by ``matvec``, using its approximate ``diagonal`` as a preconditioner."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    for _ in range(_STEPS_PER_MONTH * len(rhs) + 1):
        if np.linalg.norm(residual) <= _TOLERANCE * max(np.linalg.norm(rhs), 1.0):
            return solution
        product = matvec(direction)
        rho = residual @ (residual / diagonal)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / diagonal + (residual @ (residual / diagonal)) / rho * direction
        )
    raise ArithmeticError("The price index did not converge.")
