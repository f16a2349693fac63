"""A like-for-like index of order values, based on the time-product dummy model.

The log amount is modelled as a product effect plus a month effect, fitted by least squares. Given
the month effects, a product's effect is its mean residual, so product effects can be eliminated.
This leaves one linear equation per month, solved by conjugate gradients. Each iteration scans a
table with one row per product and returns one value per month: neither the products nor a
month-by-month matrix is ever collected to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import collection_literal
from tillbook.functions.dates import month_label, month_number
from tillbook.plans.cleaning import filter_completed, filter_dated
from tillbook.sources.scratch import materialize

_TOLERANCE = 1e-12


def monthly_price_index(unimputed_orders: DataFrame) -> DataFrame:
    """Compute the monthly ``price_index`` of completed orders with a positive, unimputed amount.

    The earliest month is the base (100). Months not connected to it by a chain of shared products
    have a null index.
    """
    month = month_number(F.col("order_date")).alias("month")
    product_months = (
        filter_dated(filter_completed(unimputed_orders))
        .filter((F.col("amount") > 0) & F.col("product").isNotNull())
        .groupBy("product", month)
        .agg(F.count("*").alias("rows"), F.avg(F.log("amount")).alias("mean_log"))
    )
    by_product = product_months.groupBy("product").agg(
        F.collect_list(F.struct("month", "rows", "mean_log")).alias("cells")
    )
    products = materialize(by_product.drop("product"), "product-months")
    monthly_counts = (
        products.select(F.inline("cells"))
        .groupBy("month")
        .agg(F.sum("rows").alias("order_rows"), F.count("*").alias("products"))
    )
    rows_per_month = dict(monthly_counts.select("month", "order_rows").collect())
    panel = _Panel(products.filter(F.size("cells") > 1), rows_per_month or {0: 1})
    index = 100 * F.exp(panel.at(panel.month_effects(), F.col("month")))
    return monthly_counts.select(
        month_label(F.col("month")).alias("order_year_month"),
        "order_rows",
        "products",
        F.nanvl(index, F.lit(None)).alias("price_index"),
    )


class _Panel:
    """Panel data for products sold in multiple months, with operations on month-indexed vectors."""

    def __init__(self, products: DataFrame, rows_per_month: dict[int, int]):
        self.products = products
        self.months = range(min(rows_per_month), max(rows_per_month) + 1)
        self.weights = np.array(
            [rows_per_month.get(month, 1) for month in self.months], float
        )

    def at(self, vector: np.ndarray, month: Column) -> Column:
        return collection_literal(vector.astype(float).tolist(), "array<double>")[
            month - self.months.start
        ]

    def month_effects(self) -> np.ndarray:
        """Estimate each month's effect relative to the first, or NaN if they are not connected."""
        effects = _conjugate_gradients(
            lambda vector: self._deviations(
                lambda cell: self.at(vector, cell["month"])
            ),
            self._deviations(lambda cell: cell["mean_log"]),
            self.weights,
        )
        return np.where(self._connected_to_first(), effects - effects[0], np.nan)

    def _deviations(self, value_fn: Callable[[Column], Column]) -> np.ndarray:
        """Sum the deviations of ``value_fn`` from its product mean over each month's orders."""

        def weighted_sum(term: Callable[[Column], Column | int]) -> Column:
            return F.aggregate(
                "cells", F.lit(0.0), lambda acc, c: acc + c["rows"] * term(c)
            )

        cell = F.col("cell")
        means = self.products.withColumn(
            "mean", weighted_sum(value_fn) / weighted_sum(lambda _: 1)
        )
        return self._sum_per_month(
            means, cell["rows"] * (value_fn(cell) - F.col("mean"))
        )

    def _connected_to_first(self) -> np.ndarray:
        visited = np.arange(len(self.months)) == 0
        while not visited.all():
            has_visited_month = F.exists(
                "cells", lambda cell: self.at(visited, cell["month"]) > 0
            )
            neighbours = (
                self._sum_per_month(self.products.filter(has_visited_month), F.lit(1))
                > 0
            )
            if not (neighbours & ~visited).any():
                break
            visited |= neighbours
        return visited

    def _sum_per_month(self, products: DataFrame, term: Column) -> np.ndarray:
        cells = products.withColumn("cell", F.explode("cells"))
        sums = dict(cells.groupBy("cell.month").agg(F.sum(term)).collect())
        return np.array([sums.get(month, 0) for month in self.months], float)


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve the positive semi-definite system ``matvec(x) = rhs``.

    ``diagonal`` approximates the operator and is used as the preconditioner.
    """
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    for _ in range(4 * len(rhs)):
        if np.abs(residual / diagonal).max() < _TOLERANCE:
            return solution
        mapped_direction = matvec(direction)
        residual_norm_sq = residual @ (residual / diagonal)
        step = residual_norm_sq / (direction @ mapped_direction)
        solution = solution + step * direction
        residual = residual - step * mapped_direction
        direction = (
            residual / diagonal
            + residual @ (residual / diagonal) / residual_norm_sq * direction
        )
    raise ArithmeticError("The month effects did not converge")
