"""Estimate each rep's effect on prices, controlling for product and year.

The model is log price = product-year level + rep effect, with a unit ridge penalty on the effects.
The levels are eliminated, and the rep effects are solved for by preconditioned conjugate gradients
with one reduction per iteration (Chronopoulos and Gear, 1989). All vectors stay distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from tallyhouse.functions.periods import sale_year
from tallyhouse.operators.joins import join_summary, broadcast_if_small
from tallyhouse.operators.star import (
    PURCHASE_FILTER,
    filter_known_products,
    filter_known_reps,
)
from tallyhouse.sources.scratch import (
    materialize,
    materialize_with_totals,
    release,
    short_lived_scratch,
)

_CELL_KEYS = ["pdt_id", "year"]
_LINKS_PER_TASK = 1_000_000


def _sum_cell_deviations(observations: DataFrame, num_cells: int) -> DataFrame:
    """Sum each rep's sales-weighted deviations of ``value`` from the product-year means."""
    means = observations.groupBy(*_CELL_KEYS).agg(
        expr("sum(sales * value) / sum(sales) AS mean")
    )
    return (
        join_summary(observations, broadcast_if_small(means, num_cells), _CELL_KEYS)
        .groupBy("rep_id")
        .agg(expr("sum(sales) AS sales"), expr("sum(sales * (value - mean)) AS excess"))
    )


def _apply_normal_equations(
    observations: DataFrame, num_cells: int, state: DataFrame
) -> tuple[DataFrame, Row]:
    """Multiply the preconditioned residual by the normal matrix and compute the step's aggregates."""
    preconditioned = state.selectExpr("*", "residual / (sales + 1) AS value")
    joined = observations.drop("value").join(
        preconditioned.select("rep_id", "value"), "rep_id"
    )
    deviations = _sum_cell_deviations(joined, num_cells).drop("sales")
    return materialize_with_totals(
        deviations.join(preconditioned, "rep_id").selectExpr(
            "*", "excess + value AS response"
        ),
        energy="sum(residual * value) - sum(residual) * avg(value)",
        curvature="sum(response * value) - sum(value) * avg(value)",
        mean_value="avg(value)",
        mean_residual="avg(residual)",
        worst="zeroifnull(max(residual) - min(residual))",
    )


def _conjugate_gradient_step(
    state: DataFrame, totals: Row, beta: float, step_size: float
) -> DataFrame:
    """Update the effects and residuals along the next conjugate search direction.

    Effects and residuals both sum to zero at the optimum. Keeping them centred removes the one
    direction that would converge slowly, and the rounding errors that would accumulate along it.
    """
    direction = f"(value - {totals.mean_value}D + {beta}D * heading)"
    direction_matvec = f"(response - {totals.mean_value}D + {beta}D * pull)"
    return state.selectExpr(
        "rep_id",
        "sales",
        f"effect + {step_size}D * {direction} AS effect",
        f"residual - {totals.mean_residual}D - {step_size}D * {direction_matvec} AS residual",
        f"{direction} AS heading",
        f"{direction_matvec} AS pull",
    )


def fit_rep_effects(
    observations: DataFrame, tolerance: float = 2e-8, max_steps: int = 500
) -> DataFrame:
    """Fit each rep's ``effect`` from the ``sales`` and mean ``value`` per rep, product and year.

    The range of the residuals bounds the error of every effect, and the solver iterates until it
    is within ``tolerance``. Well-mixed sales converge in fewer than ten iterations.
    """
    with short_lived_scratch() as keep:
        materialized, counts = materialize_with_totals(
            observations,
            links="count(*)",
            cells=f"count(DISTINCT {', '.join(_CELL_KEYS)})",
        )
        # Partition by rep once to avoid reshuffling for each iteration's per-rep join and sum.
        by_rep = materialized.repartition(
            counts.links // _LINKS_PER_TASK + 1, "rep_id"
        ).persist()
        try:
            by_rep.count()
            return keep(_solve(by_rep, counts.cells, tolerance, max_steps))
        finally:
            by_rep.unpersist()


def _solve(
    observations: DataFrame, num_cells: int, tolerance: float, max_steps: int
) -> DataFrame:
    state = materialized = materialize(
        _sum_cell_deviations(observations, num_cells).selectExpr(
            "rep_id",
            "sales",
            "0D AS effect",
            "excess AS residual",
            "0D AS heading",
            "0D AS pull",
        )
    )
    gamma = step_size = None
    for _ in range(max_steps):
        previous, (materialized, totals) = materialized, _apply_normal_equations(
            observations, num_cells, state
        )
        release(previous)
        if totals.worst <= tolerance:
            return materialized.select("rep_id", "sales", "effect")
        beta = totals.energy / gamma if gamma else 0.0
        correction = beta * totals.energy / step_size if gamma else 0.0
        gamma = totals.energy
        step_size = totals.energy / (totals.curvature - correction)
        state = _conjugate_gradient_step(materialized, totals, beta, step_size)
    raise RuntimeError(f"rep effects did not converge in {max_steps} steps")


def estimate_rep_price_effects(
    sales: DataFrame, products: DataFrame, reps: DataFrame
) -> DataFrame:
    """Return each rep's count of priced sales and ``price_index``; below 1 indicates discounting."""
    grouped_sales = sales.filter(f"{PURCHASE_FILTER} AND total > 0").groupBy(
        "rep_id", "pdt_id", sale_year()
    )
    observations = grouped_sales.agg(
        expr("count(*) AS sales"), expr("avg(ln(total / quantity)) AS value")
    )
    effects = fit_rep_effects(
        filter_known_reps(filter_known_products(observations, products), reps)
    )
    return effects.selectExpr("rep_id", "sales", "exp(effect) AS price_index")
