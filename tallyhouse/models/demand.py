"""Forecast next year's quarterly units per product from trend and seasonality.

Series are in reverse chronological order: index 0 is Q4 of the year before the forecast year,
index 3 is Q1 of that same year, and so on. Spark aggregates sales to one series per product, with
at most one entry per quarter, and each series is then forecast with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.functions.periods import QUARTERS, quarter_index
from tallyhouse.operators.star import filter_known_products
from tallyhouse.session import pickle_module_by_value
from tallyhouse.sources.scratch import materialize

pickle_module_by_value(__name__)

_FORECAST_SCHEMA = "pdt_id bigint, quarter string, actual_units bigint, prior_units bigint, forecast_units double"

# A product's launch is its first quarter with at least this fraction of its peak quarterly sales.
_LAUNCH_SHARE = 0.1
# Shrinkage priors: the sales counts at which a product's own trend or seasonality gets 50% weight.
_TREND_PRIOR_SALES = 400
_SEASON_PRIOR_SALES = 10
# Fraction of the annual trend carried into the forecast.
_DAMPING = 0.5
# Exponential decay factor: the weight of a year relative to the following year.
_MEMORY = 0.3
# The trend adjustment saturates about this many years into the past.
_HORIZON = 20


def _yoy_log_growth(series: np.ndarray) -> float:
    """Return the year-over-year log growth of a series, clipped to [-1, 1]."""
    later = series[:-4].sum()
    earlier = series[4:].sum()
    return float(np.clip(np.log(later / earlier), -1, 1)) if later and earlier else 0.0


def _market_presence_weights(sales: np.ndarray, quarters_on_market: int) -> np.ndarray:
    """Weight on-market quarters as 1 and earlier ones by sales relative to the on-market mean."""
    weights = np.minimum(sales / max(sales[:quarters_on_market].mean(), 1), 1)
    weights[:quarters_on_market] = 1
    return weights


def _forecast_next_year(
    units: np.ndarray, sales: np.ndarray, presence: np.ndarray, market: np.ndarray
) -> np.ndarray:
    """Forecast a product's next four quarters, in reverse chronological order like the input."""
    years_ago, season = np.divmod(np.arange(len(units)), 4)
    weighted_market = presence * np.resize(market, len(units))

    comparable_sales = sales[:-4] @ presence[4:]
    trend_weight = comparable_sales / (comparable_sales + _TREND_PRIOR_SALES)
    trend = trend_weight * (_yoy_log_growth(units) - _yoy_log_growth(weighted_market))
    exposure = weighted_market * np.exp(
        -trend * _HORIZON * np.tanh(years_ago / _HORIZON)
    )

    def smooth_seasonal_sales(series: np.ndarray) -> np.ndarray:
        shares = np.bincount(season, series, minlength=4) / (series.sum() or 1)
        return sales.sum() * shares + _SEASON_PRIOR_SALES

    seasonal_index = smooth_seasonal_sales(units) / smooth_seasonal_sales(exposure)
    decay_weights = _MEMORY**years_ago
    market_share = (
        decay_weights @ units / (decay_weights @ (exposure * seasonal_index[season]))
    )

    market_seasonality = np.bincount(np.arange(len(market)) % 4, market) / market.sum()
    growth = np.exp(_DAMPING * (trend + _yoy_log_growth(market[:8])))
    return (
        market[:4].sum() * growth * market_share * market_seasonality * seasonal_index
    )


def _build_quarterly_series(
    sales: DataFrame, products: DataFrame, year: int
) -> DataFrame:
    """Aggregate units and sales by product and quarter lag (``back``), adding the ``launch`` lag."""
    lag = (4 * year - 1 - quarter_index("sale_date")).alias("back")
    valid_sales = sales.filter(
        f"quantity IS NOT NULL AND sale_date <= make_date({year}, 12, 31)"
    )
    quarterly = valid_sales.groupBy("pdt_id", lag).agg(
        F.sum("quantity").alias("units"), count("*").alias("sales")
    )
    product_window = "OVER (PARTITION BY pdt_id)"
    return (
        filter_known_products(quarterly, products)
        .selectExpr("*", f"max(if(back >= 0, sales, NULL)) {product_window} AS busiest")
        .selectExpr("*", f"sales >= {_LAUNCH_SHARE} * busiest AS on_market")
        .selectExpr("*", f"max(if(on_market, back, NULL)) {product_window} AS launch")
        .filter("launch IS NOT NULL")
        .drop("busiest", "on_market")
    )


def _build_market_series(series: DataFrame) -> tuple[np.ndarray, int]:
    """Return the market's quarterly units, padded to whole years, and its earliest quarter's lag.

    Only products on the market for at least two years are included.
    """
    established = series.filter("launch >= 7 AND back BETWEEN 0 AND launch")
    units = dict(established.groupBy("back").sum("units").collect())
    start_lag = max([*units, 7])
    mean_units = np.mean([*units.values()] or [1])
    return (
        np.maximum(
            [units.get(lag, mean_units) for lag in range(start_lag // 4 * 4 + 4)], 1
        ),
        start_lag,
    )


def forecast_demand(sales: DataFrame, products: DataFrame, year: int) -> DataFrame:
    """Forecast each quarter of ``year`` from earlier sales, alongside actual and prior-year units.

    The forecast multiplies prior-year market units by the product's recent market share and by the
    seasonal indexes and damped trends of both. Sparse series are shrunk toward the market's trend
    and seasonality, and pre-launch quarters are weighted in proportion to their sales.
    """
    series = materialize(_build_quarterly_series(sales, products, year))
    market, start_lag = _build_market_series(series)

    def forecast_product(rows: pa.Table) -> pa.Table:
        product = rows.to_pydict()

        def get_values(column: str, lags: Iterable[int]) -> list[int]:
            values = dict(zip(product["back"], product[column]))
            return [values.get(lag, 0) for lag in lags]

        history_lags = range(max(product["back"]) + 1)
        units, counts = (
            np.maximum(get_values(column, history_lags), 0.0)
            for column in ("units", "sales")
        )
        # Treat the launch quarter as partial, unless it is the latest or the market's first quarter.
        launch_lag = product["launch"][0]
        presence = _market_presence_weights(
            counts, launch_lag + 1 if launch_lag in (0, start_lag) else launch_lag
        )
        return pa.table(
            {
                "pdt_id": product["pdt_id"][:1] * 4,
                "quarter": QUARTERS,
                "actual_units": get_values("units", [-1, -2, -3, -4]),
                "prior_units": get_values("units", [3, 2, 1, 0]),
                "forecast_units": _forecast_next_year(units, counts, presence, market)[
                    ::-1
                ],
            }
        )

    return series.groupBy("pdt_id").applyInArrow(forecast_product, _FORECAST_SCHEMA)
