"""Business rules for deriving scores, tiers and risk flags from vendor measures."""

import datetime as dt
from dataclasses import dataclass

# Date of the ending inventory snapshot, and the default as-of date for date-based jobs.
YEAR_END = dt.date(2025, 12, 31)

# Performance tiers, worst first.
CRITICAL, WATCHLIST, STABLE, HIGH_IMPACT = TIERS = (
    "Critical",
    "Watchlist",
    "Stable",
    "High Impact",
)


@dataclass(frozen=True)
class Metric:
    """A measure that contributes to the performance score.

    Weights are relative. They are integers to avoid floating-point error in the scores.
    """

    column: str
    percentile_column: str
    weight: int
    lower_is_better: bool = False


# Metrics of the standard scorecard. The weights sum to 100.
STANDARD_METRICS = (
    Metric("AdjustedProfit", "ProfitPercentile", 35),
    Metric("AdjustedMarginPct", "MarginPercentile", 25),
    Metric("StockTurnover", "TurnoverPercentile", 15),
    Metric("Revenue", "RevenuePercentile", 10),
    Metric("AvgLeadDays", "LeadPercentile", 10, lower_is_better=True),
    Metric("SellThroughRate", "SellThroughPercentile", 5),
)


@dataclass(frozen=True)
class Rules:
    """Scorecard and watchlist configuration. The defaults define the standard scorecard."""

    metrics: tuple[Metric, ...] = STANDARD_METRICS
    # Inclusive upper score bound for each tier except the highest.
    tier_edges: tuple[float, ...] = (35, 60, 80)

    # Points added to the risk score for each risk flag.
    loss_points: int = 3
    critical_tier_points: int = 2
    heavy_stock_points: int = 2
    slow_sales_points: int = 1

    # Quantile thresholds for inventory at risk: "high" is a watchlist reason, "heavy" adds risk points.
    high_stock_quantile: float = 0.75
    heavy_stock_quantile: float = 0.9
    # Sell-through rates below this threshold are flagged as slow sales.
    healthy_sell_through: float = 0.9
    watchlist_size: int = 25

    def __post_init__(self) -> None:
        weights = [metric.weight for metric in self.metrics]
        if not all(
            isinstance(weight, int) and weight >= 0 for weight in weights
        ) or not any(weights):
            raise ValueError(
                f"Weights must be whole numbers, none negative and not all 0: {weights}"
            )
        edges = list(self.tier_edges)
        if len(edges) != len(TIERS) - 1 or edges != sorted(edges):
            raise ValueError(
                f"Expected {len(TIERS) - 1} ascending tier edges, got {edges}"
            )
        if not (
            0 <= self.high_stock_quantile <= 1 and 0 <= self.heavy_stock_quantile <= 1
        ):
            raise ValueError("Stock quantiles must lie between 0 and 1")


STANDARD_RULES = Rules()
