"""Risk rule thresholds and the payment flags derived from them.

There are two rule sets. The five-flag rules use USD amounts, tumbling windows and per-user history;
the legacy three-flag rules use unconverted amounts and sliding windows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from swipewatch.functions.arithmetic import indicator

THREE_FLAGS = ("is_high_value", "is_foreign_tx", "is_rapid_tx")
FIVE_FLAGS = (*THREE_FLAGS, "is_new_merchant", "is_amount_anomaly")


@dataclass(frozen=True)
class VelocityLimit:
    """Velocity check that flags users with more than ``max_payments`` in a window of ``seconds``."""

    seconds: int
    max_payments: int

    def exceeded_by(self, count: Column) -> Column:
        """Return 1 if the window's count exceeds the limit, 0 if not, or null for a null count."""
        return (count > self.max_payments).cast("int")


SHORT_VELOCITY_LIMIT = VelocityLimit(seconds=5, max_payments=2)
LONG_VELOCITY_LIMIT = VelocityLimit(seconds=300, max_payments=5)


@dataclass(frozen=True)
class RiskRules:
    """Thresholds for a rule set. Payments with at least ``fraud_flags`` flags are labelled fraud."""

    high_value: float
    fraud_flags: int
    velocity: VelocityLimit = SHORT_VELOCITY_LIMIT
    anomaly_deviations: float = 3.0
    home_currency: str = "USD"
    home_countries: tuple[str, ...] = ("USA", "UK")

    def is_high_value(self, amount: Column) -> Column:
        """Return 1 if the amount is strictly above the high-value threshold, else 0."""
        return indicator(amount > self.high_value)

    def is_foreign(self) -> Column:
        """Return 1 if ``currency`` and ``country`` are both non-null and foreign, else 0."""
        is_foreign_country = ~col("country").isin(*self.home_countries)
        return indicator((col("currency") != self.home_currency) & is_foreign_country)

    def anomaly_limit(self, prefix: str = "") -> Column:
        """Compute the user's anomaly threshold from the baseline columns with the given prefix."""
        mean = col(f"{prefix}avg_amount_user")
        stddev = col(f"{prefix}std_amount_user")
        return mean + self.anomaly_deviations * stddev

    def is_anomaly(self, amount: Column) -> Column:
        """Return 1 if the amount exceeds the user's threshold, or 0 if not or if either is null."""
        return indicator(amount > self.anomaly_limit())

    def is_fraud(self, score: Column) -> Column:
        """Return whether the score is at least ``fraud_flags``, or null for a null score."""
        return score >= self.fraud_flags


FIVE_FLAG_RULES = RiskRules(high_value=7000, fraud_flags=4)
THREE_FLAG_RULES = RiskRules(high_value=400, fraud_flags=2)
