"""Currency conversion to US dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at

from swipewatch.operators.skew import look_up
from swipewatch.sources.tables import SCHEMAS, create_small_df

# US dollars per currency unit, used when a job has no exchange rate table.
DEFAULT_RATES = {
    "USD": 1.0,
    "EUR": 1.1,
    "GBP": 1.25,
    "JPY": 0.0067,
    "SGD": 0.73,
    "MYR": 0.21,
}

# Tables up to this size are inlined as a map literal. Exceeds the number of currencies in use.
MAX_INLINE_RATES = 250


class DollarRates:
    """A lookup table of ``currency`` and ``rate`` (US dollars per unit), one row per currency."""

    def __init__(self, table: DataFrame):
        self._table = table.select("currency", "rate").dropna()
        self._head = self._table.take(MAX_INLINE_RATES + 1)

    @classmethod
    def default(cls, spark: SparkSession) -> DollarRates:
        """Create an instance from :data:`DEFAULT_RATES`."""
        return cls(
            create_small_df(spark, list(DEFAULT_RATES.items()), SCHEMAS["fx_rates"])
        )

    def convert(self, payments: DataFrame) -> DataFrame:
        """Add ``amount_usd`` and ``rate_known``. A missing rate defaults to 1.0."""
        if len(self._head) > MAX_INLINE_RATES:
            enriched_df = look_up(payments, self._table, ["currency"])
        else:
            rate_map = create_map(*[lit(value) for row in self._head for value in row])
            rate = try_element_at(rate_map.cast("map<string, double>"), col("currency"))
            enriched_df = payments.withColumn("rate", rate)
        return enriched_df.withColumns(
            {
                "rate_known": col("rate").isNotNull(),
                "amount_usd": col("amount") * coalesce("rate", lit(1.0)),
            }
        ).drop("rate")
