"""Column expressions for the payment features.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Timestamps are ``TIMESTAMP_NTZ``: hour, weekday and date never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def txn_hour(ts: str | Column) -> Column:
    """Hour of day, 0-23."""
    return F.hour(_c(ts)).cast("int")


def txn_dow(ts: str | Column) -> Column:
    """Day of week with Sunday 0 to Saturday 6 (Spark's ``dayofweek`` starts at 1)."""
    return (F.dayofweek(_c(ts)) - 1).cast("int")


def txn_date(ts: str | Column) -> Column:
    """Calendar date of the payment, no zone applied."""
    return F.to_date(_c(ts))


def log_amount(amount: str | Column) -> Column:
    """Natural log of one plus the amount; the sum is exact in decimal first."""
    return F.ln((_c(amount) + F.lit(1)).cast("double"))


def geo_delta(t_lat: str | Column, t_lon: str | Column, m_lat: str | Column, m_lon: str | Column) -> Column:
    """Planar distance in degrees between payment and merchant (not great-circle)."""
    dlat = _c(t_lat) - _c(m_lat)
    dlon = _c(t_lon) - _c(m_lon)
    return F.sqrt(dlat * dlat + dlon * dlon)


def threshold_flag(proba: str | Column, threshold: float = 0.5) -> Column:
    """1 when the score is at or above the threshold, else 0."""
    return F.when(_c(proba) >= F.lit(float(threshold)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def add_basic_features(
    df: DataFrame,
    amount: str = "amount",
    t_lat: str = "t_lat",
    t_lon: str = "t_lon",
    m_lat: str = "m_lat",
    m_lon: str = "m_lon",
) -> DataFrame:
    """Add (or overwrite) ``log_amount`` and ``geo_delta`` on any frame with an
    amount and the four coordinates; other columns are left as they are."""
    return df.withColumns(
        {
            "log_amount": log_amount(amount),
            "geo_delta": geo_delta(t_lat, t_lon, m_lat, m_lon),
        }
    )


def add_time_features(df: DataFrame, ts: str = "txn_ts") -> DataFrame:
    """Add ``hour`` and ``dow`` from a payment timestamp."""
    return df.withColumns({"hour": txn_hour(ts), "dow": txn_dow(ts)})
