"""Monthly admissions per region for the coming year, and a test of the method on the last one.

Admissions are counted per region and month first, so a region's forecast sees a
row per month.  A forecast is the region's yearly level times the share each
calendar month usually has; both are smoothed over the years, and how fast old
years fade is chosen by what would have forecast the newest known year best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.functions.parsing import strict_date
from admitlens.operators.lookup import materialize
from admitlens.plans.cleaning import clean_admissions
from admitlens.sources.tables import read_table

YEAR = 12
SPARSE_MONTH = 4  # A month with less than a fourth of the busiest one's admissions is not fully covered.
FADING = (0.0, 0.3, 0.5, 0.7, 0.85, 1.0)


def _smoothed_year(years: np.ndarray, fade_level: float, fade_season: float) -> np.ndarray:
    """The next year from whole years (one per row, newest last); an older year weighs ``fade`` times the one after it."""
    ages = np.arange(len(years))[::-1]
    totals = years.sum(axis=1)
    level = np.average(totals, weights=np.power(fade_level, ages))
    season = np.average(years / np.maximum(totals, 1)[:, None], axis=0, weights=np.power(fade_season, ages) * np.maximum(totals, 1))
    return level * season / max(season.sum(), 1e-12)


def next_year(counts: np.ndarray) -> np.ndarray:
    """Forecast 12 months from the monthly ``counts`` before them; less than a year of them gives their mean."""
    covered = np.flatnonzero(counts * SPARSE_MONTH >= counts.max()) if len(counts) and counts.max() > 0 else []
    counts = counts[covered[0] :] if len(covered) else counts[:0]
    if len(counts) < YEAR:
        return np.full(YEAR, counts.mean() if len(counts) else 0.0)
    years = counts[len(counts) % YEAR :].reshape(-1, YEAR).astype(float)
    options = [(level, season) for level in FADING for season in FADING]
    if len(years) < 3:
        return _smoothed_year(years, 0.5, 1.0)
    # Every year but the first two is forecast from those before it.
    errors = [sum(np.abs(_smoothed_year(years[:k], *option) - years[k]).sum() for k in range(2, len(years))) for option in options]
    return _smoothed_year(years, *options[int(np.argmin(errors))])


def admissions_forecast(admissions: DataFrame) -> DataFrame:
    """24 rows per region: the last 12 covered months with their ``actual`` count, and the 12 after them.

    Each ``forecast`` is learned from the months before its twelve.  ``admissions``
    are clean rows; those without a real admission date do not count.
    """
    day = strict_date(F.col("date_of_admission"))
    month = (F.year(day) * 12 + F.month(day) - 1).alias("month")
    monthly = materialize(
        admissions.where(day.isNotNull()).groupBy(F.nullif("region", F.lit("")).alias("Region"), month).agg(F.count("*").alias("n")), "monthly_admissions"
    )
    totals = monthly.groupBy("month").agg(F.sum("n").alias("n"))
    busiest = totals.agg(F.max("n")).first()[0]
    if busiest is None:
        return monthly.select("Region", F.lit(None).cast("date").alias("month"), F.col("n").alias("actual"), F.lit(0.0).alias("forecast"))
    last = totals.where(F.col("n") * SPARSE_MONTH >= busiest).agg(F.max("month")).first()[0]

    def forecast(region: pd.DataFrame) -> pd.DataFrame:
        own = region[region["month"] <= last]
        first = int(own["month"].min()) if len(own) else last + 1
        counts = np.zeros(max(last + 1 - first, YEAR), dtype=np.int64)
        counts[own["month"].to_numpy() - last - 1] = own["n"]
        return pd.DataFrame({
            "Region": region["Region"].iloc[0], "month": np.arange(last + 1 - YEAR, last + 1 + YEAR),
            "actual": pd.array([*counts[-YEAR:], *[None] * YEAR], dtype="Int64"), "forecast": np.concatenate([next_year(counts[:-YEAR]), next_year(counts)]),
        })

    found = monthly.groupBy("Region").applyInPandas(forecast, "Region string, month int, actual long, forecast double")
    return found.withColumn("month", F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)))


def admissions_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's monthly admissions of the last and the coming year, forecast."""
    return admissions_forecast(clean_admissions(read_table(spark, data_dir, "admissions"), wanted=("region", "date_of_admission")))
