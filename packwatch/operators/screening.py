"""Candidate screening of daily feature histories and vehicle enrichment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packwatch.sources.schemas import PROBE_COLUMNS
from packwatch.sources.tables import latest_snapshot, scan_history


def day_text(as_of: str, minus_days: int = 0, fmt: str = "%Y%m%d") -> str:
    """``as_of`` (``yyyy-MM-dd``) minus ``minus_days``, formatted."""
    day = dt.date.fromisoformat(as_of) - dt.timedelta(days=minus_days)
    return day.strftime(fmt)


def screen(
    history: DataFrame,
    max_diff: Column,
    as_of: str,
    lookback_days: int = 43,
    min_diff: float = 5.0,
    strong_diff: float = 10.0,
    min_rows: int = 3,
) -> DataFrame:
    """Distinct history rows (pt before ``as_of``) of vehicles whose recent rows
    (``as_of - lookback_days <= pt < as_of``) with ``maxDiff >= min_diff`` number
    at least ``min_rows``, or include one with ``maxDiff >= strong_diff``.

    The verdict looks at recent high rows alone and is a two-phase aggregate,
    so a vehicle holding a large share of rows costs no single task more than
    its share of the input.  Repeats are removed from the history of screened
    vehicles only, not from that of the whole fleet.
    """
    rows = scan_history(history, as_of).withColumn("maxDiff", max_diff)
    start = day_text(as_of, lookback_days)
    recent = rows.where((F.col("pt") >= start) & (F.col("maxDiff") >= min_diff)).distinct()
    verdict = recent.groupBy("vin").agg(
        F.count(F.lit(1)).alias("_n"), F.max("maxDiff").alias("_top")
    )
    screened = verdict.where((F.col("_n") >= min_rows) | (F.col("_top") >= strong_diff)).select("vin")
    return rows.join(screened, "vin", "left_semi").distinct()


def soc_candidate_screen(history: DataFrame, as_of: str, **kw) -> DataFrame:
    """Screened SOC history; ``maxDiff`` = largest non-NULL element of delta_soc."""
    out = screen(history, F.array_max("delta_soc"), as_of, **kw)
    return out.select(
        "vin", "date", "startMileage", "endMileage", "num", "delta_soc", "car_type", "maxDiff"
    )


def soc_screen_replay(
    history: DataFrame, as_of: str, lookback_days: int = 43, min_diff: float = 5.0, strong_diff: float = 10.0,
    min_rows: int = 3,
) -> DataFrame:
    """The vehicles that :func:`soc_candidate_screen` would have picked on each
    day up to ``as_of``, and whether the day before did not pick them.

    A row counts on the ``lookback_days`` days after its own.  Only rows with a
    high deviation matter, and these are summed up per vehicle and day before
    they are spread over the days on which they count.
    """
    high = scan_history(history, as_of).withColumn("maxDiff", F.array_max("delta_soc")).where(F.col("maxDiff") >= min_diff)
    daily = high.distinct().groupBy("vin", F.try_to_date("pt", "yyyyMMdd").alias("day")).agg(
        F.count("*").alias("n"), F.max("maxDiff").alias("top")
    )
    until = F.least(F.date_add("day", lookback_days), F.lit(as_of).cast("date"))
    spread = daily.where("day IS NOT NULL").select("vin", "n", "top", F.explode(F.sequence(F.date_add("day", 1), until)).alias("as_of"))
    picked = spread.groupBy("as_of", "vin").agg(F.sum("n").alias("recent_rows"), F.max("top").alias("worst")).where(
        (F.col("recent_rows") >= min_rows) | (F.col("worst") >= strong_diff)
    )
    before = F.lag("as_of").over(Window.partitionBy("vin").orderBy("as_of"))
    return picked.withColumn("is_new", F.coalesce(before != F.date_sub("as_of", 1), F.lit(True)))


def temp_max_diff() -> Column:
    """Largest absolute probe deviation among avg1..avg16, NULLs ignored."""
    return F.greatest(*[F.abs(F.col(c)) for c in PROBE_COLUMNS])


def temp_candidate_screen(history: DataFrame, as_of: str, **kw) -> DataFrame:
    out = screen(history, temp_max_diff(), as_of, **kw)
    return out.select(
        "vin", "date", "startMileage", "endMileage", "num", *PROBE_COLUMNS, "maxDiff"
    )


def vehicle_enrichment(candidates: DataFrame, vehicle_info: DataFrame) -> DataFrame:
    """Attach car type, model, pack type and pack code of the newest snapshot;
    unmatched rows keep their own car type and get NULL for the rest."""
    snap = latest_snapshot(vehicle_info).select(
        F.col("vin").alias("_svin"), F.col("car_type").alias("_sct"),
        "declare_type", "pkg_type", "battery_pack_code",
    )
    joined = candidates.join(snap, candidates["vin"] == snap["_svin"], "left")
    car_type = F.when(F.col("_svin").isNotNull(), F.col("_sct")).otherwise(candidates["car_type"])
    return joined.select(
        "vin", "date", "maxDiff", car_type.alias("car_type"),
        "declare_type", "pkg_type", "battery_pack_code",
    )


def pack_spec(pkg_type: Column) -> list[Column]:
    """Nominal capacity (digits of the first ``_<n>Ah``) and series cell count
    (text after the last ``P`` up to the next ``S``/``s``; empty gives 0,
    non-numeric or no ``P`` gives NULL) from a pack code such as
    ``ACME_100Ah_1P8S``."""
    cap = F.regexp_extract(pkg_type, r"_(\d+)Ah", 1)
    after = F.substring_index(pkg_type, "P", -1)
    cut = F.regexp_extract(after, r"^([^Ss]*)", 1)
    series = (
        F.when(~pkg_type.contains("P"), F.lit(None).cast("int"))
        .when(cut == "", F.lit(0))
        .otherwise(cut.try_cast("int"))
    )
    return [
        F.when(cap != "", cap.cast("double")).alias("capacity_ah"),
        series.alias("series_cells"),
    ]


def pack_spec_parse(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("vin", "pkg_type", *pack_spec(F.col("pkg_type")))
