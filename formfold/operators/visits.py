"""Reports on vehicles that come back, from service lines with a date and a vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formfold.functions.values import is_blank


def _of_vehicles(lines: DataFrame) -> DataFrame:
    """Lines with a date and a vehicle number that is not blank."""
    return lines.where(F.col("opened_on").isNotNull() & F.col("vin").isNotNull() & ~is_blank(F.col("vin")))


def comeback_rates(lines: DataFrame, days: int = 30) -> DataFrame:
    """``technician, num_operations, num_comebacks, comeback_rate``.

    An operation came back if its vehicle needs the same one again on another order, one to
    ``days`` days later, whoever does it.  Operations of the last ``days`` days cannot be
    judged yet.  Lines are first reduced to one row per vehicle, operation and day, so a
    vehicle that comes very often costs no more than its days.
    """
    work = ["vin", "op_code", "opened_on"]
    known = _of_vehicles(lines).where(F.col("op_code").isNotNull())
    later = Window.partitionBy("vin", "op_code").orderBy(F.unix_date("opened_on")).rangeBetween(1, days)
    # Some order in the window differs from a line's own if the least or the greatest does.
    ahead = known.groupBy(*work).agg(F.min("ro_number").alias("least"), F.max("ro_number").alias("most")) \
        .select(*work, F.min("least").over(later).alias("least"), F.max("most").over(later).alias("most"))
    latest = lines.agg(F.max("opened_on").alias("d")).scalar()
    judged = known.where(F.col("technician").isNotNull() & (F.col("opened_on") <= F.date_sub(latest, days))) \
        .groupBy("technician", *work, "ro_number").agg(F.count(F.lit(1)).alias("n"))
    again = (F.col("least") != F.col("ro_number")) | (F.col("most") != F.col("ro_number"))
    return judged.join(ahead, work).groupBy("technician").agg(
        F.sum("n").alias("num_operations"),
        F.sum(F.when(again, F.col("n")).otherwise(0)).alias("num_comebacks")) \
        .withColumn("comeback_rate", F.col("num_comebacks") / F.col("num_operations"))


def retention_by_month(lines: DataFrame) -> DataFrame:
    """``cohort_month, months_later, num_vehicles, share``: of the vehicles first seen in a
    month, how many visit in that and in each later month."""
    month = F.trunc("opened_on", "month")
    months = _of_vehicles(lines).groupBy("vin").agg(F.collect_set(month).alias("months")) \
        .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = months.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("num_vehicles"))
    size = F.max("num_vehicles").over(Window.partitionBy("cohort_month"))  # all visit in the first month
    return counts.withColumn("share", F.col("num_vehicles") / size)
