"""Bike-rental study: filters, hourly and per-station aggregates, rankings.

Every aggregate is a plain hash aggregate with a map-side partial step, so a
station holding a large share of the rentals costs one partial row per task,
not a skewed shuffle.  Top-1 questions sort next to their limit, which Spark
plans as a bounded top-k (``TakeOrderedAndProject``), not a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewise.functions.time import utc_hour

#: Age-group labels: (label, lowest age, highest age), bounds inclusive.
AGE_GROUPS = [("18-30", 18, 30), ("31-40", 31, 40), ("41-50", 41, 50)]
#: Label for every other age, including null, under-18 and absurd ages.
AGE_GROUP_OTHER = "51+"

DEFAULT_STATION = "Station Centre-Ville"
MORNING_FROM_HOUR = 7
MORNING_TO_HOUR = 12


def rental_count(rentals: DataFrame) -> DataFrame:
    """Number of rentals, every row counted; 0 on an empty table."""
    return rentals.agg(F.count(F.lit(1)).alias("nb_rentals"))


def long_rentals(rentals: DataFrame, minutes: int = 30) -> DataFrame:
    """Rentals lasting strictly more than ``minutes``; null durations are out."""
    return rentals.where(F.col("duration_minutes") > minutes)


def rentals_from_station(rentals: DataFrame, station: str = DEFAULT_STATION) -> DataFrame:
    """Rentals whose start station equals ``station`` exactly (case and spaces matter)."""
    return rentals.where(F.col("start_station") == F.lit(station))


def total_revenue(rentals: DataFrame) -> DataFrame:
    """Sum of prices over rows with a price; null when there is none."""
    return rentals.agg(F.sum("price").alias("total_revenue"))


def rentals_per_station(rentals: DataFrame) -> DataFrame:
    """Rentals per exact start-station value; null is a group of its own."""
    return rentals.groupBy("start_station").agg(F.count(F.lit(1)).alias("nb_rentals"))


def avg_duration_per_station(rentals: DataFrame) -> DataFrame:
    """Mean of the non-null durations per start station."""
    return rentals.groupBy("start_station").agg(
        F.avg("duration_minutes").alias("avg_duration")
    )


def station_rental_summary(rentals: DataFrame) -> DataFrame:
    """Count, mean duration and revenue per start station in one aggregation."""
    return rentals.groupBy("start_station").agg(
        F.count(F.lit(1)).alias("nb_rentals"),
        F.avg("duration_minutes").alias("avg_duration"),
        F.sum("price").alias("total_revenue"),
    )


def _top_station(counts: DataFrame) -> DataFrame:
    # Highest count first; ties to the smallest name in code-point order,
    # null ranking before any name.
    return counts.orderBy(
        F.col("nb_rentals").desc(), F.col("start_station").asc_nulls_first()
    ).limit(1)


def busiest_station(rentals: DataFrame) -> DataFrame:
    """The start station with the most rentals (one row; none on an empty table)."""
    return _top_station(rentals_per_station(rentals))


def start_hour(col: str = "start_time") -> Column:
    """UTC hour of day of the rental start."""
    return utc_hour(F.col(col))


def rentals_with_start_hour(rentals: DataFrame) -> DataFrame:
    """Every rental plus ``start_hour``, its UTC hour of day (null when unknown)."""
    return rentals.withColumn("start_hour", start_hour())


def rentals_per_hour(rentals: DataFrame) -> DataFrame:
    """Rentals per UTC start hour, ascending, the unknown-hour group first."""
    return (
        rentals.groupBy(start_hour().alias("start_hour"))
        .agg(F.count(F.lit(1)).alias("nb_rentals"))
        .orderBy(F.col("start_hour").asc_nulls_first())
    )


def rentals_per_station_hour(rentals: DataFrame) -> DataFrame:
    """Rentals per start station and UTC start hour: each station's hourly
    profile, for finding its own peak hours."""
    return rentals.groupBy("start_station", start_hour().alias("start_hour")).agg(
        F.count(F.lit(1)).alias("nb_rentals")
    )


def rentals_in_hours(
    rentals: DataFrame, from_hour: int = MORNING_FROM_HOUR, to_hour: int = MORNING_TO_HOUR
) -> DataFrame:
    """Rentals whose UTC start hour h satisfies ``from_hour <= h < to_hour``."""
    h = start_hour()
    return rentals.where((h >= from_hour) & (h < to_hour))


def morning_rentals_per_station(
    rentals: DataFrame, from_hour: int = MORNING_FROM_HOUR, to_hour: int = MORNING_TO_HOUR
) -> DataFrame:
    """Rentals in the hour window, counted per start station."""
    return rentals_per_station(rentals_in_hours(rentals, from_hour, to_hour))


def busiest_morning_station(
    rentals: DataFrame, from_hour: int = MORNING_FROM_HOUR, to_hour: int = MORNING_TO_HOUR
) -> DataFrame:
    """The start station with the most rentals inside the hour window."""
    return _top_station(morning_rentals_per_station(rentals, from_hour, to_hour))


def avg_rider_age(rentals: DataFrame) -> DataFrame:
    """Mean age over rentals with an age (each rental counts, not each person)."""
    return rentals.agg(F.avg("age").alias("avg_age"))


def riders_per_gender(rentals: DataFrame) -> DataFrame:
    """Rentals per exact gender value; null is a group of its own."""
    return rentals.groupBy("gender").agg(F.count(F.lit(1)).alias("nb_users"))


def age_group(col: str = "age", other: str = AGE_GROUP_OTHER) -> Column:
    """Label an age with its group; every age outside the groups gets ``other``."""
    age = F.col(col)
    label = None
    for name, low, high in AGE_GROUPS:
        test = age.between(low, high)
        label = F.when(test, F.lit(name)) if label is None else label.when(test, F.lit(name))
    return label.otherwise(F.lit(other))


def rentals_with_age_group(rentals: DataFrame) -> DataFrame:
    """Every rental plus ``age_group``."""
    return rentals.withColumn("age_group", age_group())


def rentals_per_age_group(rentals: DataFrame) -> DataFrame:
    """Rentals per age group label that occurs."""
    return rentals.groupBy(age_group().alias("age_group")).agg(
        F.count(F.lit(1)).alias("nb_rentals")
    )


def age_group_ranking(rentals: DataFrame) -> DataFrame:
    """Age groups by descending count, ties by label, with a 1-based position.

    The ranking window sees one row per label (at most four), so running it in
    a single partition costs nothing.
    """
    counts = rentals_per_age_group(rentals)
    order = [F.col("nb_rentals").desc(), F.col("age_group").asc()]
    return counts.withColumn(
        "position", F.row_number().over(Window.orderBy(*order)).cast("int")
    ).orderBy("position")


def rentals_preview(rentals: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rentals with the smallest ``rental_id``, all columns unchanged."""
    return rentals.orderBy(F.col("rental_id").asc()).limit(n)


#: Weeks that the usual profile weighs against a station's own rentals in an hour of the week.
PRIOR_WEEKS = 26.0
_WEEK_HOURS = 168


def rental_demand_forecast(rentals: DataFrame, prior_weeks: float = PRIOR_WEEKS) -> DataFrame:
    """Expected and actual rentals per station and hour of the last seven UTC days, from
    the rentals before them.

    A station's own rentals in an hour of the week are few, so they are drawn
    towards what its size and the usual day and week let expect: the more weeks
    of history there are, the less.  Rentals without station or start time are
    left out; without history there are no rows.
    """
    known = rentals.where("start_station is not null and start_time is not null")
    hour = F.floor(F.unix_micros("start_time") / 3_600_000_000)
    first, last = known.agg(F.min(hour), F.max(hour)).first()
    if first is None:
        first = last = 0
    week, first = (last // 24 - 6) * 24, first // 24 * 24
    hours = max(week - first, 1)
    counts = known.groupBy("start_station", F.pmod(hour, F.lit(_WEEK_HOURS)).cast("int").alias("slot")).agg(
        F.count(F.when(hour < week, 1)).alias("past"), F.count(F.when(hour >= week, 1)).alias("actual_rentals")
    )
    stations = counts.groupBy("start_station").agg(F.sum("past").alias("total")).where("total > 0")
    grid = stations.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(_WEEK_HOURS - 1))))

    # One row per hour of the week: how often the history has it, and how busy it is against the mean.
    slot = F.col("slot")
    times = F.floor((week - 1 - slot) / _WEEK_HOURS) - F.floor((first - 1 - slot) / _WEEK_HOURS)
    slots = counts.sparkSession.range(_WEEK_HOURS).select(F.col("id").cast("int").alias("slot"), times.alias("times"))
    slots = slots.join(counts.groupBy("slot").agg(F.sum("past").alias("all")), "slot", "left").na.fill(0, ["all"])

    def against_mean(part: Column) -> Column:
        same, every = Window.partitionBy(part), Window.partitionBy()
        mean = F.sum("all").over(every) / F.lit(hours)
        return F.coalesce(F.try_divide(F.try_divide(F.sum("all").over(same), F.sum("times").over(same)), mean), F.lit(1.0))

    usual = slots.select("slot", "times", (against_mean(slot % 24) * against_mean(F.floor(slot / 24))).alias("factor"))
    expected = F.col("total") / F.lit(hours) * F.col("factor")
    return (
        grid.join(usual, "slot")
        .join(counts, ["start_station", "slot"], "left")
        .select(
            "start_station",
            F.timestamp_micros((week + F.pmod(slot - week, F.lit(_WEEK_HOURS))) * 3_600_000_000).alias("hour_start"),
            ((F.coalesce("past", F.lit(0)) + prior_weeks * expected) / (F.col("times") + prior_weeks)).alias("expected_rentals"),
            F.coalesce("actual_rentals", F.lit(0)).cast("long").alias("actual_rentals"),
        )
    )
