"""Rental study jobs over the ``bike_rentals`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise import session, tables
from tidewise.operators import rentals as ops
from tidewise.sources import csv as csv_io


def load_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rental table as stored."""
    return tables.load(spark, tables_dir, tables.BIKE_RENTALS)


def rental_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rental_count(load_rentals(spark, tables_dir))


RENTAL_COUNT_SQL = "SELECT count(*) AS nb_rentals FROM bike_rentals"


def long_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.long_rentals(load_rentals(spark, tables_dir))


LONG_RENTALS_SQL = "SELECT * FROM bike_rentals WHERE duration_minutes > 30"


def rentals_from_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rentals_from_station(load_rentals(spark, tables_dir))


RENTALS_FROM_STATION_SQL = (
    "SELECT * FROM bike_rentals WHERE start_station = 'Station Centre-Ville'"
)


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.total_revenue(load_rentals(spark, tables_dir))


TOTAL_REVENUE_SQL = "SELECT sum(price) AS total_revenue FROM bike_rentals"


def rentals_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rentals_per_station(load_rentals(spark, tables_dir))


RENTALS_PER_STATION_SQL = (
    "SELECT start_station, count(*) AS nb_rentals FROM bike_rentals GROUP BY start_station"
)


def avg_duration_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.avg_duration_per_station(load_rentals(spark, tables_dir))


AVG_DURATION_PER_STATION_SQL = (
    "SELECT start_station, avg(duration_minutes) AS avg_duration "
    "FROM bike_rentals GROUP BY start_station"
)


def station_rental_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.station_rental_summary(load_rentals(spark, tables_dir))


STATION_RENTAL_SUMMARY_SQL = (
    "SELECT start_station, count(*) AS nb_rentals, avg(duration_minutes) AS avg_duration, "
    "sum(price) AS total_revenue FROM bike_rentals GROUP BY start_station"
)


def busiest_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.busiest_station(load_rentals(spark, tables_dir))


BUSIEST_STATION_SQL = (
    "SELECT start_station, count(*) AS nb_rentals FROM bike_rentals GROUP BY start_station "
    "ORDER BY nb_rentals DESC, start_station ASC NULLS FIRST LIMIT 1"
)


def rentals_with_start_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rentals_with_start_hour(load_rentals(spark, tables_dir))


RENTALS_WITH_START_HOUR_SQL = (
    "SELECT *, CAST(hour(start_time AT TIME ZONE 'UTC') AS INTEGER) AS start_hour "
    "FROM bike_rentals"
)


def rentals_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rentals_per_hour(load_rentals(spark, tables_dir))


RENTALS_PER_HOUR_SQL = (
    "SELECT CAST(hour(start_time AT TIME ZONE 'UTC') AS INTEGER) AS start_hour, "
    "count(*) AS nb_rentals FROM bike_rentals GROUP BY 1 ORDER BY 1 NULLS FIRST"
)


def rentals_per_station_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rentals_per_station_hour(load_rentals(spark, tables_dir))


RENTALS_PER_STATION_HOUR_SQL = (
    "SELECT start_station, CAST(hour(start_time AT TIME ZONE 'UTC') AS INTEGER) AS start_hour, "
    "count(*) AS nb_rentals FROM bike_rentals GROUP BY 1, 2"
)


def rentals_in_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rentals_in_hours(load_rentals(spark, tables_dir))


RENTALS_IN_HOURS_SQL = (
    "SELECT * FROM bike_rentals WHERE hour(start_time AT TIME ZONE 'UTC') >= 7 "
    "AND hour(start_time AT TIME ZONE 'UTC') < 12"
)


def morning_rentals_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.morning_rentals_per_station(load_rentals(spark, tables_dir))


MORNING_RENTALS_PER_STATION_SQL = (
    "SELECT start_station, count(*) AS nb_rentals FROM bike_rentals "
    "WHERE hour(start_time AT TIME ZONE 'UTC') >= 7 AND hour(start_time AT TIME ZONE 'UTC') < 12 "
    "GROUP BY start_station"
)


def busiest_morning_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.busiest_morning_station(load_rentals(spark, tables_dir))


BUSIEST_MORNING_STATION_SQL = (
    MORNING_RENTALS_PER_STATION_SQL
    + " ORDER BY nb_rentals DESC, start_station ASC NULLS FIRST LIMIT 1"
)


def avg_rider_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.avg_rider_age(load_rentals(spark, tables_dir))


AVG_RIDER_AGE_SQL = "SELECT avg(age) AS avg_age FROM bike_rentals"


def riders_per_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.riders_per_gender(load_rentals(spark, tables_dir))


RIDERS_PER_GENDER_SQL = "SELECT gender, count(*) AS nb_users FROM bike_rentals GROUP BY gender"

_AGE_GROUP_CASE = (
    "CASE WHEN age BETWEEN 18 AND 30 THEN '18-30' WHEN age BETWEEN 31 AND 40 THEN '31-40' "
    "WHEN age BETWEEN 41 AND 50 THEN '41-50' ELSE '51+' END"
)


def rentals_with_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rentals_with_age_group(load_rentals(spark, tables_dir))


RENTALS_WITH_AGE_GROUP_SQL = f"SELECT *, {_AGE_GROUP_CASE} AS age_group FROM bike_rentals"


def rentals_per_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rentals_per_age_group(load_rentals(spark, tables_dir))


RENTALS_PER_AGE_GROUP_SQL = (
    f"SELECT {_AGE_GROUP_CASE} AS age_group, count(*) AS nb_rentals FROM bike_rentals GROUP BY 1"
)


def age_group_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.age_group_ranking(load_rentals(spark, tables_dir))


AGE_GROUP_RANKING_SQL = (
    "SELECT age_group, nb_rentals, "
    "CAST(row_number() OVER (ORDER BY nb_rentals DESC, age_group) AS INTEGER) AS position "
    f"FROM ({RENTALS_PER_AGE_GROUP_SQL}) ORDER BY position"
)


def rentals_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rentals_preview(load_rentals(spark, tables_dir))


RENTALS_PREVIEW_SQL = "SELECT * FROM bike_rentals ORDER BY rental_id LIMIT 5"


def register_view(df: DataFrame, name: str = "rentals") -> str:
    """Name a table for SQL in this session; returns the view name."""
    df.createOrReplaceTempView(name)
    return name


def rentals_sql_view(
    spark: SparkSession, tables_dir: str, sql_text: str = "SELECT * FROM rentals"
) -> DataFrame:
    """Register the rentals as view ``rentals`` and run ``sql_text`` against it."""
    register_view(load_rentals(spark, tables_dir), "rentals")
    return spark.sql(sql_text)


RENTALS_SQL_VIEW_SQL = "SELECT * FROM bike_rentals"

#: Column types of the rental export after a CSV round trip.
_CSV_TYPES = {
    "rental_id": "bigint",
    "start_station": "string",
    "start_time": "timestamp",
    "duration_minutes": "int",
    "price": "double",
    "age": "int",
    "gender": "string",
}


def rentals_csv_load(
    spark: SparkSession, tables_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Export the rentals as header CSV, then load them back with inferred types.

    Inference may pick a narrower integer type (or string for an all-null
    column); each column is then cast to the export's declared type.
    """
    target = csv_dir or session.work_dir(spark, "rentals-csv")
    rentals = load_rentals(spark, tables_dir).select(*tables.RENTAL_COLUMNS)
    csv_io.write_csv(rentals, target)
    loaded = csv_io.read_csv_inferred(spark, target)
    return loaded.select(
        *[F.col(name).cast(kind).alias(name) for name, kind in _CSV_TYPES.items()]
    )


RENTALS_CSV_LOAD_SQL = "SELECT * FROM bike_rentals"


def rental_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last week's rentals per station and hour beside their forecast from the weeks before."""
    return ops.rental_demand_forecast(load_rentals(spark, tables_dir))


#: The questions of the rental study, in the order they are answered.
STUDY_QUESTIONS = [
    ("long_rentals", ops.long_rentals),
    ("rentals_from_station", ops.rentals_from_station),
    ("total_revenue", ops.total_revenue),
    ("rentals_per_station", ops.rentals_per_station),
    ("avg_duration_per_station", ops.avg_duration_per_station),
    ("busiest_station", ops.busiest_station),
    ("rentals_with_start_hour", ops.rentals_with_start_hour),
    ("rentals_per_hour", ops.rentals_per_hour),
    ("busiest_morning_station", ops.busiest_morning_station),
    ("avg_rider_age", ops.avg_rider_age),
    ("riders_per_gender", ops.riders_per_gender),
    ("age_group_ranking", ops.age_group_ranking),
]


def rentals_analysis(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The full rental study.

    Shows the schema and first rows, counts the table, then answers each
    question of :data:`STUDY_QUESTIONS`, writing every answer as a Parquet
    folder under ``output_dir``.  Returns one row per step: step number, name,
    number of result rows and where the result was written.
    """
    root = output_dir or session.work_dir(spark, "rentals-analysis")
    rentals = load_rentals(spark, tables_dir)
    schema_rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(rentals.schema.fields, 1)]
    answers = [("schema", spark.createDataFrame(schema_rows, "position int, column string, type string"))]
    answers += [("preview", ops.rentals_preview(rentals)), ("rental_count", ops.rental_count(rentals))]
    answers += [(name, op(rentals)) for name, op in STUDY_QUESTIONS]
    paths = [f"{root}/{number:02d}_{name}" for number, (name, _) in enumerate(answers, start=1)]

    def write(result: DataFrame, path: str):
        return lambda: result.write.mode("overwrite").parquet(path)

    session.run_concurrently([write(result, path) for (_, result), path in zip(answers, paths)])
    counts = session.run_concurrently([(lambda p=p: spark.read.parquet(p).count()) for p in paths])
    summary = [(n, name, c, p) for n, ((name, _), c, p) in enumerate(zip(answers, counts, paths), start=1)]
    return spark.createDataFrame(
        summary, "step int, question string, nb_rows bigint, output_path string"
    )
