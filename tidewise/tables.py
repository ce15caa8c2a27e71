"""Input tables: names, schemas and loading from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BIKE_RENTALS = "bike_rentals"
SENSOR_READINGS = "sensor_readings"
TEXT_MESSAGES = "text_messages"
WEATHER_MESSAGES = "weather_messages"
CLICK_EVENTS = "click_events"
CLICK_COUNT_MESSAGES = "click_count_messages"
SALE_FILES = "sale_files"
SALE_ROWS = "sale_rows"

#: One rental as exported by the rental system.
RENTAL_SCHEMA = T.StructType(
    [
        T.StructField("rental_id", T.LongType()),
        T.StructField("start_station", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("duration_minutes", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
    ]
)
RENTAL_COLUMNS = [f.name for f in RENTAL_SCHEMA.fields]

#: One line of a landed sensor CSV file; every field may be null.
SENSOR_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("capteur", T.StringType()),
        T.StructField("valeur", T.DoubleType()),
        T.StructField("unite", T.StringType()),
    ]
)
SENSOR_COLUMNS = [f.name for f in SENSOR_SCHEMA.fields]

#: A record of a keyed topic: its position, producer time and text key/value.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]

#: A reading as stored, with the file it arrived in and that file's landing time.
SENSOR_TABLE_SCHEMA = T.StructType(
    SENSOR_SCHEMA.fields
    + [T.StructField("source_file", T.StringType()), T.StructField("file_time", T.TimestampType())]
)

#: One landed sales file: its name, landing time, size and first line.
SALE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("header", T.StringType()),
    ]
)

#: One data line of a sales file, its fields as text by position.
SALE_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("id_vente", T.StringType()),
        T.StructField("ville", T.StringType()),
        T.StructField("produit", T.StringType()),
        T.StructField("prix", T.StringType()),
        T.StructField("quantite", T.StringType()),
    ]
)

#: Column names a sales file header must carry, in this order.
SALES_HEADER = ["id_vente", "ville", "produit", "prix", "quantite"]


#: The declared schema of each input table; reads use it instead of inferring one.
SCHEMAS = {
    BIKE_RENTALS: RENTAL_SCHEMA,
    SENSOR_READINGS: SENSOR_TABLE_SCHEMA,
    TEXT_MESSAGES: TOPIC_SCHEMA,
    WEATHER_MESSAGES: TOPIC_SCHEMA,
    CLICK_EVENTS: TOPIC_SCHEMA,
    CLICK_COUNT_MESSAGES: TOPIC_SCHEMA,
    SALE_FILES: SALE_FILES_SCHEMA,
    SALE_ROWS: SALE_ROWS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` from ``base_dir`` (one Parquet file or folder per table).

    With ``spread``, a scan that yields fewer partitions than the session has
    task slots (a small table stored as one row group) is spread round-robin
    over the slots, for jobs whose per-row work (parsing, normalising text)
    outweighs one small shuffle.  Large tables already scan in many partitions
    and are left as they are.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(base_dir, name))
    if spread:
        slots = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < slots:
            df = df.repartition(slots)
    return df
