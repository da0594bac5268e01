"""Sinks: catalog tables (append by position or by name, overwrite) and JSON-lines folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwatch.functions.text import iso_timestamp

SENTIMENT_COLUMNS = ["key_words", "sentiment", "user_name", "location", "tweet"]

ENRICHED_SCHEMA = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("retweet", T.IntegerType()),
    T.StructField("sentiment", T.StringType()),
])

WINDOW_FOLDER_COLUMN = "window_end"


def create_sentiment_table(spark: SparkSession, table: str) -> None:
    """Create the five-string-column sentiment table if it is absent."""
    cols = ", ".join(f"`{c}` STRING" for c in SENTIMENT_COLUMNS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet")


def insert_append(df: DataFrame, table: str) -> None:
    """Append to an existing table, matching columns by position.

    Fails, writing nothing, when the table does not exist.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table} does not exist")
    df.write.insertInto(table)


def insert_overwrite(df: DataFrame, table: str) -> None:
    """Replace the table's contents with ``df``, matching columns by position."""
    df.write.insertInto(table, overwrite=True)


def save_append(df: DataFrame, table: str) -> None:
    """Append by column name, creating the table when it is absent."""
    df.write.mode("append").format("parquet").saveAsTable(table)


def replace_contents(df: DataFrame, table: str) -> None:
    """Replace a Parquet table's contents by writing a new folder in its database and then pointing the table to it.

    The table changes in one step: after a stop midway it still holds its earlier rows. ``df`` may read the
    table. The earlier files stay where they are.
    """
    spark = df.sparkSession
    found = spark.catalog.getTable(table)
    database = spark.catalog.getDatabase(".".join(found.namespace)).locationUri
    folder = f"{database.rstrip('/')}/{found.name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def export_json_lines(df: DataFrame, path: str) -> None:
    """Append one UTF-8 JSON object per record to a folder; earlier files stay.

    Control characters, quotes and backslashes are escaped, so every record stays on one
    line; null fields are left out.
    """
    df.write.mode("append").option("encoding", "UTF-8").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType = ENRICHED_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", "true").json(path)


def window_folder_name(ts) -> F.Column:
    """A time-zone-free folder value for a window end, such as 20240304T000010Z."""
    return F.translate(iso_timestamp(ts), "-:", "")


def export_per_window(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows under one folder per window end, named by the UTC window end."""
    (df.withColumn(WINDOW_FOLDER_COLUMN, window_folder_name(F.col("window_end")))
     .write.mode(mode).partitionBy(WINDOW_FOLDER_COLUMN).parquet(path))


def read_per_window(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read per-window folders back, recovering window_end from each folder name."""
    data_schema = T.StructType([f for f in schema.fields if f.name != "window_end"]
                               + [T.StructField(WINDOW_FOLDER_COLUMN, T.StringType())])
    df = spark.read.schema(data_schema).parquet(path)
    end = F.to_timestamp(F.col(WINDOW_FOLDER_COLUMN), "yyyyMMdd'T'HHmmssX")
    return df.withColumn("window_end", end).select(*[f.name for f in schema.fields])


def write_batch(df: DataFrame, path: str, file_format: str, stream: str, batch_id: int) -> None:
    """Write one micro-batch to a folder of its own inside ``path``, which other jobs may fill as well.

    A replayed batch replaces its folder, so it neither loses nor doubles rows. Readers of ``path`` need the
    option recursiveFileLookup.
    """
    folder = f"{path.rstrip('/')}/{stream}/batch-{batch_id}"
    df.write.mode("overwrite").option("encoding", "UTF-8").format(file_format).save(folder)


def find_in_subfolders(spark: SparkSession, table: str) -> None:
    """Make a table read the files in folders inside its own, where streams keep their batches."""
    spark.sql(f"ALTER TABLE {table} SET SERDEPROPERTIES ('recursiveFileLookup' = 'true')")


def insert_batch(df: DataFrame, table: str, stream: str, batch_id: int) -> None:
    """Append one micro-batch to a Parquet table by position; safe to repeat."""
    spark = df.sparkSession
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    write_batch(df.toDF(*spark.table(table).columns), location, "parquet", stream, batch_id)
    spark.catalog.refreshTable(table)
