"""Explicit schemas and readers for the post tables.

Every reader passes a schema, so nothing is inferred and column pruning reaches the
Parquet scan: a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwatch.config import table_path

GEO = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])
HASHTAG_ENTITIES = T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))

# Posts as the collection service delivers them.
TWEETS_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("location", T.StringType()),
    ])),
    T.StructField("geo", GEO),
    T.StructField("entities", T.StructType([T.StructField("hashtags", HASHTAG_ENTITIES)])),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("retweeted_id", T.LongType()),
])

# The flat post schema every job works on.
POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("geo", GEO),
    T.StructField("hashtag_entities", HASHTAG_ENTITIES),
    T.StructField("retweet_count", T.IntegerType()),
])
POST_COLUMNS = [f.name for f in POSTS_SCHEMA.fields]

# Raw landed JSON lines, one row per line of a landed file.
TWEET_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SENTENCE_LABELS_SCHEMA = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("sentence", T.StringType()),
    T.StructField("class", T.IntegerType()),
])

WATCH_WORDS_SCHEMA = T.StructType([
    T.StructField("word_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("word", T.StringType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])

SCHEMAS = {
    "tweets": TWEETS_SCHEMA,
    "tweet_lines": TWEET_LINES_SCHEMA,
    "sentence_labels": SENTENCE_LABELS_SCHEMA,
    "watch_words": WATCH_WORDS_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
}


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read one of the landed Parquet tables with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(sf_dir, name))


def post_columns() -> list[Column]:
    """Map a raw post row to the flat post schema; every value is copied unchanged."""
    return [
        F.col("tweet_id").alias("post_id"),
        F.col("created_at"),
        F.col("received_at"),
        F.col("text"),
        F.col("lang"),
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.location").alias("location"),
        F.col("geo"),
        F.col("entities.hashtags").alias("hashtag_entities"),
        F.col("retweet_count"),
    ]


def to_posts(tweets: DataFrame) -> DataFrame:
    """Flatten raw posts (batch or streaming) to the flat post schema."""
    return tweets.select(*post_columns())


def read_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``tweets`` table as flat posts, all rows kept, repeated rows included."""
    return to_posts(read_table(spark, sf_dir, "tweets"))


def read_posts_stream(spark: SparkSession, source_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed post files (Parquet, raw post schema) as a stream of flat posts.

    Files are taken in the order they land; the file source's offset log in the
    query's checkpoint makes a restart resume after the last committed file.
    """
    reader = spark.readStream.schema(TWEETS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return to_posts(reader.parquet(source_dir))


def read_tweet_lines_stream(spark: SparkSession, source_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed-line files (Parquet, ``tweet_lines`` schema) as a stream."""
    reader = spark.readStream.schema(TWEET_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def watch_words(spark: SparkSession, sf_dir: str, list_name: str) -> DataFrame:
    """One watch list from ``watch_words``: (position, word)."""
    return (read_table(spark, sf_dir, "watch_words")
            .where(F.col("list_name") == list_name)
            .select("position", "word"))
