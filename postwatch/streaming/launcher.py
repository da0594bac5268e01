"""Launch one streaming job by name and keep it running until it is stopped or fails.

    python -m postwatch.streaming.launcher keyword_sentiment --posts /landing/tweets --lexicon /data/lexicon.parquet \\
        --output analytics.crypto_sentiments --checkpoint /checkpoints/keyword_sentiment

The job takes up new files every ten seconds. Launched again with the same checkpoint, it goes on where it was.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postwatch.config import build_session
from postwatch.operators.sentiment import LexiconClassifier
from postwatch.plans import core
from postwatch.sources.tables import LEXICON_SCHEMA, read_posts_stream
from postwatch.streaming import jobs, rollups

DEFAULT_JOB = "keyword_sentiment"


def _keyword_sentiment(posts: DataFrame, lexicon: DataFrame, output: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return jobs.start_keyword_sentiment(posts, LexiconClassifier.from_table(lexicon), output, checkpoint, trigger)


def _trending_hashtags(posts: DataFrame, lexicon: DataFrame, output: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return rollups.start_trending_hashtags(core.watched_hashtags(posts), output, checkpoint, trigger)


def _enriched_export(posts: DataFrame, lexicon: DataFrame, output: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return jobs.start_enriched_export(posts, LexiconClassifier.from_table(lexicon), output, checkpoint, trigger)


# Each job writes to its output: a table, a view over a table of changes, or a folder.
JOBS: dict[str, Callable[..., StreamingQuery]] = {
    "keyword_sentiment": _keyword_sentiment,
    "trending_hashtags": _trending_hashtags,
    "enriched_export": _enriched_export,
}


def start(job: str, posts: DataFrame, lexicon: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the job of that name alone, over a stream of posts."""
    if job not in JOBS:
        raise ValueError(f"no job {job!r}; choose one of {', '.join(JOBS)}")
    return JOBS[job](posts, lexicon, output, checkpoint, trigger)


def launch(job: str, posts: DataFrame, lexicon: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Run the job until it is stopped; raise its error if it fails."""
    start(job, posts, lexicon, output, checkpoint, trigger).awaitTermination()


def main(arguments: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", default=DEFAULT_JOB, choices=list(JOBS))
    parser.add_argument("--posts", required=True, help="folder in which post files land (Parquet)")
    parser.add_argument("--lexicon", required=True, help="Parquet file with word and weight")
    parser.add_argument("--output", required=True, help="table, or folder for the export")
    parser.add_argument("--checkpoint", required=True, help="the job's own checkpoint folder, on shared storage")
    chosen = parser.parse_args(arguments)
    spark = spark or build_session(app_name=chosen.job)
    lexicon = spark.read.schema(LEXICON_SCHEMA).parquet(chosen.lexicon)
    launch(chosen.job, read_posts_stream(spark, chosen.posts), lexicon, chosen.output, chosen.checkpoint)


if __name__ == "__main__":
    main()
