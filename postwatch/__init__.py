"""postwatch: social-media post analytics on Spark.

Tags posts against a watch list of coin names, scores their sentiment sentence by
sentence, ranks trending hashtags over sliding windows and writes enriched records to
tables and files. Every step is a ``DataFrame -> DataFrame`` function or a ``Column``
helper, so the same code serves batch jobs and Structured Streaming.
"""

__all__ = ["config"]
