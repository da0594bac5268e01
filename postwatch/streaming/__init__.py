"""Structured Streaming versions of the jobs.

Streams that add rows (posts, keyword sentiment, enriched export, ingest) write each micro-batch to a folder
of its own, which a replay replaces, so rows are neither lost nor doubled across stops.

Streams that count in windows keep their counts in Spark's state store, without a watermark: a row counts
however late it comes. Each micro-batch writes the counts that it changed, and a view shows the latest ones.
"""
