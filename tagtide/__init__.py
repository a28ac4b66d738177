"""tagtide: a Spark-native pipeline for streams of social-media posts.

Raw JSON posts are ingested, archived as gzip JSON lines, validated against a
typed schema, labelled with the device they were posted from, routed between
stage queues, and ranked into trending-hashtag leaderboards over sliding time
windows.  Every step is a DataFrame transformation, so the same code runs as a
batch job over a table and as a Structured Streaming query.

Subpackages:

* ``functions`` - column expressions (JSON typing, tokens, devices, UTF-8, time).
* ``operators`` - DataFrame -> DataFrame operators (hashtags, windows, batches,
  post validation, routing, approximate top-k).
* ``sources``   - readers and writers: tables, the gzip archive, topic directories.
* ``plans``     - the jobs that compose operators end to end.
* ``streaming`` - Structured Streaming forms of the jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
