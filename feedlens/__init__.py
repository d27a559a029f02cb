"""feedlens: news-feed text analytics on Spark DataFrames and Structured Streaming.

The package turns RSS responses and an item topic into tables of articles, cleans and
tokenizes their text, routes items by keyword, counts words and headlines in event-time
windows and weights terms by TF-IDF, both as each item arrives and as hashed feature
vectors over a snapshot of headlines.

Layout:

- ``functions``: ``Column -> Column`` building blocks (payload decoding, text cleaning,
  hashing, XML parsing helper).
- ``sources``: readers and writers (tables, topic, archive, catalog, stop words).
- ``operators``: ``DataFrame -> DataFrame`` transforms shared by batch and streaming jobs.
- ``streaming``: Structured Streaming jobs with checkpoints and idempotent sinks.
- ``plans``: named end-to-end jobs that read a folder of tables.
"""

__version__ = "0.1.0"
