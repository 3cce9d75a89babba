"""credence: a Spark-native engine that rates how trustworthy news shared in
online communities is.

It collects community listings, ingests the post message stream into a
day-partitioned keyed post table, scores posts with a classifier the user
supplies, and reports reliability, source credibility and cross-source
corroboration by community, author, news domain and period.

Sub-packages:

* ``sources``   - reading and writing tables, feeds, topics and the post table
* ``functions`` - column expressions shared by batch and streaming jobs
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``streaming`` - Structured Streaming jobs (ingest, dedup, windows, scoring)
* ``plans``     - named jobs taking ``(spark, base_dir)``
"""

__version__ = "0.1.0"
