"""Reports kept current while their input arrives as a stream.

* ``features``: the distribution report over typed rows appended to a folder;
  totals live in Spark's state store and the rounded report is republished
  after every micro-batch.
* ``deliveries``: reports over delivered lines, where a redelivered file
  replaces its earlier lines; lines land in an idempotent log keyed by batch,
  and per-file reports are merged into a table partitioned by file.

Progress lives in the query's checkpoint location, so a stopped job resumes
where it stopped without losing or repeating input.
"""
