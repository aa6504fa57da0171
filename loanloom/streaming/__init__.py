"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job is a function of ``(spark, data_dir, output, pace)``. By default it processes all available
files and returns its table; rerunning it with the same ``output`` resumes from the checkpoint.
Rows may arrive out of order and late data is never dropped, so there are no watermarks.
Each micro-batch writes its own version of a ``VersionedTable``, which makes replays idempotent.
"""
