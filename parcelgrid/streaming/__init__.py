"""Structured Streaming jobs that keep published tables current as data arrives.

Each job reads a folder of delivery files as a stream and handles every
micro-batch in ``foreachBatch``.  A batch writes only its own folder,
``batch=<id>``, replacing it when the batch is replayed after a restart, and
reads earlier batches only (``batch < id``).  With the stream's checkpoint,
that makes every job exactly-once: a restart neither loses nor repeats work.
"""
