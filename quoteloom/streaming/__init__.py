"""Structured Streaming jobs.

Each ``start_*`` function takes a stream and a store and returns the running query. Without ``every``,
the query processes all available data and stops; with it, the query keeps running at that trigger interval.
In both cases it resumes from the progress saved in the store. Late data is never dropped, so no job
sets a watermark. Order-sensitive jobs read from a topic or ``DataFolder.arrivals``.
"""
