"""Structured Streaming jobs over the live feed, using one of two approaches to state.

Jobs with a cutoff for late ticks use watermarked aggregations, whose state Spark manages and
evicts. Without a cutoff, that state would grow unbounded, so the remaining jobs reduce each
micro-batch to partial aggregates and merge them into the output table, which is their only state.
Both approaches pre-aggregate high-volume symbols before the shuffle, and results are independent
of batch sizes and restarts.
"""
