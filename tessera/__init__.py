"""tessera: batch and streaming data pipelines on the Spark DataFrame API.

The library covers a small shop's spending analytics, a bronze/silver/gold
lake of athlete results, sensor streams with window and threshold alerts,
dispatch-unit counts and an append-only medal log. Every job is a function
that takes DataFrames (or table locations) and returns a DataFrame, so the
same code serves batch runs, Structured Streaming micro-batches and tests.
"""

__all__ = ["session"]
