"""Structured Streaming jobs that consume streaming DataFrames, such as those from `tillsift.sources.feeds`.

Data can arrive more than a year late and must still be processed, so no job uses a watermark to drop rows.
Job state is stored in RocksDB or Parquet tables, never on the heap.
"""
