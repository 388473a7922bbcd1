"""Structured Streaming jobs that read Parquet files from landing directories.

The jobs accept arbitrarily late data, so there is no watermark to expire state. State that grows with
the input is therefore stored in date-partitioned tables, and each micro-batch reads only the partitions it needs.
All batch handlers are idempotent, so batches can be safely replayed.
"""
