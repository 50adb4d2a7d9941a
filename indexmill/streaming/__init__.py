"""Structured Streaming jobs that update tables incrementally as files and rows arrive.

Each job reads an input table as a stream of Parquet files, processes the available data and
returns the resulting table. Rerunning it with the same ``output_dir`` reads only the files added
since the last run. Jobs that update items and indices write to the same warehouse as the batch
loads, so streaming and batch runs can be interleaved.

Deliveries can be years late, so no job sets a watermark or drops late rows, and results do not
depend on arrival order or micro-batch boundaries.
"""
