"""Batch jobs that read input tables, compose operators and publish the results.

A job's `source` is a directory of Parquet tables or an `Inputs`. Jobs that write output also take
an `output_dir`; see `tagferry.sources.outputs` for its layout.
"""
