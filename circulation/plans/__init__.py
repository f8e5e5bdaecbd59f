"""The library's jobs, with one package per business domain.

Each job has two layers. Transformation functions take and return DataFrames. A `run_*` entry point
takes a SparkSession and the input folder `root`, and returns the job's report. If it modifies
tables, it publishes them under the folder `out` and leaves `root` untouched.
"""
