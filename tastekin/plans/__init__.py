"""Batch jobs. Each takes a SparkSession and the folder of input tables, and returns a DataFrame.

Where a job can be expressed in plain SQL, a DuckDB reference query is defined next to it. These
queries favour clarity over performance, and the tests compare each job's output against them.
"""
