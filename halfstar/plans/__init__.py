"""Batch jobs. Each takes a SparkSession and the input directory, and returns its result as a DataFrame.

Jobs that publish tables also take an ``output`` directory, which defaults to a new directory in the shared
scratch space. Jobs that use the train/validation/test split take its ``seed``, and a ``splits_dir`` from which to
read a stored split instead of recomputing it.
"""
