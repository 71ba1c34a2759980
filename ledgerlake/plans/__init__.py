"""Jobs and reports that read from a directory of raw tables.

Each takes a SparkSession and that directory, and returns a DataFrame. Jobs that write tables also
take ``output``, the warehouse path, which defaults to a new directory in the shared scratch space.
"""
