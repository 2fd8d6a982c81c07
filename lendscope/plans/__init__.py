"""Batch jobs, organized into one package per subject area.

In each package, ``queries`` contains the entry points, which take a SparkSession and a data
directory. The other modules take DataFrames, so they can be composed or used with any source. The
``.sql`` files are reference implementations that the tests compare results against.
"""
