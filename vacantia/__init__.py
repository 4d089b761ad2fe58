"""Spark jobs for labour-market analytics over job postings.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers
and writers, ``models`` the two Spark ML models, ``plans`` the end-to-end batch jobs, ``streaming``
the incremental jobs, and ``queries`` predefined queries over a directory of Parquet tables.
"""

__version__ = "0.1.0"
