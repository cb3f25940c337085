"""quarry: warehouse analytics on Spark.

Loads delimited, JSON and Parquet landing files into typed tables, lays out and
maintains star schemas, answers join/aggregate/ranking reports, normalizes
snapshot feeds and exchange rates, generates calendar dimensions, validates data
quality, masks sensitive columns and profiles tables and loads.  Every job is a
DataFrame / Spark SQL plan; see README.md for the job catalogue.
"""

__version__ = "0.1.0"
