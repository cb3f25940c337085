"""Runnable jobs.  Each job takes a SparkSession and the folder holding the landed
tables (``<name>.parquet``) and returns the job's result as a DataFrame.  Jobs
that write tables do so in a fresh workspace (see ``quarry.workspace``)."""
