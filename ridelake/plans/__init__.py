"""Jobs: staging and core models, the revenue mart, analyses, pipelines, data tests.

Every job function that takes ``(spark, tables_dir)`` reads the raw tables
from that folder and returns its result as a DataFrame.
"""
