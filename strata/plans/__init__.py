"""Whole jobs: each function takes ``(spark, root)``, reads the tables it needs
from folder ``root`` and returns the job's result as a DataFrame."""
