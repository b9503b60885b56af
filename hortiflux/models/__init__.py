"""Regression, scaling and projection models built on ``pyspark.ml``."""
