"""Operators that prepare text for training language models.

Every operator is a function from DataFrames to a DataFrame. Work that Spark's
own functions cannot express runs on Arrow batches inside Spark tasks.
"""
