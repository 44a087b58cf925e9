"""Preparing a text corpus for language-model training, on Spark.

Every operator takes DataFrames and returns DataFrames; the jobs at the foot of
each module read the tables of a data folder.
"""
