"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function on DataFrames plus the job that
applies it to the tables of a folder. Spark partitions and shuffles the work;
what runs in Python handles one bounded block of rows at a time.
"""
