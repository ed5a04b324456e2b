"""Operators that prepare text for training language models, as Spark jobs.

Each operator takes a DataFrame and the names of its id and text columns. The
ready-made jobs over a folder of tables are in ``queries``.
"""
