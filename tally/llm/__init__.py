"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; ``jobs`` binds them to
the tables of one folder. Intermediate tables go to the shared folder that
``spark.checkpoint.dir`` names, so a lost executor never takes data with it.
"""
