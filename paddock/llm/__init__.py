"""Operators for preparing language-model training text.

Every operator takes a DataFrame and keeps its work in Spark: shuffles on hashes
rather than texts, NumPy only inside tasks, intermediate tables in the shared folder
named by ``spark.checkpoint.dir``.
"""
