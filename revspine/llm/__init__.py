"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``jobs`` has
one ``(spark, data_dir)`` entry point per operator. Nothing outside this
package depends on it.
"""
