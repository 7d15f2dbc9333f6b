"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames and runs over whole tables and
whole texts. ``queries`` holds the jobs of ``(spark, root)`` that apply each
operator to its table.
"""
