"""Preparation of text corpora for training language models.

Every module holds one operator with DataFrame inputs and outputs, and one job
``name(spark, source_dir)`` that applies it to whole tables.
"""
