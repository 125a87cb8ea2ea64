"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator over a table of texts or web pages; ``jobs``
holds one runnable function per query, taking ``(spark, source_dir)``.
"""
