"""Jobs that prepare text corpora for language-model training.

Each module holds one operator: a ``DataFrame -> DataFrame`` function with its own
parameters. ``queries`` applies them to the stored tables.
"""
