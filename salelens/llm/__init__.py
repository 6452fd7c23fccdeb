"""Text corpus preparation for language-model training: deduplication, filtering, tokenization and search.

Document operators take a DataFrame with an integer `doc_id` and a string `text`. They return the input rows and
columns with result columns added, replacing any input column of the same name. Nothing else in the library depends
on this package.
"""
