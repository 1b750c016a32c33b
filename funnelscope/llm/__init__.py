"""Operators that prepare text corpora for training language models.

Each operator takes DataFrames and returns its full output: texts, spans, classes or files.
`queries` runs them on a directory of tables, and `stages` wraps four of them as pipeline stages.
Nothing outside this package depends on it.
"""
