"""Operators that prepare a text corpus for language-model training.

Each operator takes and returns DataFrames.  ``queries`` applies them to the
stored tables; nothing else in the library imports this subpackage.
"""
