"""Corpus preprocessing for language-model training. The rest of the library does not depend on it.

Operators read only their required columns and return new DataFrames, so extra input columns never
cause name collisions.
"""
