"""Preparing text corpora for language-model training.

Each module holds one operator; ``queries`` applies them to stored tables.
Nothing else in the library imports this package.
"""
