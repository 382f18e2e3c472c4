"""Preparation of text corpora for language-model training, one operator per module.

Nothing else in the library imports this subpackage.
"""
