"""Operators for preparing language-model training data.

Every operator takes and returns DataFrames; ``queries`` applies them to whole tables.
"""
