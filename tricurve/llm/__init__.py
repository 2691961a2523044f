"""Operators that turn a web crawl into training data for language models.

Unless documented otherwise, each operator preserves all input rows and adds its results as columns, overwriting any
input column with the same name. Nothing else in the library depends on this subpackage.
"""
