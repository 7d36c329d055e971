"""Operators that prepare text corpora for training language models.

The rest of the library does not depend on this package. `queries` applies each operator to its
input table. See README.md in this directory for operator documentation.
"""
