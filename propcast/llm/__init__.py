"""Training-data operators: scoring, de-duplication, mixing and encoding of text.

Each module holds one operator with a general interface (DataFrames in and
out, columns named by arguments); :mod:`propcast.llm.queries` applies them to
the stored corpus tables.
"""
