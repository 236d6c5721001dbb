"""Preparing text corpora for language models: finding secrets, extracting and
labelling text, removing near copies, encoding, packing and searching vectors.

Each module holds one operator over DataFrames; `queries` applies them to a folder
of tables. Nothing else in the library depends on this package.
"""
