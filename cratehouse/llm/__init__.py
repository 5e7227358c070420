"""Text corpus preprocessing for language model training.

Each operator takes a DataFrame of documents with at least ``doc_id`` and ``text``. Unless
documented otherwise, null text is treated as empty, duplicate input rows produce duplicate output
rows, empty input produces empty output, and an added column overwrites any input column of the
same name.

Each operator has a corresponding job that applies it to the Parquet tables in a directory.
"""
