"""Text corpus preprocessing for language model training: extraction, filtering, deduplication and encoding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, null text is treated as empty, each input row produces one output row (including
duplicate rows and rows with a null id), empty input produces empty output, and output columns
overwrite input columns of the same name.
"""
