"""Text preprocessing for LLM training: filtering, deduplication, mixing, search, formatting and token files.

Documents are rows with an integer ``doc_id`` and a string ``text``. Operators that return their input rows preserve
all other columns; an output column overwrites an input column of the same name.
"""
