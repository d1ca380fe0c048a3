"""Text corpus preparation for language model training: filtering, deduplication, mixing, encoding and search.

Each operator has its own module, and :mod:`verdigrid.llm.jobs` applies them to tables. Nothing
else in the library depends on this package.

All operators process texts of any length without truncation and return no rows for empty input. Extra columns
may have any name: they are ignored or passed through, and are only overwritten by an output column of the same name.
"""
