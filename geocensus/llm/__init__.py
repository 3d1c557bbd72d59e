"""Prepare a text corpus for training language models: filter, deduplicate, tokenize, pack and shard it.

Documents are rows with an integer `doc_id` and a `text`. Operators read only their documented
columns, so other columns can have any name. The rest of the library does not depend on this package.
"""
