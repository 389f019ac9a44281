"""Operators that prepare text and vectors for training language models.

Each module holds one operator; ``canopy.llm.queries`` applies them to the tables
``documents``, ``labels`` and ``embeddings`` of a folder. The rest of the library does not
depend on this subpackage.
"""
