"""Text preparation for language model training: filtering, deduplication, formatting and packing.

Nothing else in the library imports this package. Operators take a DataFrame with ``doc_id`` and
``text``, handled as described in ``corpus.prepare_documents``; ``queries`` applies them to a data directory.
"""
