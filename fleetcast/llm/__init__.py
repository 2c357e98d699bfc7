"""Preparing text corpora for model training: filtering, de-duplication, mixing and
tokenising documents, pages and embeddings at corpus scale.

Every module holds one operator over DataFrames; ``jobs`` applies each of them to the
stored tables. Nothing else in fleetcast imports this subpackage.
"""
