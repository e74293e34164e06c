"""Text corpus preparation for language-model training: filtering, deduplication, tokenisation and sharding.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, it
ignores all other columns, so they cannot collide with the columns it creates.
"""
