"""Text preprocessing for language model training: extract, filter, deduplicate, pack and shard.

A documents table has an integer `doc_id` column and a string `text` column. Other columns,
regardless of name, never affect processing decisions. The rest of the library does not depend on
this package.
"""
