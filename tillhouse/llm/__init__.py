"""Text preprocessing for language model training: cleaning, deduplication, mixing, tokenisation and batching.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Nothing else in the library imports this
package.
"""
