"""Text corpus preprocessing for language model training.

``near_duplicates``  near-duplicate document clustering with MinHash
``substrings``       duplicate passage detection with content-defined chunking
``decontamination``  detection of passages that overlap benchmark items
``toxicity``         toxicity scoring with a factorization machine over hashed terms
``secret_scan``      credential detection with patterns and a conditional random field
``language``         language identification with subword unigram models
``bpe``              byte-pair encoding and decoding
``token_counts``     token counting with finite-state transducers
``neighbours``       nearest neighbour search with one-bit quantization
``sharding``         equal-sized sharding with sampled split points
``periodic_runs``    detection of repeated word sequences with Lyndon arrays
``quality``          quality scoring with a regularised quadratic discriminant over document statistics
``pair_index``       inverted bitmap index of token alignments between two tokenizers
``queries``          queries that apply each of the above to a directory of corpus tables

A document is a row with a string ``text`` and a bigint ``doc_id``. Rows with the same id are
duplicates of one document. Additional columns are allowed. An operator that adds a column
overwrites any existing column of that name, and a filter returns the input columns unchanged.
"""
