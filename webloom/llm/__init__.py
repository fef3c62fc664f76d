"""Operators that prepare a document corpus for training language models.

Each module holds one operator with its general interface and a thin job
``(spark, tables)`` that applies it to a folder of tables:

- ``urls``: rule-based URL filter (blocked Bloom filter, exact hash join).
- ``similarity``: exact n-gram Jaccard join and its classes of near copies.
- ``credentials``: incremental scan for credentials over content-addressed texts.
- ``packing``: token pieces packed into fixed-length sequences.
- ``topk``: exact top-k inner products over a pivot-distance index.
- ``chat``: chat transcripts with reversible escaping and loss masks.
- ``bpe``: byte-level BPE encoding with offsets, and decoding.
- ``quality``: byte-level convolutional quality classifier.
- ``neighbours``: approximate nearest neighbours over a k-means tree.
- ``repeats``: removal of passages that repeat across the corpus.
- ``languages``: language of every word and text, by a conditional random field.
- ``alignment``: how the tokens of two tokenizers meet in the same texts.
- ``spelling``: spelling variants of the vocabulary, by FM-index search.

``rows``, ``hashing`` and ``components`` are shared helpers.
"""
