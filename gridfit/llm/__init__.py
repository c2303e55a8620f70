"""Preparing text corpora for training language models.

``documents`` tables have ``doc_id`` and ``text``; other columns are carried or ignored.

* ``quality`` - quality rules as an ordered cascade of column expressions.
* ``near_duplicates`` - MinHash groups of documents that share most five-word shingles.
* ``repeated_spans`` - long byte strings that occur more than once, found by hashing sampled positions.
* ``decontamination`` - benchmark passages inside documents, found by winnowing.
* ``byte_pairs`` - byte-level BPE encoding and decoding in SQL.
* ``chat`` - conversations laid out as training text with a loss mask.
* ``language_model`` - n-gram scores from a log-frequency Bloom filter.
* ``toxicity`` - character n-gram classifier with naive Bayes feature weights.
* ``sequence_packing`` - tokenised documents packed into training sequences of a fixed length.
* ``ranked_search`` - the best documents for each of many queries, ranked by shared terms.
* ``spelling_variants`` - words whose spellings differ by a single edit, grouped by their usual form.
* ``sharding`` - best-fit-decreasing packing of documents into shards.
* ``warc`` - WARC archives with an index for ranged reads.
"""
