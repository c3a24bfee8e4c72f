"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operator that takes and returns DataFrames:

- ``token_blocks``: subword ids in entropy-coded, seekable blocks
- ``shingle_join``: near-copy links by Jaccard similarity of word shingles
- ``text_scores``: corpus-trained language-model scores
- ``chat_snapshots``: longest versions of logged conversations, rendered
- ``quality_trees``: boosted-tree quality scores
- ``mixture_raking``: sampling to source, language and topic targets
- ``template_leaks``: re-parameterised benchmark items in documents
- ``projection_dedup``: near-copy vectors
- ``secret_scan`` and ``license_scan``: credentials and licence texts
- ``lexical_search``: documents that best match given texts
- ``whitening``: coordinates of unit variance for vectors
- ``page_text``: articles of web pages

``queries`` applies each operator to the tables of one folder.
"""
