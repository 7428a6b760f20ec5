"""Text corpus preprocessing for language model training.

* cleaning: ``language_id``, ``quality``, ``licenses``, ``simhash``, ``lm_scoring``
* data mixing and selection: ``mixing``, ``similarity_search``
* tokenization: ``token_counts``, ``packing``, ``token_files``
* ``queries`` applies each of them to the tables in a data directory

Nothing else in the library depends on this package. See README.md in this directory for the methods used.
"""
