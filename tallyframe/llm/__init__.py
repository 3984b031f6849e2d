"""Preparation of text for language-model training: filtering, de-duplication, extraction, tokens and archives.

* ``toxicity``, ``disguise`` - scores of texts whose words may be disguised;
* ``exact_dedup``, ``jaccard``, ``vector_graph`` - equal texts, similar texts, similar vectors;
* ``mixing`` - documents to take from each source for target weights;
* ``token_counts``, ``token_files``, ``packing`` - tokens counted, stored and packed;
* ``arc``, ``extraction`` - web archives and the main text of pages;
* ``neighbours``, ``ranking`` - nearest vectors and best-matching documents;
* ``repeats`` - runs of repeated words;
* ``queries`` - these jobs over a folder of tables.
"""
