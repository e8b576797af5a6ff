"""Text corpus preprocessing for language model training.

Text extraction   extraction (with html_tokens and wrappers)
Filtering         quality, toxicity, secret_scan
Deduplication     exact_dedup, simhash, line_dedup, substring_dedup
Decontamination   decontamination (with positional_index)
Sequence packing  packing (with tokenizing and bm25)
Named queries     queries, with reference SQL for some of them in queries_sql

Operators read the ``doc_id`` and ``text`` columns and ignore all others, whatever their names. Null
text is treated as empty, text is never truncated, and an empty input yields an empty result.
Row-level operators return a result for every row. Cross-document operators need unique, non-null
IDs, so they read their input through ``corpus.deduplicate_by_doc_id``.

The rest of the library does not depend on this package.
"""
