"""Text corpus preparation for language model training: filtering, deduplication, scrubbing, metrics and mixing.

Document operators take a DataFrame with ``doc_id`` and ``text`` columns and return every input row with their
output columns added. Other columns pass through, unless an output column of the same name overwrites them.
Nothing else in the library depends on this package.
"""
