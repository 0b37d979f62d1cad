"""Text preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Documents are rows with ``doc_id`` and ``text`` columns. Row-wise operators add their output
columns, overwriting any with the same name and preserving the rest. Operators that compare rows
select only the columns they need, so extra input columns cannot conflict with them.

Nothing else in the library imports this package.
"""
