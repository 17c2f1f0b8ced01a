"""DataFrame-to-DataFrame operators.

Common schemas:

* ``corpus``: ``line``, one page of markup per row.
* ``parsed``: ``page, targets``, the title and link targets parsed from a corpus line.
* ``links``: ``src, dst``, one row per link; ``dst`` may be blank.
* ``edges``: ``src, dst``, one row per link that propagates rank; neither column is null.
* ``graph``: ``page, rank, outlinks``, one row per page with links.
* ``ranks``: ``page, rank``.

Operators that iterate or sort across partitions run eagerly and return a scratch table.
"""
