"""The PageRank formula and the sort order for rankings.

Uses the unnormalized formula of Brin and Page (1998): a page's rank is ``1 - d`` plus ``d``
times the sum of its incoming contributions. Ranks therefore do not sum to one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults for the damping factor d and the number of synchronous iterations.
DAMPING = 0.85
ITERATIONS = 10


def validate_damping(damping: float) -> float:
    if not 0.0 <= damping <= 1.0:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    return float(damping)


def apply_damping(
    incoming_rank: Column, damping: float = DAMPING, teleport: Column | float = 1.0
) -> Column:
    """Compute a page's next rank. A null ``incoming_rank`` counts as zero; ``teleport`` scales the base rank."""
    damping = validate_damping(damping)
    return F.lit(1.0 - damping) * teleport + F.lit(damping) * F.coalesce(
        incoming_rank, F.lit(0.0)
    )


def rank_order() -> list[Column]:
    """Return sort keys for descending rank, breaking ties by page name in code point order."""
    return [F.desc("rank"), F.asc("page")]
