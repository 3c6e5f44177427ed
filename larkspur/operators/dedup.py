"""Keep one row per key: the newest, with a total tie-break.

The choice is an aggregate, not a window: each key keeps the minimum of a
struct whose fields sort the wanted row first.  ``min`` is computed partially
before the shuffle, so a key holding a third of all rows is reduced inside
every map task and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sorts after every real day number, so a NULL date loses to any date.
_NULL_LOSES = 2**62


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys form one group).

    The kept row has the latest ``order`` date (NULL loses to any date); among
    rows tied on it, the smallest by ``tiebreak`` (default: the other columns
    in schema order), compared ascending with NULLs first.  Output columns and
    their order are those of ``df``.
    """
    columns = df.columns
    rest = [c for c in columns if c not in keys]
    ties = list(tiebreak) if tiebreak is not None else [c for c in rest if c != order]
    carried = [c for c in rest if c not in ties and c != order]
    newest_first = F.coalesce(-F.unix_date(F.col(order)).cast("long"), F.lit(_NULL_LOSES))
    best = F.min(
        F.struct(
            newest_first.alias("__rank"),
            *[F.col(c) for c in ties],
            F.col(order),
            *[F.col(c) for c in carried],
        )
    ).alias("__best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"__best.{c}").alias(c) for c in rest]).select(
        *columns
    )
