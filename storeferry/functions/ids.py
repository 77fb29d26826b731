"""Range and partitioning helpers for the increasing ids used as incremental cursors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IDS_PER_BLOCK = 2**28
_MAX_BLOCKS = 4096


@dataclass(frozen=True)
class IdRange:
    """An inclusive id range from ``low`` to ``high``. Both are ``None`` for an empty table."""

    low: int | None
    high: int | None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> IdRange:
        return cls(*df.agg(F.min(column), F.max(column)).first())

    @property
    def is_empty(self) -> bool:
        return self.high is None or self.low > self.high

    def contains(self, column: str) -> str:
        """Return a predicate with literal bounds, valid in both Spark and SQL databases."""
        return (
            "1 = 0" if self.is_empty else f"{column} BETWEEN {self.low} AND {self.high}"
        )

    def growing_slices(self, count: int) -> list[IdRange]:
        """Return ``count`` cumulative ranges from ``low``, growing in equal steps to ``high``."""
        if self.is_empty:
            return [self] * count
        span = self.high - self.low
        return [
            IdRange(self.low, self.low + span * step // count)
            for step in range(1, count + 1)
        ]


def id_block(column: str) -> Column:
    """Return a partition key that groups consecutive ids into blocks.

    This limits new and recently corrected rows to a few partitions. The key is taken modulo
    ``_MAX_BLOCKS`` to cap the partition count when ids are sparse.
    """
    return F.expr(f"pmod({column} DIV {_IDS_PER_BLOCK}, {_MAX_BLOCKS})")
