"""Quality-score arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def guarded_percent(passing: Column, total: Column) -> Column:
    """``passing / total * 100`` as a double, divided first, unrounded; 0 for an
    empty table. ``try_divide`` keeps 0/0 from raising under ANSI mode."""
    ratio = F.try_divide(passing.cast("double"), total.cast("double"))
    return F.coalesce(ratio * F.lit(100.0), F.lit(0.0))
