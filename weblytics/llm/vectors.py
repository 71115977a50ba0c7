"""Helpers for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors with only finite components, not all of them zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pd.Series | np.ndarray) -> np.ndarray:
    """The vectors of a column, all of one length, as rows in double precision."""
    return np.stack(list(vectors)).astype(np.float64)
