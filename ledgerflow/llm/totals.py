"""Add up arrays that tasks compute from their rows; what reaches the driver does not grow with the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerflow.llm.storage import WRITING, settings

PART = 1 << 14
TEAM = 256


def add_up(rows: DataFrame, compute: Callable[[Iterator[pd.DataFrame]], np.ndarray], length: int) -> np.ndarray:
    """The sum over all tasks of the arrays of ``length`` numbers that ``compute`` returns.

    Arrays are cut into parts and added in two steps, those of at most 256
    tasks in the first, so no task holds those of all others.
    """

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = compute(frames).astype(np.float64)
        cut = [total[at : at + PART].tobytes() for at in range(0, length, PART)]
        yield pd.DataFrame({"part": range(len(cut)), "team": TaskContext.get().partitionId() // TEAM, "total": cut})

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [key[0]], "team": [0], "total": [sum(np.frombuffer(total) for total in rows["total"]).tobytes()]})

    schema = "part int, team int, total binary"
    added = rows.mapInPandas(parts, schema).groupBy("part", "team").applyInPandas(add, schema).groupBy("part").applyInPandas(add, schema)
    total = np.zeros(length)
    with settings(rows.sparkSession, WRITING):
        found = added.collect()
    for row in found:
        start = row["part"] * PART
        total[start : start + PART] = np.frombuffer(row["total"])
    return total
