"""Table functions and write-side counters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def map_partitions(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, object], pd.DataFrame],
    schema: str,
    setup: Callable[[], object] | None = None,
    teardown: Callable[[object], None] | None = None,
) -> DataFrame:
    """Run ``fn`` on Arrow batches of each partition with one set-up and tear-down per partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup() if setup else None
        try:
            for batch in batches:
                yield fn(batch, resource)
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(run, schema)


def count_while_writing(df: DataFrame, write: Callable[[DataFrame], None], name: str = "rows_written") -> int:
    """Count the rows of ``df`` as a side effect of writing it, in the same pass.

    Uses an observed metric, so the input is computed once.
    """
    observation = Observation(name)
    write(df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return int(observation.get["rows"])
