"""Helpers shared by the text operators: scratch tables, doc_id ranges and word splitting."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import work_path

#: A word is a run of anything but the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def shuffle_width(spark: SparkSession) -> int:
    """The number of partitions the session's shuffles use."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    This cuts the lineage: what follows reads files that outlive any executor.
    """
    path = work_path(df.sparkSession, "llm", name, fresh=True)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def doc_ranges(docs: DataFrame, ranges: int, key: str = "doc_id") -> list[int]:
    """Up to ``ranges - 1`` ascending keys that cut the rows into ranges of near-equal count."""
    points = [i / ranges for i in range(1, ranges)]
    cuts = docs.approxQuantile(key, points, min(0.01, 0.2 / ranges)) if points else []
    return sorted({int(c) for c in cuts})


def range_of(cuts: list[int], key: str = "doc_id") -> Column:
    """The number of the range a key lies in; ranges ascend with the key, nulls lie in range 0."""
    edges = np.asarray(cuts, dtype=np.int64)

    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, keys.to_numpy(np.int64), side="right").astype(np.int32))

    return find(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))))
