"""Replaying a recorded feed as files landing in a watched folder, for stream tests."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

class Landing:
    """A folder the stream watches; parts of a feed are dropped into it one file at a time."""

    def __init__(self, spark, root: str, schema):
        self.spark, self.root, self.schema = spark, root, schema
        self.folder = os.path.join(root, "landing")
        os.makedirs(self.folder, exist_ok=True)
        self.n = 0

    def drop(self, pdf: pd.DataFrame) -> None:
        stage = os.path.join(self.root, f"stage{self.n}")
        self.spark.createDataFrame(pdf, self.schema).coalesce(1).write.parquet(stage)
        part = next(f for f in os.listdir(stage) if f.endswith(".parquet"))
        os.replace(os.path.join(stage, part), os.path.join(self.folder, f"part{self.n:04d}.parquet"))
        self.n += 1

    def drop_feed(self, feed_df, parts: int, late_first: bool = False) -> None:
        """Drop a feed in ``parts`` files by arrival, or with the last file landing first."""
        pdf = feed_df.toPandas().sort_values(["arrival", "msg_no"], kind="mergesort")
        chunks = np.array_split(np.arange(len(pdf)), parts)
        for chunk in chunks[-1:] + chunks[:-1] if late_first else chunks:
            self.drop(pdf.iloc[chunk])
