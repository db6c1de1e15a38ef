"""Tokenizer files for tasks, and tables of token ids by piece of text."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession


def shared_file(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """The bytes of a tokenizer file (a few MB), for all tasks; executors need no copy of the folder.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class Lists:
    """Lists of whole numbers, appended one at a time and read many at a time."""

    def __init__(self):
        self.values, self.ends = array("i"), array("q", [0])

    def append(self, numbers: Iterable[int]) -> None:
        self.values.extend(numbers)
        self.ends.append(len(self.values))

    def joined(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists at ``places`` one after another, and the length of each."""
        ends, values = np.frombuffer(self.ends, np.int64), np.frombuffer(self.values, np.int32)
        lengths = ends[places + 1] - ends[places]
        before = np.cumsum(lengths) - lengths
        out = values[np.repeat(ends[places] - before, lengths) + np.arange(lengths.sum())]
        return out, lengths


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum up runs of the given lengths, which may be zero."""
    total = np.append(0, np.cumsum(values))
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]
