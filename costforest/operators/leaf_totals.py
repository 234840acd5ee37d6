"""Distribution of what several people cost together, from the labels in a forest's leaves.

One person's expenses may be any label of the training lines in their leaves, all
trees weighing equally.  The distribution of a sum of independent amounts has as
its Fourier transform the product of theirs, so people are added by multiplying
one short array each, however many there are.

Amounts lie on a circle of ``BINS`` steps.  It is as long as the range of possible
totals for few people.  For many it is shorter, as their total stays near its mean:
by Hoeffding's inequality it leaves the circle around the mean with a probability
below 1 in 10,000.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costforest.operators.forest import forest_of

LEAVES = "leaves"
BINS = 8192
#: Steps left free for amounts that are rounded up.
SPARE = 32


def with_leaves(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Scored lines with ``leaves``, the number of each line's leaf in every tree."""
    forest = forest_of(model)
    naming = forest.copy({forest.leafCol: LEAVES})
    scored = PipelineModel(stages=[naming if s is forest else s for s in model.stages]).transform(lines)
    return scored.withColumn(LEAVES, vector_to_array(F.col(LEAVES)).cast("array<int>"))


class LeafTotals:
    """Label distributions of all leaves, ready for adding people up."""

    def __init__(self, cells: pd.DataFrame):
        """``cells`` has the lines ``n`` and their mean ``label`` by ``tree``, ``leaf`` and a narrow range of labels."""
        self.lowest, self.highest = float(cells["lowest"].min()), float(cells["highest"].max())
        leaves = cells.groupby(["tree", "leaf"], sort=True)
        self.place = np.full((cells["tree"].max() + 1, cells["leaf"].max() + 1), -1)
        names = np.array(list(leaves.groups))
        self.place[names[:, 0], names[:, 1]] = np.arange(len(names))
        self.row = leaves.ngroup().to_numpy()
        self.above = cells["label"].to_numpy() - self.lowest
        self.weight = (cells["n"] / leaves["n"].transform("sum")).to_numpy()
        self.means = np.bincount(self.row, self.weight * self.above)
        self.scale, self.transforms = None, None

    @staticmethod
    def scale_of(n: int) -> int:
        """Length of the circle for ``n`` people, in ranges of one person's expenses."""
        return 1 << int(np.ceil(np.log2(min(n, 4.5 * np.sqrt(n)))))

    def step(self, scale: int) -> float:
        return scale * ((self.highest - self.lowest) or 1.0) / (BINS - SPARE)

    def use_scale(self, scale: int) -> None:
        """Prepare the leaves' transforms; an amount between two steps counts for both, by nearness."""
        if scale == self.scale:
            return
        at = self.above / self.step(scale)
        low = np.floor(at).astype(np.int64)
        spread = np.zeros((len(self.means), BINS))
        np.add.at(spread, (self.row, low % BINS), self.weight * (1 - at + low))
        np.add.at(spread, (self.row, (low + 1) % BINS), self.weight * (at - low))
        self.scale, self.transforms = scale, np.fft.rfft(spread)

    def rows_of(self, leaves: np.ndarray) -> np.ndarray:
        """Rows of the leaves of one person, a leaf for each tree.

        A leaf that no line reached says nothing about labels, so the other trees decide.
        """
        width = self.place.shape[1]
        rows = np.where(leaves < width, self.place[np.arange(len(leaves)), np.minimum(leaves, width - 1)], -1)
        return rows[rows >= 0]

    def budget(self, n: int, kinds: Iterator[tuple[Sequence[int], int]], percent: float) -> float:
        """Smallest amount that suffices for ``n`` people ``percent`` times in a hundred.

        ``kinds`` gives the leaves of each kind of person and how many there are.
        """
        scale = self.scale_of(n)
        self.use_scale(scale)
        product, mean = np.ones(BINS // 2 + 1, complex), 0.0
        for leaves, many in kinds:
            rows = self.rows_of(np.asarray(leaves))
            one = self.transforms[rows].mean(axis=0)
            product *= one if many == 1 else one ** many
            mean += many * self.means[rows].mean()
        step = self.step(scale)
        first = 0 if scale >= n else int(mean / step) - BINS // 2
        chances = np.clip(np.roll(np.fft.irfft(product, BINS), -(first % BINS)), 0, None).cumsum()
        enough = first + int(np.searchsorted(chances, (percent / 100 - 1e-9) * chances[-1]))
        return n * self.lowest + min(max(enough * step, 0.0), n * (self.highest - self.lowest))


def leaf_totals(lines: DataFrame, label: str) -> LeafTotals | None:
    """Label distributions of the leaves of training lines (see ``with_leaves``); None without lines.

    At most ``BINS`` rows for each leaf of the forest leave the executors,
    however many lines there are.
    """
    ends = lines.agg(F.min(label).alias("lowest"), F.max(label).alias("highest"))
    low, high = ends.first()
    if low is None:
        return None
    width = (high - low) / BINS or 1.0
    cells = (lines.select(F.col(label).alias("label"), F.posexplode(LEAVES).alias("tree", "leaf"))
             .groupBy("tree", "leaf", F.floor((F.col("label") - low) / width).alias("cell"))
             .agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("label"), F.min("label").alias("lowest"), F.max("label").alias("highest")))
    return LeafTotals(cells.drop("cell").toPandas())
