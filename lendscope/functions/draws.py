"""Deterministic random draws that depend only on a seed, a row key and the name of the draw.

``rand`` and ``randn`` depend on how rows are partitioned. These hash-based values are
reproducible across clusters and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class KeyedRandom(NamedTuple):
    """A generator of random values that are independent across keys and across draw names."""

    seed: int
    key: Column

    def uniform(self, name: str) -> Column:
        """Sample uniformly from [0, 1)."""
        bits = F.xxhash64(F.lit(f"{self.seed}/{name}"), self.key, F.lit(name))
        return F.shiftrightunsigned(bits, 11) * 2.0**-53

    def integer(self, name: str, count: int) -> Column:
        """Sample an integer uniformly from 0 to ``count - 1`` inclusive."""
        return (self.uniform(name) * count).cast("int")

    def normal(self, name: str, mean: float, std_dev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = F.sqrt(F.log1p(-self.uniform(f"{name}/radius")) * -2.0)
        angle = self.uniform(f"{name}/angle") * (2 * math.pi)
        return radius * F.cos(angle) * std_dev + mean

    def choice(self, name: str, probabilities: Mapping[Any, float]) -> Column:
        """Sample a key of ``probabilities``, using its value as the probability."""
        draw = self.uniform(name)
        *options, last_option = probabilities
        thresholds = accumulate(probabilities[option] for option in options)
        branches = (
            F.when(draw < threshold, option)
            for option, threshold in zip(options, thresholds, strict=True)
        )
        return F.coalesce(*branches, F.lit(last_option))
