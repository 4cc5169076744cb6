"""Unsupervised anomaly scoring for payments."""

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit

# Features for which a higher level is more suspicious.
SIGNALS = ("amount_level", "over_usual_level", "haste_level", "night_level")


def with_anomaly_score(features: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, the sum over all signals of -ln(fraction of payments at this level or above).

    This is outlier detection by empirical tail probabilities (Li et al., "ECOD", 2022). The model is one
    small histogram per signal, computed in a single pass.
    """
    histograms: dict[str, dict[int, int]] = defaultdict(dict)
    levels = features.unpivot([], list(SIGNALS), "signal", "level")
    for signal, level, count in levels.groupBy("signal", "level").count().collect():
        histograms[signal][level] = count
    score = lit(0.0)
    for signal, histogram in sorted(histograms.items()):
        score += get(lit(_tail_scores_by_level(histogram)), signal)
    return features.withColumn("anomaly_score", score)


def _tail_scores_by_level(histogram: dict[int, int]) -> list[float]:
    counts = [histogram.get(level, 0) for level in range(max(histogram) + 1)]
    return [math.log(sum(counts) / sum(counts[level:])) for level in range(len(counts))]
