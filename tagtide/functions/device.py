"""Device label of a post from its ``source`` string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device keywords in priority order: the first one the lower-cased source
# contains wins, wherever it occurs in the string.
DEVICE_KEYWORDS = ("android", "iphone", "web")


def classify_device(source: Column) -> Column:
    """android, iphone, web or the empty string for ``source``."""
    lowered = F.lower(source)
    label = F.lit("")
    for keyword in reversed(DEVICE_KEYWORDS):
        label = F.when(lowered.contains(keyword), F.lit(keyword)).otherwise(label)
    return F.when(source.isNotNull(), label)
