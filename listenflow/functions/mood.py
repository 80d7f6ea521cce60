"""Mood labels, badges, colours and chart bands as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Label thresholds on valence, checked in order: strictly above the value gives the label.
MOOD_THRESHOLDS = [(0.7, "Happy"), (0.5, "Positive"), (0.3, "Neutral"), (0.1, "Melancholic")]
#: Label of everything at or below the last threshold, NULL valence included.
LOWEST_LABEL = "Sad"

#: Badge shown before each label on the dashboard tile; other labels get a white circle.
MOOD_BADGES = {"Happy": "🟡", "Positive": "🟢", "Neutral": "🔵", "Melancholic": "🟠", "Sad": "🔴"}
OTHER_BADGE = "⚪"

#: Fixed pie-chart colour of each label.
MOOD_COLOURS = {"Happy": "#FFD700", "Positive": "#1DB954", "Neutral": "#4A90D9", "Melancholic": "#FF8C00", "Sad": "#E74C3C"}

#: Mood chart bands (low, high), both ends included, as single-precision bounds.
MOOD_ZONES = [("Happy zone", 0.7, 1.0), ("Sad zone", 0.0, 0.3)]


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_mood(valence) -> Column:
    """The consumer's rule: the value, widened to double, against double thresholds.

    A single-precision 0.3 widens to 0.30000001..., so it lands above 0.3 and
    is labelled Neutral; NULL is Sad and NaN (above every number) Happy.
    """
    v = _as_col(valence).cast("double")
    expr = None
    for threshold, label in MOOD_THRESHOLDS:
        cond = v > F.lit(threshold)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(LOWEST_LABEL)


def label_mood_documented(valence) -> Column:
    """The documented table: thresholds rounded to single precision first.

    A valence equal to a threshold is then not above it and takes the lower
    label (0.3 is Melancholic, 0.1 Sad).
    """
    v = _as_col(valence).cast("double")
    expr = None
    for threshold, label in MOOD_THRESHOLDS:
        cond = v > F.lit(threshold).cast("float").cast("double")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(LOWEST_LABEL)


def _lookup(mapping: dict, key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def mood_badge(label) -> Column:
    """Badge, one space and the label; NULL label gives NULL."""
    lab = _as_col(label)
    badge = F.coalesce(_lookup(MOOD_BADGES, lab), F.lit(OTHER_BADGE))
    return F.when(lab.isNotNull(), F.concat(badge, F.lit(" "), lab))


def mood_colour(label) -> Column:
    """Chart colour of a label, matched exactly; NULL for any other label."""
    return _lookup(MOOD_COLOURS, _as_col(label))


def mood_zone(valence) -> Column:
    """Chart band of a valence: 'Happy zone', 'Sad zone' or NULL."""
    v = _as_col(valence).cast("double")
    expr = None
    for name, low, high in MOOD_ZONES:
        lo = F.lit(low).cast("float").cast("double")
        hi = F.lit(high).cast("float").cast("double")
        cond = (v >= lo) & (v <= hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr
