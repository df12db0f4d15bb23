"""Band schemes: ordered labels over a numeric column.

Each scheme is data (label, lower, upper, closed sides); :func:`band` turns it
into one ``CASE WHEN`` expression and :func:`band_order` into its ordinal, so
band order is never alphabetical.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    label: str
    lower: float | None  # None: unbounded below
    upper: float | None  # None: unbounded above
    lower_closed: bool = False
    upper_closed: bool = True


@dataclass(frozen=True)
class Scheme:
    name: str
    bands: tuple[Band, ...]
    default: str | None = None  # label for values in no band (NULL included)

    @property
    def labels(self) -> list[str]:
        return [b.label for b in self.bands]


def _right_closed(edges_and_labels: list[tuple[float, float, str]]) -> tuple[Band, ...]:
    return tuple(Band(label, lo, hi) for lo, hi, label in edges_and_labels)


# Principal brackets of the amount distribution: right-closed, the interval is the label.
BRACKET = Scheme(
    "bracket",
    _right_closed([
        (0, 500, "(0, 500]"),
        (500, 1000, "(500, 1000]"),
        (1000, 2000, "(1000, 2000]"),
        (2000, 3000, "(2000, 3000]"),
        (3000, 3500, "(3000, 3500]"),
    ]),
)

# Loan size bands of the pair analyses: right-closed; outside (0, 3500] is no band.
SIZE = Scheme(
    "size",
    _right_closed([
        (0, 500, "Small"),
        (500, 1000, "Medium"),
        (1000, 2000, "Large"),
        (2000, 3500, "Extra Large"),
    ]),
)

# Principal ranges of the one-product analysis: right-closed.
RANGE = Scheme(
    "range",
    _right_closed([
        (0, 500, "Small (<= 500)"),
        (500, 1500, "Medium (501-1500)"),
        (1500, 2500, "Large (1501-2500)"),
        (2500, 3500, "Extra Large (2501+)"),
    ]),
)

# Size categories of the loan performance view: open below and above; NULL is Extra Large.
OPEN_SIZE = Scheme(
    "open_size",
    (
        Band("Small", None, 500),
        Band("Medium", None, 1500),
        Band("Large", None, 2500),
    ),
    default="Extra Large",
)

# Payment timing bands on whole days relative to the due date.
TIMING = Scheme(
    "timing",
    (
        Band("Very Early (>7 days)", None, -7),
        Band("Early (1-7 days)", -7, -1),
        Band("On Time", -1, 0),
        Band("Late (1 day)", 0, 1),
        Band("Late (2-7 days)", 1, 7),
        Band("Very Late (>7 days)", 7, None),
    ),
)

# Earliness bands of early payments on whole days relative to the due date.
EARLINESS = Scheme(
    "earliness",
    (
        Band("Very Early (>2 weeks)", None, -15),
        Band("Somewhat Early (1-2 weeks)", -15, -8),
        Band("Slightly Early (<1 week)", -8, -1),
    ),
)


def _test(col: Column, b: Band) -> Column:
    cond = F.lit(True)
    if b.lower is not None:
        cond = cond & ((col >= b.lower) if b.lower_closed else (col > b.lower))
    if b.upper is not None:
        cond = cond & ((col <= b.upper) if b.upper_closed else (col < b.upper))
    return cond


def band(col: Column, scheme: Scheme) -> Column:
    """Label of the first band of ``scheme`` holding ``col``; else the scheme's default."""
    out = None
    for b in scheme.bands:
        out = F.when(_test(col, b), F.lit(b.label)) if out is None else out.when(_test(col, b), F.lit(b.label))
    return out.otherwise(F.lit(scheme.default)) if scheme.default is not None else out


def band_order(label: Column, scheme: Scheme) -> Column:
    """1-based position of a band label within its scheme; NULL for other text."""
    out = None
    for i, name in enumerate(scheme.labels + ([scheme.default] if scheme.default else []), start=1):
        out = F.when(label == name, F.lit(i)) if out is None else out.when(label == name, F.lit(i))
    return out


def band_labels(scheme: Scheme) -> Column:
    """Array literal of a scheme's labels in band order, for completing empty bands."""
    return F.array(*[F.lit(x) for x in scheme.labels])
