"""Code-to-label mappings and explicit-edge bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# County name by FIPS code; every other code, and a missing one, falls to the default.
COUNTY_BY_FIPS = {6037: "Los Angeles", 6059: "Orange"}
COUNTY_DEFAULT = "Ventura"
COUNTIES = ["Los Angeles", "Orange", "Ventura"]


def map_codes(col: str | Column, mapping: dict, default=None) -> Column:
    """Map codes to labels; unknown codes and NULL take ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == code, label) if expr is None else expr.when(c == code, label))
    return expr.otherwise(default) if expr is not None else F.lit(default)


def county(fips: str | Column = "fips") -> Column:
    """County name from the FIPS code, with unknown and missing codes counted as the default county."""
    return map_codes(fips, COUNTY_BY_FIPS, COUNTY_DEFAULT)


def interval_label(lo, hi) -> str:
    """Label of a right-closed interval in the form '(lo, hi]'."""
    def fmt(v):
        return str(int(v)) if float(v).is_integer() else str(v)
    return f"({fmt(lo)}, {fmt(hi)}]"


def cut(col: str | Column, edges: list[float]) -> Column:
    """Right-closed bin label from explicit edges; values at or below the first edge, above the last
    edge, or NULL get NULL."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (c > lo) & (c <= hi)
        label = interval_label(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def bin_table(edges: list[float]) -> list[tuple[str, float, float]]:
    """(label, lo, hi) for each bin of a list of edges."""
    return [(interval_label(lo, hi), float(lo), float(hi)) for lo, hi in zip(edges[:-1], edges[1:])]


# Finished-area bin edges in square feet.
AREA_EDGES = [0, 1000, 2000, 3000, 4000, 10000]
