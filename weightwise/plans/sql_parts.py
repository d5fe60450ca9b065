"""Building blocks for the reference SQL kept beside each query.

The reference SQL states what a query returns in plain DuckDB SQL over the
raw tables; tests compare each Spark query with it.  These helpers spell the
shared conventions once (signed-infinity ratios, weighted medians).
"""

from __future__ import annotations


def ratio(a: str, b: str) -> str:
    """``a / b`` with ``x/0`` as signed infinity and ``0/0`` (or a null) as null."""
    return (f"(CASE WHEN ({b}) = 0 THEN (CASE WHEN ({a}) > 0 THEN 'inf'::DOUBLE "
            f"WHEN ({a}) < 0 THEN '-inf'::DOUBLE END) ELSE ({a})::DOUBLE / ({b}) END)")


def bins(x: str, breaks: list[float], labels: list[str], closed: str = "left") -> str:
    """CASE expression labelling ``x`` by the interval holding it (null outside)."""
    parts = []
    for lo, hi, lab in zip(breaks[:-1], breaks[1:], labels):
        if closed == "left":
            parts.append(f"WHEN ({x}) >= {float(lo)!r}e0 AND ({x}) < {float(hi)!r}e0 THEN '{lab}'")
        else:
            parts.append(f"WHEN ({x}) > {float(lo)!r}e0 AND ({x}) <= {float(hi)!r}e0 THEN '{lab}'")
    return "(CASE " + " ".join(parts) + " END)"


def weighted_median(src: str, keys: list[str], x: str, w: str, out: str) -> str:
    """SELECT giving ``keys`` and the smallest ``x`` whose cumulative weight reaches half
    of the group's weight (rows with null ``x`` or non-positive weight ignored)."""
    k = ", ".join(keys)
    kp = f"PARTITION BY {k}" if keys else ""
    sel = f"{k}, " if keys else ""
    grp = f"GROUP BY {k}" if keys else ""
    return f"""SELECT {sel}min(_x) AS {out} FROM (
  SELECT {sel}_x, sum(_w) OVER ({kp} ORDER BY _x ROWS UNBOUNDED PRECEDING) AS _cw,
         sum(_w) OVER ({kp}) AS _tw
  FROM (SELECT {sel}({x})::DOUBLE AS _x, sum({w}) AS _w FROM {src}
        WHERE ({x}) IS NOT NULL AND NOT isnan(({x})::DOUBLE) AND {w} > 0 GROUP BY {sel}_x)
) WHERE _cw >= 0.5 * _tw {grp}"""
