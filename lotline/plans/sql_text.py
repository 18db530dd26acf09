"""Shared pieces of the reference SQL (DuckDB dialect) that state what the queries return.

Tables are views under their own names. The pieces mirror the definitions the jobs implement:
a sale is a distinct record with a real YYYY-MM-DD date, paired with every parcel record of its
parcel.
"""

from __future__ import annotations

from lotline.sources.tables import LOOKUPS, PARCELS_DDL

PARCEL_FIELDS = [(c.split()[0], c.split()[1]) for c in PARCELS_DDL.split(", ")]
PARCEL_COLS = [n for n, _ in PARCEL_FIELDS]
NUMERIC_COLS = [n for n, t in PARCEL_FIELDS if t in ("BIGINT", "INT", "DOUBLE")]
TEXT_COLS = [n for n, t in PARCEL_FIELDS if t == "STRING"]
FEATURE_COLS = [c for c in NUMERIC_COLS if c not in ("id", "parcelid")]
TYPE_NAMES = {"BIGINT": "bigint", "INT": "int", "DOUBLE": "double", "STRING": "string"}

VALID_DATE = ("regexp_full_match(transactiondate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
              "AND try_strptime(transactiondate, '%Y-%m-%d') IS NOT NULL")

# Distinct dated records.
RECS = f"""recs AS (
  SELECT DISTINCT id, parcelid, logerror, transactiondate,
         CAST(try_strptime(transactiondate, '%Y-%m-%d') AS DATE) AS sale_date
  FROM predictions WHERE {VALID_DATE})"""

COUNTY = "CASE fips WHEN 6037 THEN 'Los Angeles' WHEN 6059 THEN 'Orange' ELSE 'Ventura' END"

MONTH_BIN = ("CASE WHEN month(sale_date) <= 3 THEN '(0, 3]' WHEN month(sale_date) <= 6 THEN '(3, 6]' "
             "WHEN month(sale_date) <= 9 THEN '(6, 9]' ELSE '(9, 12]' END")


def sales_cte(parcel_cols: list[str]) -> str:
    """CTEs recs and sales: scored sales with the chosen parcel columns, county and month bin."""
    cols = ", ".join(f"p.{c}" for c in parcel_cols)
    extra = f", {cols}" if cols else ""
    return f"""{RECS},
sales AS MATERIALIZED (
  SELECT r.id, r.parcelid, r.logerror, r.sale_date, {MONTH_BIN} AS month_bin,
         {COUNTY.replace('fips', 'p.fips')} AS county{extra}
  FROM recs r JOIN parcels p ON p.parcelid = r.parcelid
  WHERE r.logerror IS NOT NULL)"""


def lookup_joins(alias: str = "p") -> tuple[str, str]:
    """(description select list, LEFT JOIN clauses) for the seven lookups."""
    sel, joins = [], []
    for i, (name, (code, desc)) in enumerate(LOOKUPS.items()):
        sel.append(f"l{i}.{desc}")
        joins.append(f"LEFT JOIN {name} l{i} ON l{i}.{code} = {alias}.{code}")
    return ", ".join(sel), "\n".join(joins)


def union_all(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)
