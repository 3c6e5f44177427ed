"""What cleansing must make of raw rows, as plain rules for one row at a time.

The tests register these rows with DuckDB, next to the raw tables, and compare
the Spark jobs with SQL over both.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq

LAST_BIRTH_DATE = dt.date(2025, 1, 1)


def code(value, names, other="n/a"):
    return names.get((value or "").strip(" ").upper(), other)


def calendar_date(number):
    digits = str(number)
    if number is None or len(digits) != 8:
        return None
    try:
        return dt.date(int(digits[:4]), int(digits[4:6]), int(digits[6:]))
    except ValueError:
        return None


def sale(row):
    amount, quantity, price = row["sls_sales"], row["sls_quantity"], row["sls_price"]
    worth = None if quantity is None or price is None else quantity * abs(price)
    trusted = amount is not None and amount > 0 and worth in (None, amount)
    if price is None or price <= 0:
        price = None
        if amount is not None and quantity:
            price = abs(amount) // abs(quantity) * (1 if (amount < 0) == (quantity < 0) else -1)
    dates = {name: calendar_date(row[name]) for name in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")}
    return row | dates | {"sls_sales": amount if trusted else worth, "sls_price": price}


def customers(rows):
    def rank(row):
        created = row["cst_create_date"] or dt.date.min
        texts = [row[c] for c in ("cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr")]
        return (-created.toordinal(), [(t is not None, (t or "").encode()) for t in texts])

    newest = {}
    for row in rows:
        kept = newest.get(row["cst_id"])
        if kept is None or rank(row) < rank(kept):
            newest[row["cst_id"]] = row
    for row in newest.values():
        names = {c: row[c] if row[c] is None else row[c].strip(" ") for c in ("cst_firstname", "cst_lastname")}
        status = code(row["cst_material_status"], {"M": "Married", "S": "Single"})
        yield row | names | {"cst_material_status": status, "cst_gndr": code(row["cst_gndr"], {"F": "Female", "M": "Male"})}


def products(rows):
    versions = defaultdict(list)
    for row in rows:
        versions[row["prd_key"]].append(row)
    lines = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
    for key, chain in versions.items():
        chain.sort(key=lambda r: (r["prd_start_dt"] or dt.datetime.min, r["prd_id"]))
        for row, after in zip(chain, [*chain[1:], None], strict=True):
            start, end = row["prd_start_dt"], after and after["prd_start_dt"]
            yield {
                "prd_id": row["prd_id"],
                "cat_id": key and key[:5].replace("-", "_"),
                "prd_key": key and key[6:],
                "prd_nm": row["prd_nm"],
                "prd_cost": row["prd_cost"] or 0,
                "prd_line": code(row["prd_line"], lines),
                "prd_start_dt": start and start.date(),
                "prd_end_dt": end and end.date() - dt.timedelta(days=1),
            }


def demographics(row):
    number, born = row["cid"], row["bdate"]
    if number and number[:3].upper() == "NAS":
        number = number[3:]
    gender = code(row["gen"], {"F": "FEMALE", "FEMALE": "FEMALE", "M": "MALE", "MALE": "MALE"})
    return {"cid": number, "bdate": born if born and born <= LAST_BIRTH_DATE else None, "gen": gender}


def location(row):
    country = (row["cntry"] or "").strip(" ")
    named = code(country, {"DE": "Germany", "US": "United States", "USA": "United States", "": "n/a"}, country)
    return {"cid": row["cid"] and row["cid"].replace("-", ""), "cntry": named}


def _table(rows, like: pa.Schema, **kinds) -> pa.Table:
    rows = list(rows)
    names = list(rows[0]) if rows else like.names
    return pa.Table.from_pylist(rows, pa.schema([(n, kinds.get(n) or like.field(n).type) for n in names]))


DATES = dict.fromkeys(("sls_order_dt", "sls_ship_dt", "sls_due_dt"), pa.date32())


def clean_sales(raw: pa.Table) -> pa.Table:
    return _table(map(sale, raw.to_pylist()), raw.schema, **DATES)


@lru_cache(maxsize=4)
def silver_tables(folder: str) -> dict[str, pa.Table]:
    """Cleansed rows of the raw tables in ``folder``, by the name SQL uses."""
    raw = {n: pq.read_table(f"{folder}/{n}.parquet") for n in ("crm_cust_info", "crm_prd_info", "erp_cust_az12", "erp_loc_a101")}
    people, goods, born, places = (t.to_pylist() for t in raw.values())
    return {
        "s_customers": _table(customers(people), raw["crm_cust_info"].schema),
        "s_products": _table(
            products(goods), raw["crm_prd_info"].schema, cat_id=pa.string(), prd_start_dt=pa.date32(), prd_end_dt=pa.date32()
        ),
        "s_sales": clean_sales(pq.read_table(f"{folder}/crm_sales_details.parquet")),
        "s_demographics": _table(map(demographics, born), raw["erp_cust_az12"].schema),
        "s_locations": _table(map(location, places), raw["erp_loc_a101"].schema),
        "s_categories": pq.read_table(f"{folder}/erp_px_cat_g1v2.parquet"),
    }
