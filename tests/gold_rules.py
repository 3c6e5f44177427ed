"""The gold star worked out with plain Python loops over cleansed rows."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa

from larkspur.schemas import GOLD


def _by(rows: list[dict], key: str) -> dict:
    found = defaultdict(list)
    for row in rows:
        if row[key] is not None:
            found[row[key]].append(row)
    return found


def _numbered(rows: list[tuple], *first: int) -> list[tuple]:
    """Rows with their number in order of the ``first`` columns, then of all others, nulls before values."""
    order = [*first, *(i for i in range(len(rows[0]) if rows else 0) if i not in first)]
    ranked = sorted(rows, key=lambda r: [(r[i] is not None, r[i]) for i in order])
    return [(n, *row) for n, row in enumerate(ranked, 1)]


def customer_rows(silver: dict[str, list[dict]]) -> list[tuple]:
    births, homes = _by(silver["s_demographics"], "cid"), _by(silver["s_locations"], "cid")
    rows = []
    for person in silver["s_customers"]:
        number, status, known, made = (person[c] for c in ("cst_key", "cst_material_status", "cst_gndr", "cst_create_date"))
        for birth in births.get(number, [{"gen": None, "bdate": None}]):
            gender = known if known not in (None, "n/a") else birth["gen"] or "n/a"
            for home in homes.get(number, [{"cntry": None}]):
                names = person["cst_firstname"], person["cst_lastname"]
                rows.append((person["cst_id"], number, *names, home["cntry"], status, gender, birth["bdate"], made))
    return _numbered(rows, 0)


def product_rows(silver: dict[str, list[dict]]) -> list[tuple]:
    kinds = _by(silver["s_categories"], "id")
    rows = []
    for item in silver["s_products"]:
        if item["prd_end_dt"] is None:
            for kind in kinds.get(item["cat_id"], [dict.fromkeys(("cat", "subcat", "maintenance"))]):
                own = (item[c] for c in ("prd_id", "prd_key", "prd_nm", "cat_id"))
                rows.append((*own, kind["cat"], kind["subcat"], kind["maintenance"], *(item[c] for c in ("prd_cost", "prd_line", "prd_start_dt"))))
    return _numbered(rows, 9, 1)


def fact_rows(silver: dict[str, list[dict]], products: list[tuple], customers: list[tuple]) -> list[tuple]:
    product_keys, customer_keys = defaultdict(list), defaultdict(list)
    for key, _, number, *_ in products:
        product_keys[number].append(key)
    for key, customer, *_ in customers:
        customer_keys[customer].append(key)
    rows = []
    for line in silver["s_sales"]:
        order, product, customer, *measures = line.values()
        for product_key in product_keys.get(product, [None]):
            for customer_key in customer_keys[customer] if customer is not None and customer in customer_keys else [None]:
                rows.append((order, product_key, customer_key, *measures))
    return rows


def gold_tables(silver: dict[str, pa.Table]) -> dict[str, pa.Table]:
    """The star's tables, by the name SQL uses."""
    plain = {name: table.to_pylist() for name, table in silver.items()}
    customers, products = customer_rows(plain), product_rows(plain)
    made = {"dim_customers": customers, "dim_products": products, "fact_sales": fact_rows(plain, products, customers)}
    types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "date": pa.date32()}
    tables = {}
    for name, rows in made.items():
        fields = GOLD[name].fields
        columns = list(zip(*rows, strict=True)) or [()] * len(fields)
        arrays = [pa.array(c, types[f.dataType.simpleString()]) for c, f in zip(columns, fields, strict=True)]
        tables[{"dim_customers": "g_customers", "dim_products": "g_products", "fact_sales": "g_fact"}[name]] = pa.table(arrays, GOLD[name].names)
    return tables
