"""Bronze load straight from CSV files.  The file contents are made up for
the test, with deliberately malformed lines."""

import os

from larkspur.plans import pipeline


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(text)


def test_csv_rules(spark, scratch):
    src = f"{scratch}/landing"
    header = "id,cat,subcat,maintenance\r\n"
    write(f"{src}/erp/PX_CAT_G1V2.csv", header + 'AB_CD,"q", spaced ,Yes\r\nEF_GH,Bikes,Road\r\nIJ,a,b,c,d\r\nKL,' + "x" * 51 + ",s,No\r\n")
    write(f"{src}/crm/d1/sales_details_00.csv",
          "h\n" + "SO1,P1, 7 ,20240101,20240108,20240113,10,1,10\nSO2,P1,x,20240101,20240108,20240113,10,1,10\n"
          "SO3,P1,7,,,,,,\n")
    write(f"{src}/erp/CUST_AZ12_00.csv", "cid,bdate,gen\nNASCS1,2024/01/01,F\nNASCS2,2024-02-30,M\nNASCS3,2024-02-29,\n")
    write(f"{src}/crm/cust_info_old.csv", "h\n1,CS1,A,B,M,F,2024-01-01\n")  # no delivery, by its name
    wh = pipeline.Warehouse(spark, f"{scratch}/wh")
    summary = {r.table_name: (r.files, r.rows_loaded, r.rows_rejected) for r in pipeline.load_bronze_files(spark, src, wh.bronze).collect()}
    assert summary["erp_px_cat_g1v2"] == (1, 1, 3)
    assert summary["crm_sales_details"] == (1, 2, 1)
    assert summary["erp_cust_az12"] == (1, 1, 2)
    assert summary["crm_cust_info"] == (0, 0, 0)
    cats = wh.bronze.read("erp_px_cat_g1v2").collect()
    assert [tuple(r) for r in cats] == [("AB_CD", '"q"', " spaced ", "Yes")]
    sales = sorted(tuple(r) for r in wh.bronze.read("crm_sales_details").select("sls_ord_num", "sls_cust_id", "sls_sales").collect())
    assert sales == [("SO1", 7, 10), ("SO3", 7, None)]
    reasons = sorted(r.reason for r in wh.bronze.read("_csv_erp_cust_az12").where("reason IS NOT NULL").collect())
    assert reasons == ["bad_date", "bad_date"]
    cat_reasons = sorted(r.reason for r in wh.bronze.read("_csv_erp_px_cat_g1v2").where("reason IS NOT NULL").collect())
    assert cat_reasons == ["field_count", "field_count", "too_long"]


def test_csv_error_limit(spark, scratch):
    src = f"{scratch}/landing"
    write(f"{src}/LOC_A101.csv", "cid,cntry\n" + "".join(f"C{i},DE,extra\n" for i in range(3)))
    wh = pipeline.Warehouse(spark, f"{scratch}/wh")
    try:
        pipeline.load_bronze_files(spark, src, wh.bronze, max_errors=2)
    except ValueError as err:
        assert "erp_loc_a101" in str(err)
    else:
        raise AssertionError("the error limit was not enforced")
    assert not wh.bronze.exists("erp_loc_a101")
