"""Extract files with differing headers become one typed table."""

from __future__ import annotations

import pytest

from shopsight.plans.transactions import append_extracts
from shopsight.sources import MissingColumnsError, read_extract_files

# Lines made up for the test: quotes, commas, a line break and outer blanks inside the text.
FIRST = '''Invoice,StockCode,Description,Quantity,InvoiceDate,Price,CustomerID,Country
1,a," Tea, ""green""
tin ",5.0,2024-01-02 03:04:05,1.25,7.0,Élan
1,a,,x,2024-02-30 00:00:00,n/a,,
'''
SECOND = '''Country, UnitPrice ,invoiceno,Customer ID,Description,StockCode,InvoiceDate,Quantity
Nord,2,C9,8,cup,b,2024-01-02 03:04:05,-1
'''


def test_lines_keep_their_text_and_file(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "jan.csv").write_text(FIRST, encoding="utf-8")
    (folder / "feb.csv").write_text(SECOND, encoding="utf-8")
    rows = append_extracts(spark, str(folder), str(tmp_path / "out")).collect()
    assert sorted((r.file, r.file_rows) for r in rows) == [("feb", 1), ("jan", 2), ("jan", 2)]
    tea = next(r for r in rows if r.Description and "Tea" in r.Description)
    assert (tea.Description, tea.Quantity, float(tea.Price), tea.CustomerID, tea.Country) == (' Tea, "green"\ntin ', 5, 1.25, 7, "Élan")
    assert next(r for r in rows if r.file == "feb").Invoice == "C9"
    assert sum(r.Description is None and r.Quantity is None and r.InvoiceDate is None for r in rows) == 1


def test_missing_columns_name_the_file(spark, tmp_path):
    (tmp_path / "broken.csv").write_text("Invoice,Price\n1,2\n")
    with pytest.raises(MissingColumnsError, match="broken.csv.*StockCode"):
        read_extract_files(spark, str(tmp_path))


def test_jobs_grow_with_headers_not_files(spark, tmp_path):
    for i in range(60):
        (tmp_path / f"e {i:02}+%.csv").write_text(FIRST if i % 2 else SECOND, encoding="utf-8")
    spark.sparkContext.setJobGroup("headers", "count jobs")
    lines = read_extract_files(spark, str(tmp_path))
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("headers"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs <= 8 and lines.count() == 90
    assert {r.file for r in lines.select("file").distinct().collect()} == {f"e {i:02}+%" for i in range(60)}
