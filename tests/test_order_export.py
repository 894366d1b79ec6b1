"""The order-export reader: columns bound by header name, Latin-1 text, quoted
fields.  The export files here are written by the test; their rows are made up."""

from __future__ import annotations

import os
import tempfile

import pytest

from daycast.sources.order_export import read_order_export

HEADER = "sales,extra,product_name,order_date,row_id,region,segment,product_id"
ROWS = [
    '12.5,x,"Desk, oak",03/01/2023,1,Midlands,Trade,OFF-DSK-1',
    '0.1,y,"Lamp ""Aurora""",04-01-2023,2,, Household ,OFF-LMP-2',
    '7.25,z,"Two\nlines",,3,Lakeshore,"",OFF-TWO-3',
    ",w,Café crème,05/01/2023,4,River Valley,Trade,OFF-CAF-4",
]


def _write(lines: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="daycast-export-")
    with open(os.path.join(folder, "export.csv"), "w", encoding="latin-1", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


def test_reads_by_header_name_with_quotes_and_latin1(spark):
    rows = {r.row_id: r for r in read_order_export(spark, _write([HEADER, *ROWS])).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1].product_name == "Desk, oak" and rows[1].sales == 12.5 and rows[1].order_date == "03/01/2023"
    assert rows[2].product_name == 'Lamp "Aurora"' and rows[2].region is None and rows[2].segment == " Household "
    assert rows[2].sales == 0.1
    assert rows[3].product_name == "Two\nlines" and rows[3].order_date is None and rows[3].segment is None
    assert rows[4].product_name == "Café crème" and rows[4].sales is None


@pytest.mark.parametrize("drop", ["order_date", "sales"])
def test_fails_without_a_required_column(spark, drop):
    names = [c for c in HEADER.split(",") if c != drop]
    with pytest.raises(ValueError, match=drop):
        read_order_export(spark, _write([",".join(names), ",".join("1" for _ in names)]))
