"""The export-tree reader on small hand-written files with awkward content."""

from __future__ import annotations

import os

from tillsight.operators.model import Exports
from tillsight.sources import export_store
from tillsight.sources.csv_tree import read_export_files, read_export_tables, read_export_tree
from tillsight.sources.tables import EXPORT_FILES

ORDER_HEADER = "Location,Order Id,Order #,Amount,Tab Names,Server"


def _write(root, store, day, name, data: bytes):
    folder = os.path.join(root, store, day)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{name}.csv"), "wb") as handle:
        handle.write(data)


def test_binds_by_header_name_and_keeps_quoted_text(spark, scratch):
    # Made-up rows for the test.
    _write(
        scratch,
        "7",
        "20250301",
        "OrderDetails",
        (
            "﻿" + ORDER_HEADER + "\n"
            '"Main","600000000000000001","1","12.50","a ""quoted"", note","Ana"\n'
            '"Main","600000000000000002","2","N/A","line one\nline two",""\n'
        ).encode("utf-8"),
    )
    # Same export, columns in another order and one missing.
    _write(
        scratch,
        "7",
        "20250302",
        "OrderDetails",
        b'Server,Order Id,Location,Amount\n"Bo","600000000000000003","Main","1.00"\n',
    )
    _write(scratch, "7", "20250303", "OrderDetails", b"")
    _write(scratch, "7", "20250304", "OrderDetails", (ORDER_HEADER + "\n").encode())
    _write(scratch, "not-a-store", "20250301", "OrderDetails", (ORDER_HEADER + "\n").encode())
    rows = sorted(read_export_tree(spark, scratch).collect(), key=lambda r: r.order_id)
    assert [r.order_id for r in rows] == [600000000000000001, 600000000000000002, 600000000000000003]
    assert [(r.location_id, r.business_day, r.line_no) for r in rows] == [
        ("7", "20250301", 1),
        ("7", "20250301", 2),
        ("7", "20250302", 1),
    ]
    assert rows[0].tab_names == 'a "quoted", note'
    assert rows[1].tab_names == "line one\nline two"
    assert rows[1].amount is None and rows[1].server is None
    assert rows[2].server == "Bo" and rows[2].tab_names is None


def test_latin1_file_and_over_long_row(spark, scratch):
    # Made-up rows for the test; the file is Latin-1, not UTF-8.
    text = ORDER_HEADER + '\n"Café","600000000000000009","1","3.00","crème","Zoë"\n'
    text += '"Café","600000000000000010","2","4.00","x","y","surplus"\n'
    _write(scratch, "8", "20250301", "OrderDetails", text.encode("latin-1"))
    rows = read_export_tree(spark, scratch).collect()
    assert [(r.location, r.tab_names, r.server) for r in rows] == [("Café", "crème", "Zoë")]


def test_a_tree_feeds_all_six_export_tables(spark, scratch):
    _write(scratch, "7", "20250301", "OrderDetails", (ORDER_HEADER + '\n"M","1","1","2.00","",""\n').encode())
    _write(
        scratch,
        "7",
        "20250301",
        "PaymentDetails",
        b'Payment Id,Check Id,Order Id,Total,Status,Type\n"5","9","1","2.00","CAPTURED","Cash"\n',
    )
    tables = read_export_tables(spark, scratch)
    assert set(tables) == set(EXPORT_FILES)
    assert tables["payment_exports"].first().payment_type == "Cash"
    # The tables feed the model like the stored export tables do.
    exports = Exports(*(tables[name] for name in EXPORT_FILES))
    assert exports.loadable().payments.count() == 1
    assert tables["item_exports"].count() == 0
    assert tables["time_exports"].columns[:3] == ["location_id", "business_day", "line_no"]


def test_wide_files_unnamed_cells_and_foreign_folders(spark, scratch):
    # Made-up rows for the test.
    wide = ",".join([f"Extra {n}" for n in range(120)] + ["Order Id", "Amount"])
    _write(scratch, "7", "20250301", "OrderDetails", f"{wide}\n{'x,' * 120}11,1.00\n".encode())
    _write(scratch, "7", "20250302", "OrderDetails", b"Order Id,,Amount\n12,kept,2.00\n13,,3.00\n")
    surplus = b"Order Id,Amount\n14,4.00\n15,5.00,surplus\n16,6.00,,surplus\n17,7.00,,,,surplus\n"
    _write(scratch, "7", "20250303", "OrderDetails", surplus)
    _write(scratch, "backup", "old", "OrderDetails", b"Order Id,Amount\n99,9.00\n")
    rows = {r.order_id: (r.business_day, r.amount) for r in read_export_tree(spark, scratch).collect()}
    assert rows == {11: ("20250301", "1.00"), 12: ("20250302", "2.00"), 13: ("20250302", "3.00"), 14: ("20250303", "4.00")}


def test_surplus_far_beyond_the_header_drops_the_row(spark, scratch):
    # Made-up rows for the test.
    far = "," * 200 + "x"
    _write(scratch, "7", "20250301", "OrderDetails", f"Order Id,Server\r\n1,Ana{far}\r\n\r\n2,5\" pan\r\n,Bo\r\n".encode())
    rows = read_export_tree(spark, scratch).collect()
    assert [(r.line_no, r.order_id, r.server) for r in rows] == [(2, 2, '5" pan'), (3, None, "Bo")]


def test_refresh_reads_only_new_and_changed_files(spark, scratch):
    # Made-up rows for the test.
    tree, store = f"{scratch}/tree", f"{scratch}/store"

    def order(day, *ids):
        _write(tree, "7", day, "OrderDetails", "\n".join(["Order Id,Server", *(f"{n},Ana" for n in ids)]).encode())

    def taken():
        return sorted((r.business_day, r.export) for r in export_store.refresh(spark, tree, store).collect())

    def stored(table):
        return sorted(map(tuple, export_store.stored_exports(spark, store)[table].collect()), key=str)

    order("20250301", 1, 2)
    order("20250302", 3)
    _write(tree, "7", "20250301", "CashEntries", b"Entry Id,Amount\n5,1.00\n")
    assert taken() == [("20250301", "CashEntries"), ("20250301", "OrderDetails"), ("20250302", "OrderDetails")]
    assert taken() == []
    order("20250301", 1, 2, 4)
    order("20250303", 6)
    order("20250302")
    assert taken() == [("20250301", "OrderDetails"), ("20250302", "OrderDetails"), ("20250303", "OrderDetails")]
    for table, rows in read_export_tables(spark, tree).items():
        assert stored(table) == sorted(map(tuple, rows.collect()), key=str)
    orders = export_store.stored_exports(spark, store)["order_exports"].collect()
    assert sorted(r.order_id for r in orders) == [1, 2, 4, 6]


def test_files_and_records_are_parsed_once(spark, scratch):
    """No filter parses the files a second time, and no column splits a row's record again."""
    _write(scratch, "7", "20250301", "OrderDetails", (ORDER_HEADER + "\nMain,1,1,2.00,,\n").encode())
    rows = read_export_tree(spark, scratch)
    assert [r["amount"] for r in rows.collect()] == ["2.00"]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    columns, files = plan.split("Generate", 1)
    assert "regexp_extract_all" not in columns
    assert not [line for line in files.splitlines() if "Filter" in line and "regexp_extract_all" in line]


def test_first_refresh_reads_the_tree_and_later_ones_only_new_files(spark, scratch, monkeypatch):
    read = []

    def recorded(spark, paths, *rest):
        read.append(paths)
        return read_export_files(spark, paths, *rest)

    monkeypatch.setattr(export_store, "read_export_files", recorded)
    tree, store = os.path.join(scratch, "tree"), os.path.join(scratch, "store")
    for day in ("20250301", "20250302"):
        _write(tree, "7", day, "OrderDetails", (ORDER_HEADER + "\nMain,1,1,2.00,,\n").encode())
    export_store.refresh(spark, tree, store)
    assert read == [tree]
    _write(tree, "7", "20250303", "OrderDetails", (ORDER_HEADER + "\nMain,2,1,3.00,,\n").encode())
    export_store.refresh(spark, tree, store)
    assert [path.split("/")[-2] for path in read[1]] == ["20250303"]
    assert export_store.stored_exports(spark, store)["order_exports"].count() == 3
