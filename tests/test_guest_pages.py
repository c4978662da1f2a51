"""Guest pages and export previews hold exactly the rows of the lists they are made of."""

from __future__ import annotations

from collections import Counter

import pytest

from compare import table_dir
from tillsight.plans import catalog, guests
from tillsight.sources.tables import Tables


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_pages_hold_every_list_whole(spark, dataset):
    root = table_dir(dataset)
    pages = {r["customer_id"]: r for r in guests.guest_detail_pages(spark, root).collect()}
    assert set(pages) == {r[0] for r in Tables(spark, root).guest_customers.select("customer_id").collect()}
    lists = {
        "channels": (guests.customer_channel_share, lambda r: (-r["orders"], r["order_type"])),
        "activity": (guests.customer_activity, lambda r: r["seq"]),
        "order_history": (guests.customer_order_history, lambda r: r["seq"]),
        "ledger": (guests.loyalty_ledger, lambda r: r["seq"]),
    }
    for field, (job, order) in lists.items():
        expected = {c: [] for c in pages}
        for row in sorted(job(spark, root).collect(), key=order):
            expected[row["customer_id"]].append(row)
        for customer, page in pages.items():
            got = [e.asDict() for e in page[field]]
            assert got == [{k: row[k] for k in e} for e, row in zip(got, expected[customer])]
            assert len(got) == len(expected[customer])


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_previews_are_the_first_lines_as_exported(spark, dataset):
    root = table_dir(dataset)
    found = catalog.export_previews(spark, root).collect()
    for export, table in (("payments", "payment_exports"), ("items", "item_exports")):
        days = {}
        for row in sorted(getattr(Tables(spark, root), table).collect(), key=lambda r: r["line_no"]):
            values = row.asDict()
            day = (values.pop("location_id"), values.pop("business_day"))
            line = values.pop("line_no")
            days.setdefault(day, []).append((line, tuple((k, None if v is None else str(v)) for k, v in sorted(values.items()))))
        expected = Counter((day, at, *line) for day, lines in days.items() for at, line in enumerate(lines[:5], 1))
        got = Counter(
            ((r["location_id"], r["business_day"]), r["position"], r["line_no"], tuple(sorted(r["fields"].items())))
            for r in found
            if r["export"] == export
        )
        assert got == expected
