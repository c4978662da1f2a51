"""Reading the point-of-sale export tree: ``<root>/<store>/<yyyyMMdd>/<Export>.csv``.

The folder names carry the store id (digits) and the business day; the
layout is not ``key=value``, so both come from the file path. Files are
comma-separated, double-quoted (quotes doubled inside), may hold line
breaks inside quoted fields and start with one header row.

Design:

* The file list comes from the ``binaryFile`` source, which also tells
  whether each file is valid UTF-8 (``is_valid_utf8`` over its bytes). A
  UTF-8 scan would silently replace bad bytes, so files that are not valid
  UTF-8 are read in a second scan as Latin-1 and the two are unioned.
* Each scan reads every field as text into a wide schema and keeps the
  header row. Columns bind by header name per file, so files whose columns
  come in another order, or lack some, still land in the right place.
  ``multiLine`` files are never split, so a file's rows sit together in
  one partition in file order, and ``monotonically_increasing_id`` numbers
  them consecutively: the header is the file's smallest id and a row's
  line number is its distance from it.
* A row with a field beyond the header's width is over-long and dropped;
  short rows are padded with nulls. Zero-byte and header-only files give
  no rows. Null tokens become null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tillsight.functions.parse import nullify

# Vendor header of the order export and the column each header feeds.
ORDER_HEADERS = {
    "Location": "location",
    "Order Id": "order_id",
    "Order #": "order_no",
    "Checks": "checks",
    "Opened": "opened",
    "# of Guests": "guests",
    "Tab Names": "tab_names",
    "Server": "server",
    "Table": "table_label",
    "Revenue Center": "revenue_center",
    "Dining Area": "dining_area",
    "Service": "service",
    "Dining Options": "dining_options",
    "Discount Amount": "discount_amount",
    "Amount": "amount",
    "Tax": "tax",
    "Tip": "tip",
    "Gratuity": "gratuity",
    "Total": "total",
    "Voided": "voided",
    "Paid": "paid",
    "Closed": "closed",
    "Duration (Opened to Paid)": "duration",
    "Order Source": "order_source",
}

# Vendor header of the payment export and the column each header feeds.
PAYMENT_HEADERS = {
    "Location": "location",
    "Payment Id": "payment_id",
    "Order Id": "order_id",
    "Order #": "order_no",
    "Paid Date": "paid_date",
    "Order Date": "order_date",
    "Check Id": "check_id",
    "Check #": "check_no",
    "Tab Name": "tab_name",
    "Server": "server",
    "Dining Option": "dining_option",
    "House Acct #": "house_acct",
    "Amount": "amount",
    "Tip": "tip",
    "Gratuity": "gratuity",
    "Total": "total",
    "Swiped Card Amount": "swiped_amount",
    "Keyed Card Amount": "keyed_amount",
    "Amount Tendered": "amount_tendered",
    "Refunded": "refunded",
    "Refund Date": "refund_date",
    "Refund Amount": "refund_amount",
    "Refund Tip Amount": "refund_tip_amount",
    "Void User": "void_user",
    "Void Date": "void_date",
    "Status": "status",
    "Type": "payment_type",
    "Card Type": "card_type",
    "Other Type": "other_type",
    "Email": "email",
    "Phone": "phone",
    "Last 4 Card Digits": "card_last4",
    "Source": "source",
    "Last 4 Gift Card Digits": "gift_last4",
    "First 5 Gift Card Digits": "gift_first5",
}

# Vendor header of the item export and the column each header feeds.
ITEM_HEADERS = {
    "Item Selection Id": "item_selection_id",
    "Order Id": "order_id",
    "Order #": "order_no",
    "Check Id": "check_id",
    "Item Id": "item_id",
    "Menu Item": "menu_item",
    "Menu Subgroup(s)": "menu_subgroups",
    "Menu Group": "menu_group",
    "Menu": "menu",
    "Sales Category": "sales_category",
    "Dining Option": "dining_option",
    "Tab Name": "tab_name",
    "Gross Price": "gross_price",
    "Discount": "discount",
    "Net Price": "net_price",
    "Qty": "qty",
    "Tax": "tax",
    "Void?": "void_flag",
    "Deferred": "deferred",
    "Tax Exempt": "tax_exempt",
    "Tax Inclusion Option": "tax_inclusion",
    "Dining Option Tax": "dining_option_tax",
}

# Vendor header of the modifier export and the column each header feeds.
MODIFIER_HEADERS = {
    "Order Id": "order_id",
    "Order #": "order_no",
    "Sent Date": "sent_date",
    "Check Id": "check_id",
    "Dining Option": "dining_option",
    "Item Selection Id": "item_selection_id",
    "Modifier Id": "modifier_id",
    "Master Id": "master_id",
    "Modifier": "modifier",
    "Option Group ID": "option_group_id",
    "Option Group Name": "option_group_name",
    "Parent Menu Selection Item ID": "parent_item_id",
    "Parent Menu Selection": "parent_selection",
    "Sales Category": "sales_category",
    "Gross Price": "gross_price",
    "Discount": "discount",
    "Net Price": "net_price",
    "Qty": "qty",
    "Void?": "void_flag",
    "Void Reason": "void_reason",
}

# Vendor header of the time-entry export and the column each header feeds.
TIME_HEADERS = {
    "Location": "location",
    "Location Code": "location_code",
    "Id": "entry_id",
    "Employee Id": "employee_id",
    "Employee": "employee",
    "Job Title": "job_title",
    "In Date": "in_date",
    "Out Date": "out_date",
    "Auto Clock-out": "auto_clock_out",
    "Total Hours": "total_hours",
    "Unpaid Break Time": "unpaid_break",
    "Paid Break Time": "paid_break",
    "Payable Hours": "payable_hours",
    "Cash Tips Declared": "cash_tips",
    "Non Cash Tips": "non_cash_tips",
    "Wage": "wage",
    "Regular Hours": "regular_hours",
    "Overtime Hours": "overtime_hours",
    "Total Pay": "total_pay",
}

# Vendor header of the cash-drawer export and the column each header feeds.
CASH_HEADERS = {
    "Location": "location",
    "Entry Id": "entry_id",
    "Created Date": "created_date",
    "Action": "action",
    "Amount": "amount",
    "Cash Drawer": "cash_drawer",
    "Payout Reason": "payout_reason",
    "No Sale Reason": "no_sale_reason",
    "Comment": "comment",
    "Employee": "employee",
    "Employee 2": "employee2",
}

# Export file, the table it feeds and its header map.
EXPORTS = {
    "OrderDetails": ("order_exports", ORDER_HEADERS),
    "ItemSelectionDetails": ("item_exports", ITEM_HEADERS),
    "PaymentDetails": ("payment_exports", PAYMENT_HEADERS),
    "ModifiersSelectionDetails": ("modifier_exports", MODIFIER_HEADERS),
    "TimeEntries": ("time_exports", TIME_HEADERS),
    "CashEntries": ("cash_exports", CASH_HEADERS),
}

# Export columns that hold numeric ids.
ID_COLUMNS = (
    "order_id",
    "payment_id",
    "check_id",
    "item_selection_id",
    "entry_id",
    "item_id",
    "modifier_id",
    "master_id",
    "option_group_id",
    "parent_item_id",
    "employee_id",
)

_PATH_PARTS = r"/([0-9]+)/([0-9]{8})/([^/]+)\.csv$"

# A field is quoted text, in which a quote is doubled, or whatever stands before the next comma or line end.
_FIELD = r'(?:"(?:[^"]++|"")*+"[^,\n]*+|[^,\n]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_QUOTED = r'^"((?:[^"]++|"")*+)"[ \t]*$'


def list_export_files(spark: SparkSession, root: str) -> DataFrame:
    """Every ``<store>/<day>/<export>.csv`` under ``root``, without reading any.

    One row per file: path, length, modified, export, location_id and
    business_day. Files in other folders don't count.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(root)
    return files.where(F.col("path").rlike(_PATH_PARTS)).select(
        "path",
        "length",
        F.col("modificationTime").alias("modified"),
        F.regexp_extract("path", _PATH_PARTS, 3).alias("export"),
        F.regexp_extract("path", _PATH_PARTS, 1).alias("location_id"),
        F.regexp_extract("path", _PATH_PARTS, 2).alias("business_day"),
    )


def export_schema(headers: Mapping[str, str]) -> StructType:
    """Columns of an export table read from files."""
    fields = [StructField(c, StringType()) for c in ("location_id", "business_day")]
    fields.append(StructField("line_no", IntegerType()))
    fields += [StructField(name, LongType() if name in ID_COLUMNS else StringType()) for name in headers.values()]
    return StructType(fields)


def _plain(field: Column) -> Column:
    """A field's text without its quotes."""
    inside = F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(field.rlike(_QUOTED), inside).otherwise(field)


def _fields(record: Column) -> Column:
    """The fields of a record as they stand in the file."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)


def read_export_files(spark: SparkSession, paths: str | list[str], export: str, headers: Mapping[str, str]) -> DataFrame:
    """Rows of one export's files, at ``paths`` or below; every file is read once.

    A file is one store's day, so a task holds it whole: its encoding is told from
    its bytes, its header says which field feeds which column, and its records
    become rows. Blank lines don't count. Rows with more fields than the header
    are dropped, however far out the surplus stands.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", f"{export}.csv").load(paths)
    utf8 = F.col("content").cast("string")
    text = F.when(F.is_valid_utf8(utf8), utf8).otherwise(F.decode("content", "ISO-8859-1"))
    # Without a byte-order mark, and with one kind of line end.
    text = F.regexp_replace(F.regexp_replace(text, "^\\uFEFF", ""), "\\r\\n?", "\n")
    records = F.filter(F.regexp_extract_all(text, F.lit(_RECORD), 0), lambda record: record != "")
    split = files.where(F.col("path").rlike(_PATH_PARTS)).select("path", records.alias("_records"))
    header = split.select("path", "_records", F.transform(_fields(F.get("_records", F.lit(0))), _plain).alias("_header"))
    bound = header.select(
        F.regexp_extract("path", _PATH_PARTS, 1).alias("location_id"),
        F.regexp_extract("path", _PATH_PARTS, 2).alias("business_day"),
        F.array(*[F.array_position("_header", vendor).cast("int") for vendor in headers]).alias("_at"),
        # Cells without a name count up to the last one that has one.
        F.array_max(F.transform("_header", lambda name, i: F.when(name != "", i + 1))).alias("_width"),
        "_records",
    )
    # Records are split before they become rows, so that Spark splits each once and not once per column.
    # The outer form keeps Spark from parsing every file once more, to leave out those without records.
    rows = bound.select(
        "location_id", "business_day", "_at", "_width", F.posexplode_outer(F.transform("_records", _fields)).alias("line_no", "_fields")
    ).where("line_no > 0")
    rows = rows.where(~F.exists(F.slice("_fields", F.col("_width") + 1, F.size("_fields")), lambda field: field != ""))
    # As arrays, so that the code for one field is not repeated for every column.
    found = F.transform("_at", lambda place: F.when(place > 0, F.get("_fields", place - 1)))
    rows = rows.withColumn("_cells", F.transform(F.transform(found, _plain), nullify))
    columns = []
    for n, name in enumerate(headers.values()):
        cell = F.get("_cells", F.lit(n))
        columns.append((cell.try_cast("bigint") if name in ID_COLUMNS else cell).alias(name))
    return rows.select("location_id", "business_day", "line_no", *columns)


def read_export_tree(
    spark: SparkSession,
    root: str,
    export: str = "OrderDetails",
    headers: Mapping[str, str] = ORDER_HEADERS,
) -> DataFrame:
    """All rows of one export kind across the tree, one row per data line."""
    return read_export_files(spark, root, export, headers)


def read_export_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All six exports of a tree as export tables, ready for the model and the load.

    The result maps table names (``order_exports`` ...) to DataFrames with
    the table columns: ``location_id``, ``business_day``, ``line_no`` and the
    export's own columns, ids as bigint and everything else as text.
    """
    return {
        table: read_export_tree(spark, root, export, headers)
        for export, (table, headers) in EXPORTS.items()
    }


def order_export_columns(df: DataFrame) -> DataFrame:
    """Order export rows in the column order of the order export table."""
    return df.select(
        "order_id",
        "location_id",
        "business_day",
        "line_no",
        *[c for c in ORDER_HEADERS.values() if c != "order_id"],
    )
