"""A plain-Python statement of the landing load rules, for comparison.

It reads each file with the ``csv`` module and evaluates product literals with
``ast.literal_eval``, one line at a time on the test machine.
"""

from __future__ import annotations

import ast
import csv
import datetime as dt
import decimal
import io
import re

HEADER = [
    "Transaction_ID", "Date", "Customer_Name", "Product", "Total_Items", "Total_Cost",
    "Payment_Method", "City", "Store_Type", "Discount_Applied", "Customer_Category",
    "Season", "Promotion",
]


def data_rows(text: str):
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not rows:
        return [], []
    return rows[0], rows[1:]


def raw_fields(header, row):
    out = {}
    for h in HEADER:
        if h in header:
            i = header.index(h)
            v = row[i] if i < len(row) else None
            out[h] = v if v != "" else None
        else:
            out[h] = None
    return out


def product(v):
    if v is None:
        return None
    try:
        x = ast.literal_eval(v)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None
    if isinstance(x, list) and all(isinstance(i, str) for i in x):
        return ", ".join(x)
    if isinstance(x, str):
        return x
    return None


def integer(v, top):
    if v is None or not re.fullmatch(r"[0-9]+", v):
        return None
    n = int(v)
    return n if n <= top else None


def timestamp(v):
    m = v and re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})", v)
    if not m:
        return None
    try:
        return dt.datetime(*[int(g) for g in m.groups()])
    except ValueError:
        return None


def cost(v):
    if v is None or not re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]{0,2})?|\.[0-9]{1,2})", v):
        return None
    return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))


def check_line(f):
    p = product(f["Product"])
    tid = integer(f["Transaction_ID"], 2**63 - 1)
    ts = timestamp(f["Date"])
    items = integer(f["Total_Items"], 2**32 - 1)
    c = cost(f["Total_Cost"])
    reason = None
    for name, v in [("bad_product", p), ("bad_id", tid), ("bad_date", ts), ("bad_items", items), ("bad_cost", c)]:
        if v is None:
            reason = name
            break
    row = (
        tid, ts, f["Customer_Name"] or "", p, items, c, f["Payment_Method"] or "",
        f["City"] or "", f["Store_Type"] or "", f["Discount_Applied"] == "True",
        f["Customer_Category"] or "", f["Season"] or "", f["Promotion"] or "",
    )
    return reason, row


def analyse(files):
    """files: list of (file_name, received_at, csv_text) -> per-file results."""
    out = []
    for name, received, text in files:
        header, rows = data_rows(text)
        missing = [h for h in HEADER if h not in header]
        lines = []
        for i, r in enumerate(rows, start=1):
            f = raw_fields(header, r)
            reason, row = check_line(f)
            lines.append((i, f, reason, row))
        ok = not missing and all(l[2] is None for l in lines)
        out.append((name, received, header, missing, lines, ok))
    return out
