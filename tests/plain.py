"""Plain-Python statements of what the document jobs return, used as test oracles.

Each function works row by row on Python values with no Spark, straight from
the rules the jobs promise, so a test that compares a job with these shares
no logic with the job.
"""

from __future__ import annotations

import json
import re

MARKER_RO = re.compile(r"RO ([0-9]+)")
MARKER_INVOICE = re.compile(r"INVOICE ([0-9]+)")
INT_TEXT = re.compile(r"-?[0-9]+")
DEC_TEXT = re.compile(r"[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
FOOTER = re.compile(r"Page [0-9]+ of [0-9]+")
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def elements_of(parsed):
    if parsed is None or parsed.get("document") is None:
        return None
    return parsed["document"].get("elements")


def first_page(e):
    boxes = e.get("bbox")
    return boxes[0]["page_id"] if boxes else None


def _nulls_first(v):
    return (v is not None, v if v is not None else "")


def sorted_elements(elems):
    """By id, then content, then type, then page; NULL before any value."""
    return sorted((e for e in elems if e is not None),
                  key=lambda e: (e["id"], _nulls_first(e["content"]), _nulls_first(e["type"]),
                                 _nulls_first(first_page(e))))


def record_number(e, marker=MARKER_RO):
    if e["type"] == "text" and e["content"] is not None:
        m = marker.match(e["content"])
        if m:
            return m.group(1)
    return None


def assigned_elements(rows, marker=MARKER_RO):
    """{(path, number): [element, ...]} after drops, in element order."""
    out = {}
    for r in rows:
        elems = elements_of(r["parsed"])
        if not elems:
            continue
        current = None
        for e in sorted_elements(elems):
            num = record_number(e, marker)
            if num is not None:
                current = num
            if current is None or e["type"] is None or e["type"] == "page_footer" \
                    or e["content"] is None:
                continue
            out.setdefault((r["path"], current), []).append(e)
    return out


def chunks(rows, marker=MARKER_RO):
    assigned = assigned_elements(rows, marker)
    return {k: "\n".join(e["content"] for e in v) for k, v in assigned.items()}


def files_without_records(rows):
    out = {}
    for r in rows:
        elems = elements_of(r["parsed"])
        if elems is None:
            out[r["path"]] = "unparsed"
        elif len(elems) == 0:
            out[r["path"]] = "empty"
        elif not any(e is not None and record_number(e) for e in elems):
            out[r["path"]] = "no_marker"
    return out


# --------------------------------------------------------------------------- layout text

def strip_ws(s: str) -> str:
    return s.strip()


def cells(line):
    out = []
    for c in line.split(" | "):
        at = c.find(": ")
        out.append((c, c[:at], strip_ws(c[at + 2:])) if at >= 0 else (c, None, None))
    return out


def first(cell_list, label):
    return next((v for _, lab, v in cell_list if lab == label), None)


def as_int(v):
    if v is None or not INT_TEXT.fullmatch(v):
        return None
    n = int(v)
    return n if INT_MIN <= n <= INT_MAX else None


def as_amount(v):
    if v is None:
        return None
    v = v.replace(",", "")
    return float(v) if DEC_TEXT.fullmatch(v) else None


def typed(v, kind):
    return as_int(v) if kind == "int" else as_amount(v) if kind == "amount" else v


HEADER = [("vin", "VIN", "text"), ("vehicle_year", "Year", "int"), ("make", "Make", "text"),
          ("model", "Model", "text"), ("color", "Color", "text"),
          ("license_plate", "Plate", "text"), ("miles_in", "Miles In", "int"),
          ("miles_out", "Miles Out", "int"), ("service_advisor", "Advisor", "text"),
          ("total_labor", "Labor Amount", "amount"), ("total_parts", "Parts Amount", "amount"),
          ("total_misc", "Misc Charges", "amount"), ("total_charges", "Total Charges", "amount"),
          ("total_discounts", "Less discounts", "amount"), ("sales_tax", "Sales Tax", "amount"),
          ("total_due", "Total Due", "amount")]
LINE = [("pay_type", "Pay", "text"), ("op_code", "Op", "text"),
        ("operation_description", "Operation", "text"), ("complaint", "Complaint", "text"),
        ("cause", "Cause", "text"), ("correction", "Correction", "text"),
        ("technician", "Tech", "text"), ("labor_hours", "Hours", "amount"),
        ("labor_subtotal", "Labor", "amount"), ("labor_cost", "Labor Cost", "amount"),
        ("parts_total", "Parts Total", "amount"), ("labor_discount", "Discount", "amount"),
        ("misc_charges", "Misc", "amount"), ("line_subtotal", "Subtotal", "amount")]
PART = [("part_number", "No", "text"), ("part_description", "Desc", "text"),
        ("quantity", "Qty", "int"), ("part_cost", "Cost", "amount"),
        ("part_sale", "Sale", "amount")]


def headers(path, number, text):
    lines = [cells(ln) for ln in text.split("\n")]
    flat = [c for ln in lines for c in ln]
    row = {"path": path, "ro_number": number}
    for name, label, kind in HEADER:
        row[name] = typed(first(flat, label), kind)
    has_due = any(lab == "Total Due" for _, lab, _ in flat)
    row["failed"] = not has_due
    return row


def blocks(text):
    lines = [cells(ln) for ln in text.split("\n")]
    flat = [c for ln in lines for c in ln]
    if not any(lab == "Total Due" for _, lab, _ in flat):
        return []
    opens = [i for i, ln in enumerate(lines) if re.fullmatch(r"#[0-9]+", ln[0][0])]
    ends = [i for i, ln in enumerate(lines) if any(lab == "Labor Amount" for _, lab, _ in ln)]
    out = []
    for k, o in enumerate(opens):
        stop = min(opens[k + 1] if k + 1 < len(opens) else len(lines),
                   next((e for e in ends if e > o), len(lines)))
        out.append((as_int(lines[o][0][0][1:]), lines[o:stop]))
    return out


def service_lines(path, number, text):
    rows = []
    for line_no, block in blocks(text):
        flat = [c for ln in block for c in ln]
        row = {"path": path, "ro_number": number, "line_number": line_no}
        for name, label, kind in LINE:
            row[name] = typed(first(flat, label), kind)
        rows.append(row)
    return rows


def line_parts(path, number, text):
    rows = []
    for line_no, block in blocks(text):
        flat = [c for ln in block for c in ln]
        for ln in block:
            if ln[0][0] != "PART":
                continue
            row = {"path": path, "ro_number": number, "line_number": line_no,
                   "op_code": first(flat, "Op"), "technician": first(flat, "Tech")}
            for name, label, kind in PART:
                row[name] = typed(first(ln, label), kind)
            rows.append(row)
    return rows


def invoice_items(path, number, text):
    rows = []
    seq = 0
    for raw in text.split("\n"):
        ln = cells(raw)
        if ln[0][0] != "ITEM":
            continue
        seq += 1
        rows.append({"path": path, "invoice_number": number, "item_seq": seq,
                     "part_number": first(ln, "No"), "description": first(ln, "Desc"),
                     "quantity": as_int(first(ln, "Qty")),
                     "amount": as_amount(first(ln, "Amount"))})
    return rows


# --------------------------------------------------------------------------- envelopes

def parse_envelope(text):
    """(kept, error_message, parsed object or None)."""
    if text is None:
        return True, None, None
    try:
        obj = json.loads(text)
    except ValueError:
        return False, None, None
    err = obj.get("error_message") if isinstance(obj, dict) else None
    if err is None:
        return True, None, obj
    return False, err if isinstance(err, str) else json.dumps(err, separators=(",", ":")), obj


def json_leaf(obj, name, kind):
    if not isinstance(obj, dict):
        return None
    wrapped = obj.get(name)
    if not isinstance(wrapped, dict) or "value" not in wrapped:
        return None
    v = wrapped["value"]
    if v is None:
        return None
    if kind == "int":
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v if INT_MIN <= v <= INT_MAX else None
        return as_int(v) if isinstance(v, str) else None
    if kind == "amount":
        if isinstance(v, bool):
            return None
        if isinstance(v, (int, float)):
            return float(v)
        return float(v) if isinstance(v, str) and DEC_TEXT.fullmatch(v) else None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


ORDER_JSON = [("vin", "vin", "text"), ("vehicle_year", "year", "int"), ("make", "make", "text"),
              ("model", "model", "text"), ("color", "color", "text"),
              ("license_plate", "license_plate", "text"), ("miles_in", "miles_in", "int"),
              ("miles_out", "miles_out", "int"),
              ("service_advisor", "service_advisor", "text")] + \
    [(n, n, "amount") for n in ("total_labor", "total_parts", "total_misc", "total_charges",
                                "total_discounts", "sales_tax", "total_due")]
LINE_JSON = [("line_number", "line_number", "int")] + \
    [(n, n, "text") for n in ("pay_type", "op_code", "operation_description", "complaint",
                              "cause", "correction", "technician")] + \
    [(n, n, "amount") for n in ("labor_hours", "labor_subtotal", "labor_cost", "parts_total",
                                "labor_discount", "misc_charges", "line_subtotal")]
PART_JSON = [("part_number", "part_number", "text"), ("part_description", "description", "text"),
             ("quantity", "quantity", "int"), ("part_cost", "part_cost", "amount"),
             ("part_sale", "part_sale", "amount")]


def _response(obj):
    return obj.get("response") if isinstance(obj, dict) else None


def flatten(rows):
    """(orders, lines, parts) lists of dicts from envelope rows."""
    orders, lines, parts = [], [], []
    for r in rows:
        kept, _, obj = parse_envelope(r["extracted"])
        if not kept:
            continue
        resp = _response(obj)
        order = {"ro_number": r["ro_number"], "source_file": r["path"]}
        for out, src, kind in ORDER_JSON:
            order[out] = json_leaf(resp, src, kind)
        orders.append(order)
        sls = resp.get("service_lines") if isinstance(resp, dict) else None
        if not isinstance(sls, list):
            continue
        for sl in sls:
            line = {"ro_number": r["ro_number"]}
            for out, src, kind in LINE_JSON:
                line[out] = json_leaf(sl, src, kind)
            lines.append(line)
            ps = sl.get("parts") if isinstance(sl, dict) else None
            if not isinstance(ps, list):
                continue
            for p in ps:
                part = {"ro_number": r["ro_number"], "line_number": line["line_number"],
                        "op_code": line["op_code"], "technician": line["technician"]}
                for out, src, kind in PART_JSON:
                    part[out] = json_leaf(p, src, kind)
                parts.append(part)
    return orders, lines, parts


# --------------------------------------------------------------------------- files

def is_hidden(path):
    return path.rsplit("/", 1)[-1][:1] in ("_", ".")


def outcome(content, length=None):
    if not content or length == 0:
        return "empty"
    if content[:4] == b"%PDF":
        return "scan"
    body = content[3:] if content[:3] == b"\xef\xbb\xbf" else content
    try:
        body.decode("utf-8")
    except UnicodeDecodeError:
        return "encoding"
    return "parsed"


def parse_elements(content):
    body = content[3:] if content[:3] == b"\xef\xbb\xbf" else content
    text = body.decode("utf-8")
    out = []
    for page_no, page in enumerate(text.split("\f")):
        kept = []
        for line in page.split("\n"):
            if line.endswith("\r"):
                line = line[:-1]
            if line.strip():
                kept.append(line)
        for i, line in enumerate(kept):
            footer = i == len(kept) - 1 and FOOTER.fullmatch(line)
            out.append((line, "page_footer" if footer else "text", page_no))
    return [(i, t, c, p) for i, (c, t, p) in enumerate(out)]
