"""Jobs over document-stage tables, as functions of ``(spark, tables_dir)``.

``tables_dir`` holds ``doc_files.parquet`` (files), ``parsed_docs.parquet``
(parser output), ``ro_chunks.parquet`` (record chunks) and
``ro_extractions.parquet`` (extraction envelopes).  Jobs whose purpose is to
store a table write it below ``output_dir`` (default: a fresh folder under
the session's checkpoint folder) and return a scan of the stored rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from formfold.operators import (backends, chunking, continuation, duplicates, elements, envelopes,
                                extraction, parsing, redaction)
from formfold.plans.pipeline import TABLE_DESCRIPTIONS
from formfold.presets import INVOICES, REPAIR_ORDERS, label_guide
from formfold.session import new_run_dir
from formfold.sources.tables import Tables, refresh_table, table_path

#: Labels of the cells whose values identify a vehicle's owner.
PERSONAL_LABELS = ("VIN", "Plate")


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _out(spark, output_dir, label):
    return output_dir or new_run_dir(spark, label)


# --------------------------------------------------------------------------- files

def parse_documents(spark, tables_dir, output_dir=None):
    """Parse every readable file into layout elements; store the parsed table (one row
    per file, unreadable files as error rows) and return its elements."""
    stored = refresh_table(parsing.parse_documents(_t(spark, tables_dir).spread("doc_files")),
                           table_path(_out(spark, output_dir, "parse"), "parsed_docs"),
                           description=TABLE_DESCRIPTIONS["parsed_docs"])
    return parsing.parsed_elements(stored)


def quarantine_unreadable_files(spark, tables_dir, output_dir=None):
    """Store the parsed table with its error rows and list the unreadable files."""
    stored = refresh_table(parsing.parse_documents(_t(spark, tables_dir).spread("doc_files")),
                           table_path(_out(spark, output_dir, "parse"), "parsed_docs"),
                           description=TABLE_DESCRIPTIONS["parsed_docs"])
    return parsing.quarantined(stored)


def redact_document_folder(spark, tables_dir, output_dir=None):
    """Copy the readable files without vehicle numbers and licence plates, wherever they occur.

    Stores the copies as ``redacted_files`` and the files left out, with the reason, as
    ``unshared_files``; returns the copies.
    """
    out = _out(spark, output_dir, "redact")
    files = _t(spark, tables_dir).spread("doc_files")
    refresh_table(parsing.quarantined(parsing.parse_documents(files)), table_path(out, "unshared_files"))
    return refresh_table(redaction.redact_files(files, PERSONAL_LABELS), table_path(out, "redacted_files"))


def duplicate_file_content(spark, tables_dir):
    return duplicates.duplicate_file_content(_t(spark, tables_dir).spread("doc_files"))


def parse_scanned_documents(spark, tables_dir, make_recognizer=backends.TextLayerRecognizer):
    """Layout elements of every scanned file, one recognizer call per file.

    The shipped recognizer reads text layers only; image-only scans come back as
    error rows until a recognition model is supplied.
    """
    return parsing.scanned_elements(_t(spark, tables_dir).spread("doc_files"), make_recognizer)


# --------------------------------------------------------------------------- parsed files

def document_elements(spark, tables_dir):
    return elements.explode_elements(_t(spark, tables_dir).spread("parsed_docs"))


def record_markers(spark, tables_dir):
    parsed = _t(spark, tables_dir).spread("parsed_docs")
    return elements.record_markers(parsed, REPAIR_ORDERS.marker)


def element_type_profile(spark, tables_dir):
    return elements.element_type_profile(_t(spark, tables_dir).spread("parsed_docs"))


def chunk_repair_orders(spark, tables_dir, output_dir=None):
    """Chunk every parsed file by order marker; replace the chunk table and return it."""
    parsed = _t(spark, tables_dir).spread("parsed_docs")
    chunks = chunking.chunk_records(parsed, REPAIR_ORDERS.marker)
    return refresh_table(chunks, table_path(_out(spark, output_dir, "chunks"), "ro_chunks"),
                         description=TABLE_DESCRIPTIONS["ro_chunks"])


def chunk_invoices(spark, tables_dir):
    return chunking.chunk_records(_t(spark, tables_dir).spread("parsed_docs"), INVOICES.marker,
                                  INVOICES.number_column, INVOICES.content_column)


def files_without_records(spark, tables_dir):
    return chunking.files_without_records(_t(spark, tables_dir).spread("parsed_docs"),
                                          REPAIR_ORDERS.marker)


def order_page_spans(spark, tables_dir):
    parsed = _t(spark, tables_dir).spread("parsed_docs")
    return chunking.record_page_spans(parsed, REPAIR_ORDERS.marker)


def trace_fields_to_page(spark, tables_dir):
    """The page, box and confidence behind each header field, for reviewers."""
    return chunking.trace_fields(_t(spark, tables_dir).spread("parsed_docs"), REPAIR_ORDERS.marker,
                                 REPAIR_ORDERS.header)


def extract_invoice_items(spark, tables_dir):
    chunks = chunk_invoices(spark, tables_dir)
    return extraction.extract_items(chunks, INVOICES)


def invoice_totals_check(spark, tables_dir):
    """Invoices whose printed total differs from the sum of their item amounts by more
    than one cent: the invoice counterpart of the order reconciliation."""
    return extraction.reconcile_item_totals(chunk_invoices(spark, tables_dir), INVOICES,
                                            "Invoice Total", "Amount")


# --------------------------------------------------------------------------- chunks

def extract_repair_orders(spark, tables_dir):
    """Full nested extraction of every chunk into one JSON envelope per row."""
    return extraction.extract_envelopes(_t(spark, tables_dir).spread("ro_chunks"), REPAIR_ORDERS)


def extract_order_headers(spark, tables_dir, output_dir=None):
    """Store one envelope per chunk (failures kept), then read its header fields."""
    stored = refresh_table(
        extraction.extract_envelopes(_t(spark, tables_dir).spread("ro_chunks"), REPAIR_ORDERS),
        table_path(_out(spark, output_dir, "extract"), "ro_extractions"),
        description=TABLE_DESCRIPTIONS["ro_extractions"])
    return envelopes.envelope_headers(stored)


def extract_service_lines_text(spark, tables_dir):
    return extraction.extract_blocks(_t(spark, tables_dir).spread("ro_chunks"), REPAIR_ORDERS)


def extract_line_parts_text(spark, tables_dir):
    return extraction.extract_block_items(_t(spark, tables_dir).spread("ro_chunks"), REPAIR_ORDERS)


def repair_order_model():
    """The built-in extraction model for repair-order layouts (see backends)."""
    labels = {f.name: f.label for f in REPAIR_ORDERS.header}
    labels["year"] = labels.pop("vehicle_year")
    labels.update({f.name: f.label for f in REPAIR_ORDERS.block_fields})
    labels.update({("description" if f.name == "part_description" else f.name): f.label
                   for f in REPAIR_ORDERS.item_fields})
    return backends.LabelledTextModel(labels, required=REPAIR_ORDERS.required)


def extract_with_model_backend(spark, tables_dir, make_model=repair_order_model):
    """Fill the extraction schema from every chunk with a model backend, one call per chunk."""
    return backends.extract_with_backend(_t(spark, tables_dir).spread("ro_chunks"), make_model,
                                         REPAIR_ORDERS.schema_json, label_guide(REPAIR_ORDERS))


def continued_line_merge(spark, tables_dir):
    """Service lines that go on after a page break, with their texts whole again."""
    return continuation.merge_continued_blocks(_t(spark, tables_dir).spread("continued_chunks"))


def duplicate_chunks_across_files(spark, tables_dir):
    return duplicates.duplicate_chunks(_t(spark, tables_dir).spread("ro_chunks"))


# --------------------------------------------------------------------------- envelopes

def extraction_failures(spark, tables_dir):
    return envelopes.failures(_t(spark, tables_dir).spread("ro_extractions"))


def envelope_field_coverage(spark, tables_dir):
    return envelopes.field_coverage(_t(spark, tables_dir).spread("ro_extractions"))


def _flatten(spark, tables_dir, output_dir, table, flatten):
    out = _out(spark, output_dir, "publish")
    rows = flatten(_t(spark, tables_dir).spread("ro_extractions"))
    return refresh_table(rows, table_path(out, table), description=TABLE_DESCRIPTIONS[table])


def flatten_repair_orders(spark, tables_dir, output_dir=None):
    return _flatten(spark, tables_dir, output_dir, "repair_orders", envelopes.flatten_orders)


def flatten_service_lines(spark, tables_dir, output_dir=None):
    return _flatten(spark, tables_dir, output_dir, "service_lines", envelopes.flatten_lines)


def flatten_parts_detail(spark, tables_dir, output_dir=None):
    return _flatten(spark, tables_dir, output_dir, "parts_detail", envelopes.flatten_parts)


# --------------------------------------------------------------------------- DuckDB statements
# Each states a job's result over the same tables (registered as views under
# their names), independently of Spark; the tests compare the two.

_ELEMENTS = """
  SELECT path, e.id AS element_id, e.type AS element_type, e.content AS element_content,
         e.bbox[1].page_id AS page_id, e.confidence AS confidence
  FROM parsed_docs, unnest(parsed.document.elements) AS t(e)
  WHERE e IS NOT NULL
"""

DOCUMENT_ELEMENTS_SQL = f"SELECT * FROM ({_ELEMENTS})"

RECORD_MARKERS_SQL = f"""
SELECT path, element_id, regexp_extract(element_content, '^RO ([0-9]+)', 1) AS ro_number, page_id
FROM ({_ELEMENTS})
WHERE element_type = 'text' AND regexp_matches(element_content, '^RO [0-9]+')
"""

ELEMENT_TYPE_PROFILE_SQL = f"""
SELECT path, element_type, COUNT(*) AS n_elements,
       COUNT(*) FILTER (WHERE element_content IS NULL) AS n_null_content,
       COUNT(DISTINCT page_id) AS n_pages
FROM ({_ELEMENTS}) GROUP BY path, element_type
"""

FILES_WITHOUT_RECORDS_SQL = f"""
SELECT path, CASE WHEN parsed.document.elements IS NULL THEN 'unparsed'
                  WHEN len(parsed.document.elements) = 0 THEN 'empty'
                  ELSE 'no_marker' END AS reason
FROM parsed_docs
WHERE path NOT IN (SELECT path FROM ({_ELEMENTS})
                   WHERE element_type = 'text' AND regexp_matches(element_content, '^RO [0-9]+'))
"""


def _assigned(marker: str, source: str = _ELEMENTS) -> str:
    return f"""
  SELECT path, element_id, element_type, element_content, page_id,
         last_value(CASE WHEN element_type = 'text' AND regexp_matches(element_content, '^{marker}')
                         THEN regexp_extract(element_content, '^{marker}', 1) END IGNORE NULLS)
           OVER (PARTITION BY path
                 ORDER BY element_id, element_content NULLS FIRST, element_type NULLS FIRST,
                          page_id NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS number
  FROM ({source})
"""


def _kept(marker: str, source: str = _ELEMENTS) -> str:
    return f"""
  SELECT * FROM ({_assigned(marker, source)})
  WHERE number IS NOT NULL AND element_type IS NOT NULL AND element_type <> 'page_footer'
    AND element_content IS NOT NULL
"""


_ORDER = "element_id, element_content NULLS FIRST, element_type NULLS FIRST, page_id NULLS FIRST"

CHUNK_REPAIR_ORDERS_SQL = f"""
SELECT path, number AS ro_number, string_agg(element_content, chr(10) ORDER BY {_ORDER}) AS ro_content
FROM ({_kept('RO ([0-9]+)')}) GROUP BY path, number
"""

CHUNK_INVOICES_SQL = f"""
SELECT path, number AS invoice_number,
       string_agg(element_content, chr(10) ORDER BY {_ORDER}) AS invoice_content
FROM ({_kept('INVOICE ([0-9]+)')}) GROUP BY path, number
"""

ORDER_PAGE_SPANS_SQL = f"""
SELECT path, number AS ro_number, COUNT(*) AS n_elements, MIN(page_id) AS first_page,
       MAX(page_id) AS last_page, COUNT(DISTINCT page_id) AS n_pages
FROM ({_kept('RO ([0-9]+)')}) GROUP BY path, number
"""

DUPLICATE_CHUNKS_ACROSS_FILES_SQL = """
SELECT ro_number, COUNT(DISTINCT path) AS n_files, list_sort(list_distinct(list(path))) AS files
FROM ro_chunks GROUP BY ro_number, ro_content HAVING COUNT(DISTINCT path) >= 2
"""

DUPLICATE_FILE_CONTENT_SQL = """
WITH f AS (SELECT path, content FROM doc_files WHERE length > 0),
     g AS (SELECT content, MIN(path) AS first_path, COUNT(DISTINCT path) AS n_copies
           FROM f GROUP BY content HAVING COUNT(DISTINCT path) >= 2)
SELECT f.path, g.first_path, g.n_copies FROM f JOIN g ON f.content = g.content
"""

# Parse outcome of a file row: empty, scan, encoding or parsed, for non-hidden names.
FILE_OUTCOMES_SQL = """
SELECT path, length,
       CASE WHEN length = 0 OR octet_length(content) = 0 THEN 'empty'
            WHEN starts_with(hex(content), '25504446') THEN 'scan'
            WHEN try(decode(content)) IS NULL THEN 'encoding'
            ELSE 'parsed' END AS outcome
FROM doc_files WHERE NOT regexp_matches(path, '/[_.][^/]*$')
"""

QUARANTINE_UNREADABLE_FILES_SQL = f"""
SELECT path, outcome AS reason FROM ({FILE_OUTCOMES_SQL}) WHERE outcome <> 'parsed'
"""


def _json_int(j: str, path: str) -> str:
    s = f"json_extract_string({j}, '{path}')"
    return (f"CASE json_type({j}, '{path}') WHEN 'BIGINT' THEN TRY_CAST({s} AS INTEGER) "
            f"WHEN 'UBIGINT' THEN TRY_CAST({s} AS INTEGER) "
            f"WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match({s}, '-?[0-9]+') "
            f"THEN TRY_CAST({s} AS INTEGER) END END")


def _json_number(j: str, path: str) -> str:
    s = f"json_extract_string({j}, '{path}')"
    return (f"CASE WHEN json_type({j}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN TRY_CAST({s} AS DOUBLE) "
            f"WHEN json_type({j}, '{path}') = 'VARCHAR' AND "
            f"regexp_full_match({s}, '[-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({s} AS DOUBLE) END")


def _json_text(j: str, path: str) -> str:
    return (f"CASE json_type({j}, '{path}') WHEN 'VARCHAR' THEN json_extract_string({j}, '{path}') "
            f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract({j}, '{path}') AS VARCHAR) END")


def _json_leaf(j: str, path: str, kind: str) -> str:
    return {"int": _json_int, "amount": _json_number}.get(kind, _json_text)(j, path)


_KEPT_ENVELOPES = """
  SELECT path, ro_number, extracted AS j FROM ro_extractions
  WHERE extracted IS NULL OR (json_valid(extracted) AND
        coalesce(json_type(extracted, '$.error_message'), 'NULL') = 'NULL')
"""

FLATTEN_REPAIR_ORDERS_SQL = "SELECT ro_number, " + ", ".join(
    f"{_json_leaf('j', f'$.response.{src}.value', kind)} AS {out}"
    for out, src, kind in envelopes.ORDER_FIELDS) + f", path AS source_file FROM ({_KEPT_ENVELOPES})"

_LINES = f"""
  SELECT ro_number, unnest(json_extract(j, '$.response.service_lines[*]')) AS l
  FROM ({_KEPT_ENVELOPES})
  WHERE json_type(j, '$.response.service_lines') = 'ARRAY'
"""

FLATTEN_SERVICE_LINES_SQL = "SELECT ro_number, " + ", ".join(
    f"{_json_leaf('l', f'$.{src}.value', kind)} AS {out}"
    for out, src, kind in envelopes.LINE_FIELDS) + f" FROM ({_LINES})"

_PARTS = f"""
  SELECT ro_number, {_json_int('l', '$.line_number.value')} AS line_number,
         {_json_text('l', '$.op_code.value')} AS op_code,
         {_json_text('l', '$.technician.value')} AS technician,
         unnest(json_extract(l, '$.parts[*]')) AS p
  FROM ({_LINES}) WHERE json_type(l, '$.parts') = 'ARRAY'
"""

FLATTEN_PARTS_DETAIL_SQL = "SELECT ro_number, line_number, op_code, technician, " + ", ".join(
    f"{_json_leaf('p', f'$.{src}.value', kind)} AS {out}"
    for out, src, kind in envelopes.PART_FIELDS) + f" FROM ({_PARTS})"

EXTRACTION_FAILURES_SQL = f"""
SELECT path, ro_number,
       CASE WHEN json_valid(extracted) THEN {_json_text('extracted', '$.error_message')} END
         AS error_message
FROM ro_extractions
WHERE extracted IS NOT NULL AND (NOT json_valid(extracted) OR
      coalesce(json_type(extracted, '$.error_message'), 'NULL') <> 'NULL')
"""

ENVELOPE_FIELD_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT '{src}' AS field, "
    f"COUNT(*) FILTER (WHERE {_json_leaf('j', f'$.response.{src}.value', kind)} IS NOT NULL) "
    f"AS n_usable, COUNT(*) FILTER (WHERE {_json_leaf('j', f'$.response.{src}.value', kind)} "
    f"IS NULL) AS n_missing FROM ({_KEPT_ENVELOPES}) WHERE j IS NOT NULL"
    for _, src, kind in envelopes.ORDER_FIELDS)

# White space as Python's str.isspace defines it, for blank-line tests in DuckDB.
_BLANK_LINE = ("[\\s\\x0b\\x1c-\\x1f\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}"
               "\\x{202f}\\x{205f}\\x{3000}]*")

PARSE_DOCUMENTS_SQL = f"""
WITH f AS (SELECT d.path, d.content FROM doc_files d JOIN ({FILE_OUTCOMES_SQL}) o ON d.path = o.path
           WHERE o.outcome = 'parsed'),
t AS (SELECT path, CASE WHEN starts_with(decode(content), chr(65279)) THEN substr(decode(content), 2)
                        ELSE decode(content) END AS text FROM f),
pages AS (SELECT path, unnest(string_split(text, chr(12))) AS page,
                 generate_subscripts(string_split(text, chr(12)), 1) - 1 AS page_id FROM t),
lines AS (SELECT path, page_id, unnest(string_split(page, chr(10))) AS raw,
                 generate_subscripts(string_split(page, chr(10)), 1) AS li FROM pages),
kept AS (SELECT path, page_id, li,
                CASE WHEN ends_with(raw, chr(13)) THEN substr(raw, 1, length(raw) - 1)
                     ELSE raw END AS line
         FROM lines),
nonblank AS (SELECT * FROM kept WHERE NOT regexp_full_match(line, '{_BLANK_LINE}'))
SELECT path, row_number() OVER (PARTITION BY path ORDER BY page_id, li) - 1 AS element_id,
       CASE WHEN li = max(li) OVER (PARTITION BY path, page_id)
                 AND regexp_full_match(line, 'Page [0-9]+ of [0-9]+') THEN 'page_footer'
            ELSE 'text' END AS element_type,
       line AS element_content, page_id
FROM nonblank
"""


# --------------------------------------------------------------------------- layout SQL

def _layout_cells(source: str, keys: str, text: str) -> str:
    """CTEs ``lines`` and ``lab`` (one row per cell, with line and cell positions)."""
    ws = _BLANK_LINE[:-1]
    return f"""
lines AS (SELECT {keys}, unnest(string_split({text}, chr(10))) AS line,
                 generate_subscripts(string_split({text}, chr(10)), 1) AS li FROM {source}),
cells AS (SELECT {keys}, li, unnest(string_split(line, ' | ')) AS cell,
                 generate_subscripts(string_split(line, ' | '), 1) AS ci FROM lines),
lab AS (SELECT {keys}, li, ci, cell,
               CASE WHEN strpos(cell, ': ') > 0 THEN substr(cell, 1, strpos(cell, ': ') - 1) END
                 AS label,
               CASE WHEN strpos(cell, ': ') > 0 THEN regexp_replace(
                 substr(cell, strpos(cell, ': ') + 2), '^{ws}+|{ws}+$', '', 'g') END AS value
        FROM cells)"""


def _sql_typed(value: str, kind: str) -> str:
    if kind == "int":
        return f"CASE WHEN regexp_full_match({value}, '-?[0-9]+') THEN TRY_CAST({value} AS INTEGER) END"
    if kind == "amount":
        v = f"replace({value}, ',', '')"
        return (f"CASE WHEN regexp_full_match({v}, '[-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
                f"THEN TRY_CAST({v} AS DOUBLE) END")
    return value


def _first_of(label: str, kind: str, alias: str) -> str:
    return _sql_typed(f"arg_min(value, li * 100000 + ci) FILTER (WHERE label = '{label}')",
                      kind) + f" AS {alias}"


_RO = "ro_chunks"

EXTRACT_ORDER_HEADERS_SQL = f"""
WITH {_layout_cells(_RO, "path, ro_number", "ro_content")}
SELECT path, ro_number,
       {", ".join(_first_of(f.label, f.kind, f.name) for f in REPAIR_ORDERS.header)},
       CASE WHEN count(*) FILTER (WHERE label = 'Total Due') = 0
            THEN 'required field missing: Total Due' END AS error_message
FROM lab GROUP BY path, ro_number
"""

_BLOCKS = f"""
WITH {_layout_cells(_RO, "path, ro_number", "ro_content")},
complete AS (SELECT path, ro_number, max(li) + 1 AS stop_all FROM lab GROUP BY ALL
             HAVING count(*) FILTER (WHERE label = 'Total Due') > 0),
opens AS (SELECT l.path, l.ro_number, l.li, regexp_extract(l.cell, '^#([0-9]+)$', 1) AS key
          FROM lab l JOIN complete USING (path, ro_number)
          WHERE l.ci = 1 AND regexp_full_match(l.cell, '#[0-9]+')),
ends AS (SELECT DISTINCT path, ro_number, li FROM lab WHERE label = 'Labor Amount'),
bounded AS (
  SELECT o.path, o.ro_number, o.li AS start, o.key,
         least(coalesce(lead(o.li) OVER (PARTITION BY o.path, o.ro_number ORDER BY o.li), c.stop_all),
               coalesce((SELECT min(e.li) FROM ends e WHERE e.path = o.path
                         AND e.ro_number = o.ro_number AND e.li > o.li), c.stop_all)) AS stop
  FROM opens o JOIN complete c USING (path, ro_number)),
block_cells AS (
  SELECT b.path, b.ro_number, b.start, b.key, l.li, l.ci, l.cell, l.label, l.value
  FROM bounded b JOIN lab l ON l.path = b.path AND l.ro_number = b.ro_number
                           AND l.li >= b.start AND l.li < b.stop)"""

EXTRACT_SERVICE_LINES_TEXT_SQL = _BLOCKS + f"""
SELECT path, ro_number, TRY_CAST(key AS INTEGER) AS line_number,
       {", ".join(_first_of(f.label, f.kind, f.name) for f in REPAIR_ORDERS.block_fields)}
FROM block_cells GROUP BY path, ro_number, start, key
"""

EXTRACT_LINE_PARTS_TEXT_SQL = _BLOCKS + f""",
block_heads AS (SELECT path, ro_number, start, key, {_first_of('Op', 'text', 'op_code')},
                       {_first_of('Tech', 'text', 'technician')}
                FROM block_cells GROUP BY path, ro_number, start, key),
part_cells AS (SELECT p.path, p.ro_number, p.start, p.li AS part_li, c.li, c.ci, c.label, c.value
               FROM block_cells p JOIN block_cells c
                 ON c.path = p.path AND c.ro_number = p.ro_number AND c.start = p.start
                AND c.li = p.li
               WHERE p.ci = 1 AND p.cell = 'PART')
SELECT h.path, h.ro_number, TRY_CAST(h.key AS INTEGER) AS line_number, h.op_code, h.technician,
       p.part_number, p.part_description, p.quantity, p.part_cost, p.part_sale
FROM (SELECT path, ro_number, start, part_li,
             {", ".join(_first_of(f.label, f.kind, f.name) for f in REPAIR_ORDERS.item_fields)}
      FROM part_cells GROUP BY path, ro_number, start, part_li) p
JOIN block_heads h USING (path, ro_number, start)
"""

_INVOICE_CELLS = f"""
WITH inv AS ({CHUNK_INVOICES_SQL}),
{_layout_cells("inv", "path, invoice_number", "invoice_content")}"""

EXTRACT_INVOICE_ITEMS_SQL = _INVOICE_CELLS + f""",
items AS (SELECT path, invoice_number, li,
                 row_number() OVER (PARTITION BY path, invoice_number ORDER BY li) AS item_seq
          FROM lab WHERE ci = 1 AND cell = 'ITEM')
SELECT i.path, i.invoice_number, CAST(i.item_seq AS INTEGER) AS item_seq,
       {", ".join(_first_of(f.label, f.kind, f.name) for f in INVOICES.item_fields)}
FROM items i JOIN lab l USING (path, invoice_number, li)
GROUP BY i.path, i.invoice_number, i.item_seq
"""

INVOICE_TOTALS_CHECK_SQL = _INVOICE_CELLS + f""",
items AS (SELECT path, invoice_number, li FROM lab WHERE ci = 1 AND cell = 'ITEM'),
amounts AS (SELECT i.path, i.invoice_number, i.li, {_first_of('Amount', 'amount', 'amount')}
            FROM items i JOIN lab l USING (path, invoice_number, li)
            GROUP BY i.path, i.invoice_number, i.li),
per_invoice AS (
  SELECT c.path, c.invoice_number,
         (SELECT count(*) FROM items i WHERE i.path = c.path
            AND i.invoice_number = c.invoice_number) AS n_items,
         {_first_of('Invoice Total', 'amount', 'stated_total')},
         (SELECT sum(a.amount) FROM amounts a WHERE a.path = c.path
            AND a.invoice_number = c.invoice_number) AS summed
  FROM lab c GROUP BY c.path, c.invoice_number)
SELECT path, invoice_number, CAST(n_items AS INTEGER) AS n_items, stated_total,
       round(summed, 2) AS summed, round(stated_total - summed, 2) AS delta
FROM per_invoice
WHERE summed IS NOT NULL AND abs(coalesce(stated_total, 0) - summed) > 0.01
"""

