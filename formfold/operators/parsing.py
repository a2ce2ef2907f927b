"""Document parsing: files to ordered, typed, page-located layout elements.

The default parser reads text layers with JVM-side expressions only.  The
file's bytes are validated as UTF-8 (one leading byte-order mark dropped),
split into pages at form feeds and into lines at ``\\n``; every line that is
not blank becomes one element, numbered over the whole file in reading
order.  The last element of a page reading ``Page <n> of <m>`` is the page
footer.  Files that cannot be read (empty, scanned images, other encodings)
become error rows; a bad file never fails the job.

Other layouts (scans, unfamiliar formats) go through
:func:`parse_with_backend`, which runs a user-supplied recognizer once per
file in Arrow-batched Python workers.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formfold.operators.elements import ELEMENTS_DDL, PARSED_DDL
from formfold.functions.values import WHITESPACE
from formfold.session import ship_package
from formfold.sources.files import is_hidden

FOOTER_PATTERN = r"^Page [0-9]+ of [0-9]+\z"
PDF_MAGIC_HEX = "25504446"  # the bytes '%PDF'

OUTCOME_MESSAGES = {
    "empty": "empty file",
    "scan": "scanned image without a text layer",
    "encoding": "content is not valid UTF-8",
}


def decoded_text(content: Column) -> Column:
    """UTF-8 text of the bytes with one leading byte-order mark dropped; NULL if invalid."""
    text = F.try_validate_utf8(content.cast("string"))
    return F.when(F.startswith(text, F.lit("\ufeff")), F.substr(text, F.lit(2))) \
        .otherwise(text)


def parse_outcome(content: Column, length: Column | None = None) -> Column:
    """'empty', 'scan', 'encoding' or 'parsed': the first of the checks that applies."""
    empty = F.coalesce(F.octet_length(content), F.lit(0)) == 0
    if length is not None:
        empty = empty | (length == 0)
    return (F.when(empty, F.lit("empty"))
            .when(F.hex(F.substring(content, 1, 4)) == PDF_MAGIC_HEX, F.lit("scan"))
            .when(F.try_validate_utf8(content.cast("string")).isNull(), F.lit("encoding"))
            .otherwise(F.lit("parsed")))


def text_elements(text: Column) -> Column:
    """ARRAY of parser elements for a text (see module docstring)."""
    def page_lines(page: Column, page_no: Column) -> Column:
        lines = F.transform(F.split(page, "\n"), lambda ln: F.when(
            F.endswith(ln, F.lit("\r")), F.substring(ln, F.lit(1), F.length(ln) - 1))
            .otherwise(ln))
        return F.struct(page_no.cast("bigint").alias("page"),
                        F.filter(lines, lambda ln: F.btrim(ln, F.lit(WHITESPACE)) != "")
                        .alias("lines"))

    pages = F.transform(F.split(text, "\f"), page_lines)

    def located(pg: Column) -> Column:
        n = F.size(pg.getField("lines"))
        return F.transform(pg.getField("lines"), lambda ln, i: F.struct(
            pg.getField("page").alias("page"), ln.alias("content"), i.alias("row"),
            ((i == n - 1) & ln.rlike(FOOTER_PATTERN)).alias("footer")))

    flat = F.flatten(F.transform(pages, located))
    return F.transform(flat, lambda e, i: F.struct(
        i.cast("bigint").alias("id"),
        F.when(e.getField("footer"), F.lit("page_footer")).otherwise(F.lit("text")).alias("type"),
        e.getField("content").alias("content"),
        F.lit(1.0).alias("confidence"),
        F.array(F.struct(e.getField("page").alias("page_id"),
                         F.array(F.lit(0).cast("bigint"), e.getField("row").cast("bigint"),
                                 F.length(e.getField("content")).cast("bigint"),
                                 (e.getField("row") + 1).cast("bigint")).alias("coord")))
        .alias("bbox")))


def parse_documents(files: DataFrame, drop_hidden: bool = True) -> DataFrame:
    """``path, outcome, parsed``: one row per file, unreadable files as error rows.

    ``parsed`` is ``STRUCT<document: STRUCT<elements>, error_message>``; for an
    unreadable file ``document`` is NULL and ``error_message`` names the reason.
    """
    src = files.where(~is_hidden(F.col("path"))) if drop_hidden else files
    outcome = parse_outcome(F.col("content"), F.col("length") if "length" in files.columns
                            else None)
    staged = src.select("path", outcome.alias("outcome"), "content")
    ok = F.col("outcome") == "parsed"
    message = F.create_map(*[x for k, v in OUTCOME_MESSAGES.items()
                             for x in (F.lit(k), F.lit(v))])
    parsed = F.struct(
        F.when(ok, F.struct(text_elements(decoded_text(F.col("content"))).alias("elements")))
        .alias("document"),
        F.when(~ok, message[F.col("outcome")]).alias("error_message"))
    return staged.select("path", "outcome", parsed.cast(PARSED_DDL).alias("parsed"))


def quarantined(parsed_table: DataFrame) -> DataFrame:
    """``path, reason`` of the files the parser could not read."""
    return (parsed_table.where(F.col("outcome") != "parsed")
            .select("path", F.col("outcome").alias("reason")))


def parsed_elements(parsed_table: DataFrame) -> DataFrame:
    """``path, element_id, element_type, element_content, page_id`` of parsed files."""
    e = F.col("e")
    return (parsed_table.select("path", F.explode("parsed.document.elements").alias("e"))
            .select("path", e.getField("id").alias("element_id"),
                    e.getField("type").alias("element_type"),
                    e.getField("content").alias("element_content"),
                    F.get(e.getField("bbox"), 0).getField("page_id").alias("page_id")))


# --------------------------------------------------------------------------- model backends

Recognizer = Callable[[str, bytes], list[dict]]


def parse_with_backend(files: DataFrame, make_recognizer: Callable[[], Recognizer],
                       drop_hidden: bool = True) -> DataFrame:
    """Parse files with a user-supplied recognizer, one call per file.

    ``make_recognizer`` runs once per partition on the executors (load a model
    there, not on the driver).  The recognizer takes ``(path, content)`` and
    returns a list of ``{"type", "content", "page"}`` dicts in reading order;
    an exception becomes the file's error row.  Only ``path`` and ``content``
    cross into Python, in Arrow batches.
    """
    src = files.where(~is_hidden(F.col("path"))) if drop_hidden else files
    ship_package(files.sparkSession)

    def run(batches: Iterator) -> Iterator:
        import pandas as pd
        recognize = make_recognizer()
        for pdf in batches:
            out_elems, out_errs = [], []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    found = recognize(path, bytes(content) if content is not None else b"")
                    elems = [{"id": i, "type": e.get("type", "text"),
                              "content": e.get("content"),
                              "confidence": e.get("confidence"),
                              "bbox": [{"page_id": int(e.get("page", 0)),
                                        "coord": e.get("coord")}]}
                             for i, e in enumerate(found)]
                    out_elems.append(json.dumps(elems))
                    out_errs.append(None)
                except Exception as exc:  # the file's error row, not a job failure
                    out_elems.append(None)
                    out_errs.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"path": pdf["path"], "elements_json": out_elems,
                                "error_message": out_errs})

    raw = src.select("path", "content").mapInPandas(
        run, "path string, elements_json string, error_message string")
    elements = F.from_json("elements_json", ELEMENTS_DDL)
    parsed = F.struct(
        F.when(F.col("error_message").isNull(), F.struct(elements.alias("elements")))
        .alias("document"),
        F.col("error_message").alias("error_message"))
    outcome = F.when(F.col("error_message").isNull(), F.lit("parsed")).otherwise(F.lit("failed"))
    return raw.select("path", outcome.alias("outcome"), parsed.cast(PARSED_DDL).alias("parsed"))


def scanned_elements(files: DataFrame, make_recognizer: Callable[[], Recognizer]) -> DataFrame:
    """The columns of :func:`parsed_elements` and ``error_message``, for scanned files only.

    Files with a readable text never reach the recognizer.  A scan that fails, or on which
    nothing is found, keeps one row without an element.
    """
    length = F.col("length") if "length" in files.columns else None
    scans = files.where(parse_outcome(F.col("content"), length) == "scan")
    parsed = parse_with_backend(scans, make_recognizer)
    e = F.col("e")
    return (parsed.select("path", F.explode_outer("parsed.document.elements").alias("e"),
                          F.col("parsed.error_message").alias("error_message"))
            .select("path", e["id"].alias("element_id"), e["type"].alias("element_type"),
                    e["content"].alias("element_content"),
                    F.get(e["bbox"], 0)["page_id"].alias("page_id"), "error_message"))
