"""Replaceable backends: user-supplied models for extraction and recognition.

A backend is created once per partition on the executors (so a model loads
once per task, never on the driver) and called once per chunk or file.  Only
the key columns and the text or bytes cross into Python, in Arrow batches.
Exceptions become per-row errors in the envelope; the job never fails on one
bad record.

Two small built-in backends ship with the package: :class:`LabelledTextModel`
reads ``Label: value`` layouts guided by the extraction schema (it stands in
for a language model and agrees with the rule backend on printed layouts),
and :class:`TextLayerRecognizer` reads files that carry a text layer and
reports image-only scans as errors.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from formfold.session import ship_package

ExtractionModel = Callable[[str, dict, str | None], dict]


def extract_with_backend(chunks: DataFrame, make_model: Callable[[], ExtractionModel],
                         schema_json: str, instructions: str | None = None,
                         text_column: str = "ro_content",
                         keys: tuple[str, ...] = ("path", "ro_number")) -> DataFrame:
    """``<keys>, extracted``: one model call per chunk, envelope JSON per row.

    The model gets ``(text, schema, instructions)`` and returns the response
    object with scalars wrapped as ``{"value": x}``.
    """
    schema = json.loads(schema_json)
    key_list = list(keys)
    ship_package(chunks.sparkSession)

    def run(batches: Iterator) -> Iterator:
        model = make_model()
        for pdf in batches:
            out = []
            for text in pdf[text_column]:
                try:
                    response = model(text, schema, instructions)
                    out.append(json.dumps({"error_message": None, "response": response}))
                except Exception as exc:  # reported in the envelope, not raised
                    out.append(json.dumps({"error_message": f"{type(exc).__name__}: {exc}",
                                           "response": None}))
            frame = pdf[key_list].copy()
            frame["extracted"] = out
            yield frame

    schema_ddl = ", ".join(f"{k} string" for k in key_list) + ", extracted string"
    return chunks.select(*key_list, text_column).mapInPandas(run, schema_ddl)


# --------------------------------------------------------------------------- built-in backends

_CELL_SPLIT = re.compile(r" \| ")
_INT = re.compile(r"^-?[0-9]+$")
_DEC = re.compile(r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


class LabelledTextModel:
    """Fills an extraction schema from a ``Label: value`` layout.

    ``labels`` maps schema field names to printed labels; ``required`` names
    labels whose absence is an error; ``block_opener`` and ``block_end``
    delimit array items such as numbered service lines, and ``item_cell``
    marks nested item lines such as parts.
    """

    def __init__(self, labels: dict[str, str], required: tuple[str, ...] = (),
                 block_opener: str = r"^#([0-9]+)$", block_end: str = "Labor Amount",
                 item_cell: str = "PART"):
        self.labels = labels
        self.required = required
        self.block_opener = re.compile(block_opener)
        self.block_end = block_end
        self.item_cell = item_cell

    @staticmethod
    def _cells(line: str) -> list[tuple[str, str | None, str | None]]:
        out = []
        for c in _CELL_SPLIT.split(line):
            at = c.find(": ")
            out.append((c, c[:at], c[at + 2:].strip()) if at >= 0 else (c, None, None))
        return out

    @staticmethod
    def _typed(value: str | None, kind: str):
        if value is None:
            return None
        if kind == "integer":
            return int(value) if _INT.match(value) else None
        if kind == "number":
            v = value.replace(",", "")
            return float(v) if _DEC.match(v) else None
        return value

    def _fill(self, cells, props: dict) -> dict:
        out = {}
        for name, spec in props.items():
            if spec.get("type") in ("array", "object"):
                continue
            label = self.labels.get(name)
            hit = next((v for _, lab, v in cells if lab == label), None) if label else None
            out[name] = {"value": self._typed(hit, spec.get("type"))}
        return out

    def __call__(self, text: str, schema: dict, instructions: str | None = None) -> dict:
        lines = [self._cells(ln) for ln in text.split("\n")]
        flat = [c for ln in lines for c in ln]
        missing = [r for r in self.required if not any(lab == r for _, lab, _ in flat)]
        if missing:
            raise ValueError("required field missing: " + ", ".join(missing))
        response = self._fill(flat, schema)
        for name, spec in schema.items():
            if spec.get("type") != "array":
                continue
            item_props = spec["items"]["properties"]
            opens = [i for i, ln in enumerate(lines) if self.block_opener.match(ln[0][0])]
            ends = [i for i, ln in enumerate(lines) if any(lab == self.block_end
                                                           for _, lab, _ in ln)]
            items = []
            for k, o in enumerate(opens):
                next_open = opens[k + 1] if k + 1 < len(opens) else len(lines)
                next_end = next((e for e in ends if e > o), len(lines))
                block = lines[o:min(next_open, next_end)]
                item = self._fill([c for ln in block for c in ln], item_props)
                key = self.block_opener.match(block[0][0][0]).group(1)
                first_int = next(n for n, s in item_props.items() if s.get("type") == "integer")
                item[first_int] = {"value": int(key)}
                for sub, sub_spec in item_props.items():
                    if sub_spec.get("type") == "array":
                        sub_props = sub_spec["items"]["properties"]
                        item[sub] = [self._fill(ln, sub_props) for ln in block
                                     if ln[0][0] == self.item_cell]
                items.append(item)
            response[name] = items
        return response


class TextLayerRecognizer:
    """Reads files that carry text: plain text pages, or PDF text-showing operators.

    Image-only scans raise, which the parse job records as the file's error.
    Swap in an OCR or layout model with the same call signature for scans.
    """

    _PDF_TEXT = re.compile(rb"\((?:[^()\\]|\\.)*\)\s*Tj")

    def __call__(self, path: str, content: bytes) -> list[dict]:
        if not content:
            raise ValueError("empty file")
        if content.startswith(b"%PDF"):
            shown = [m.group(0)[1:].rsplit(b")", 1)[0] for m in self._PDF_TEXT.finditer(content)]
            if not shown:
                raise ValueError("no text layer; a recognition model is needed")
            text = "\n".join(s.decode("latin-1") for s in shown)
        else:
            raw = content[3:] if content.startswith(b"\xef\xbb\xbf") else content
            text = raw.decode("utf-8")
        out = []
        for page_no, page in enumerate(text.split("\f")):
            for line in page.split("\n"):
                line = line[:-1] if line.endswith("\r") else line
                if line.strip():
                    out.append({"type": "text", "content": line, "page": page_no})
        return out
