"""Stored answers and second attempts, with a made-up model that notes every call."""

import json
import os
from collections import Counter

import pytest

from formfold.plans import extracting
from formfold.sources import versions

CHUNKS = "path string, ro_number string, ro_content string"


class NotingModel:
    """Reads the text as a vehicle number, fails on texts with 'bad', and notes its calls."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        def model(text, schema, instructions):
            with open(f"{self.folder}/{os.getpid()}", "a") as out:
                out.write(json.dumps([text, instructions]) + "\n")
            if text is None or "bad" in text:
                raise ValueError("unreadable")
            return {"vin": {"value": text.upper()}}
        return model

    def calls(self):
        return Counter(tuple(json.loads(line)) for name in os.listdir(self.folder)
                       for line in open(f"{self.folder}/{name}"))


@pytest.fixture
def model(tmp_path):
    os.mkdir(tmp_path / "calls")
    return NotingModel(str(tmp_path / "calls"))


def _read(rows):
    return {(r.path, r.ro_number): (json.loads(r.extracted).get("response") or {}).get("vin", {}).get("value")
            for r in rows}


def test_answers_are_asked_once(spark, scratch, model):
    rows = [("a", "1", "x"), ("b", "1", "x"), ("b", "2", "bad"), ("c", "3", ""), ("c", "4", None)]
    chunks = spark.createDataFrame(rows, CHUNKS)
    run = lambda df, how=None: extracting.extract_with_answers(
        df, f"{scratch}/answers", backend=model, instructions=how).collect()
    first = run(chunks.where("path < 'c'"))
    assert _read(first) == {("a", "1"): "X", ("b", "1"): "X", ("b", "2"): None}
    assert not any(r.reused for r in first) and model.calls() == {("x", None): 1, ("bad", None): 1}
    second = run(chunks.unionByName(spark.createDataFrame([("d", "9", "y")], CHUNKS)))
    assert {r.path: r.reused for r in second} == {"a": True, "b": True, "c": False, "d": False}
    assert len(second) == 6 and sum(model.calls().values()) == 4
    assert all(r.reused for r in run(chunks)) and sum(model.calls().values()) == 4
    assert not any(r.reused for r in run(chunks, "Look again.")) and sum(model.calls().values()) == 7
    assert run(chunks.limit(0)) == []


def test_a_broken_off_run_keeps_its_answers(spark, scratch, model, monkeypatch):
    chunks = spark.createDataFrame([("p", str(i), f"text {i}") for i in range(40)], CHUNKS)
    monkeypatch.setattr(extracting, "ANSWERS_PER_STEP", 10)
    extract, steps = extracting.extract_fields, []

    def breaks(*args):
        steps.append(1)
        if len(steps) == 3:
            raise RuntimeError("made up")
        return extract(*args)

    monkeypatch.setattr(extracting, "extract_fields", breaks)
    with pytest.raises(RuntimeError, match="made up"):
        extracting.extract_with_answers(chunks, f"{scratch}/answers", backend=model)
    kept = sum(model.calls().values())
    assert 0 < kept < 40
    rows = extracting.extract_with_answers(chunks, f"{scratch}/answers", backend=model).collect()
    assert sum(r.reused for r in rows) == kept and len(rows) == 40
    assert set(model.calls().values()) == {1} and len(model.calls()) == 40


def test_only_failures_are_tried_again(spark, scratch, model):
    chunks = spark.createDataFrame([("a", "1", "one"), ("a", "2", "two"), ("b", "1", "bad"), ("b", "3", "three")], CHUNKS)
    good, failed = '{"response": {"vin": {"value": "FIRST"}}}', '{"error_message": "late", "response": null}'
    stored = [("a", "1", good), ("a", "2", failed), ("b", "1", failed), ("b", "3", "{cut off")]
    extracting.store_extractions(spark.createDataFrame(stored, "path string, ro_number string, extracted string"), scratch)
    table = extracting.retry_failed(chunks, scratch, backend=model).collect()
    assert model.calls() == {("two", None): 1, ("bad", None): 1, ("three", None): 1}
    assert sorted((r.ro_number, r.path, r.attempts) for r in table) == [
        ("1", "a", 1), ("1", "b", 2), ("2", "a", 2), ("3", "b", 2)]
    assert _read(table) == {("a", "1"): "FIRST", ("a", "2"): "TWO", ("b", "1"): None, ("b", "3"): "THREE"}
    assert [r.extracted for r in table if r.path + r.ro_number == "b1"] == [failed]
    number = versions.current(spark, scratch).number
    again = extracting.retry_failed(chunks, scratch, backend=model).collect()
    assert sorted(again) == sorted(table) and sum(model.calls().values()) == 3
    assert versions.current(spark, scratch).number == number
