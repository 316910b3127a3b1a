"""Nested charge documents held as text: strict parsing, and how their fields differ from the expected ones."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeyard.schemas import DOCUMENT

CONTENT = T.StructType([field for field in DOCUMENT.fields if field.name != "file_path"])
BYTE_ORDER_MARK = "﻿"


def is_one_object(content: Column) -> Column:
    """Whether a text is one complete JSON object and nothing else.

    Spark's parser stops after the first value. Text after it can close one bracket put around the whole, but not both a
    square and a curly one.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), content, F.lit("]"))).isNotNull()
    nested = F.try_parse_json(F.concat(F.lit('{"all":'), content, F.lit("}"))).isNotNull()
    return F.coalesce(F.regexp_like(content, F.lit(r"^\s*\{")) & listed & nested, F.lit(False))


def parse_documents(files: DataFrame) -> DataFrame:
    """``file_path`` and the ``document`` in ``content``; NULL where that isn't one complete JSON object.

    Fields that a document leaves out are NULL. A document is one value, parsed by one task.
    """
    content = F.regexp_replace("content", f"^{BYTE_ORDER_MARK}", "")
    parsed = files.select("file_path", content.alias("content"))
    return parsed.select("file_path", F.when(is_one_object(F.col("content")), F.from_json("content", CONTENT)).alias("document"))


def expected_fields(schema: T.DataType = CONTENT, path: str = "") -> dict[str, str]:
    """Path and JSON type of every field of ``schema``: names joined by dots, and ``[]`` for a list's elements."""
    if isinstance(schema, T.StructType):
        found = {path: "object"} if path else {}
        for field in schema.fields:
            found |= expected_fields(field.dataType, f"{path}.{field.name}" if path else field.name)
        return found
    if isinstance(schema, T.ArrayType):
        return {path: "list"} | expected_fields(schema.elementType, f"{path}[]")
    return {path: {"string": "string", "boolean": "boolean"}.get(schema.typeName(), "number")}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


JSON_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "list"}


def field_types(content: str | None) -> dict[str, dict[str, int]] | None:
    """How many values of each type every field of a JSON object has; None if the text isn't one complete object."""
    try:
        document = json.loads((content or "").removeprefix(BYTE_ORDER_MARK), parse_constant=_refuse, parse_int=float)
    except (ValueError, RecursionError):
        return None
    if not isinstance(document, dict):
        return None
    found: dict[str, dict[str, int]] = defaultdict(lambda: defaultdict(int))
    waiting = [("", document)]
    while waiting:
        path, value = waiting.pop()
        if path:
            types = found[path]
            if value is None:
                continue
            types[JSON_TYPES[type(value)]] += 1
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}" if path else name, inner) for name, inner in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", inner) for inner in value]
    return found


def document_fields(files: DataFrame) -> DataFrame:
    """One row per file and field that it holds or should hold: ``field``, ``status``, ``n_values`` and their ``types``.

    ``status`` is ``missing``, ``unknown``, ``retyped`` or ``ok``. A text that isn't one complete JSON object gives one row
    without a field, ``unreadable``. ``n_values`` leaves out nulls, which have no type either.
    """
    expected = expected_fields()
    schema = pa.schema([("file_path", pa.string()), ("field", pa.string()), ("status", pa.string()), ("n_values", pa.int64()), ("types", pa.list_(pa.string()))])

    def report(path: str, content: str | None) -> Iterator[tuple]:
        found = field_types(content)
        if found is None:
            yield path, None, "unreadable", 0, []
            return
        for field in sorted(expected.keys() | found.keys()):
            types = found.get(field, {})
            if field not in expected:
                status = "unknown"
            elif field not in found:
                status = "missing"
            else:
                status = "retyped" if types.keys() - {expected[field]} else "ok"
            yield path, field, status, sum(types.values()), sorted(types)

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                columns = zip(*report(batch.column(0)[i].as_py(), batch.column(1)[i].as_py()), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return files.select("file_path", "content").mapInArrow(reported, "file_path string, field string, status string, n_values long, types array<string>")
