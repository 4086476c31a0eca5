"""Bulk export code that runs in Python workers to stream documents too large to fit in memory.

Spark's built-in writers emit a newline after every row, so these files are written through Arrow file systems.
This module has no other imports from the library and is shipped with the tasks that use it.
"""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem

_CHUNK_CHARS = 1 << 20


class _Value(NamedTuple):
    id: str
    type: str
    action: str
    field: str
    key: str
    text: str
    copies: int


def write(
    folder_uri: str, groups: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one file per document and yield the file count. A document's values must be sorted by field and key.

    File names derive from document IDs and files are moved into place only when complete, so task retries are safe.
    """
    file_system, folder = FileSystem.from_uri(folder_uri)
    values = (
        _Value(*row)
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    n_files = 0
    for (doc_id, doc_type, action), doc_values in groupby(
        values, lambda value: value[:3]
    ):
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_CHUNK_CHARS
        ) as stream:
            stream.write(
                f'{action}\n{{"id":{_to_json_string(doc_id)},"type":{_to_json_string(doc_type)}'.encode()
            )
            for chunk in _fields(
                (value for value in doc_values if value.copies), groups
            ):
                stream.write(chunk.encode())
            stream.write(b"}\n")
        file_system.move(
            temp_path,
            f"{folder}/part-{hashlib.sha256(doc_id.encode()).hexdigest()}.txt",
        )
        n_files += 1
    yield pa.record_batch({"n": [n_files]})


def _to_json_string(text: str) -> str:
    return json.dumps(text, ensure_ascii=False)


def _fields(values: Iterable[_Value], groups: Sequence[str]) -> Iterator[str]:
    missing_fields = {"features": "{}"} | dict.fromkeys(groups, "[]")
    for field, field_values in groupby(values, lambda value: value.field):
        del missing_fields[field]
        yield f',"{field}":'
        yield from (
            _iter_json_object(field_values)
            if field == "features"
            else _iter_json_array(field_values)
        )
    yield from (f',"{field}":{default}' for field, default in missing_fields.items())


def _iter_json_object(values: Iterable[_Value]) -> Iterator[str]:
    for index, (key, key_values) in enumerate(groupby(values, lambda value: value.key)):
        yield f"{',' if index else '{'}{_to_json_string(key)}:"
        yield from _iter_json_array(key_values)
    yield "}"


def _iter_json_array(values: Iterable[_Value]) -> Iterator[str]:
    for index, value in enumerate(values):
        text = _to_json_string(value.text)
        yield f"{',' if index else '['}{text}"
        copies_per_chunk = _CHUNK_CHARS // len(text) + 1
        for n_emitted in range(1, value.copies, copies_per_chunk):
            yield f",{text}" * min(copies_per_chunk, value.copies - n_emitted)
    yield "]"
