"""Digests of groups whose parts are streamed in order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def joined_sha256(rows: DataFrame, key: str, part: Column, separator: str) -> DataFrame:
    """(key, sha256): the lower-case SHA-256 of each group's parts joined by a
    separator, as UTF-8. Rows of a group must already lie together in order in
    one partition. SHA-256 has to read its input in order, so a group passes
    through one task, but only the running digest is held."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        between, group, running = separator.encode(), None, None
        for batch in batches:
            done = []
            for value, text in zip(batch[key].to_pylist(), batch["part"].to_pylist()):
                if running is not None and value == group:
                    running.update(between)
                else:
                    if running is not None:
                        done.append((group, running.hexdigest()))
                    group, running = value, hashlib.sha256()
                running.update(text.encode())
            yield _rows(done, batch.schema.field(key).type)
        if running is not None:
            yield _rows([(group, running.hexdigest())], kind)

    def _rows(done: list[tuple], type_: pa.DataType) -> pa.RecordBatch:
        nonlocal kind
        kind = type_
        values, digests = zip(*done) if done else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(values, type_), pa.array(digests, pa.string())], names=[key, "sha256"])

    kind = None
    return rows.select(key, part.alias("part")).mapInArrow(digest, f"{key} {rows.schema[key].dataType.simpleString()}, sha256 string")
