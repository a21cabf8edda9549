"""Digests of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from hookline.llm.common import bound_batches


def joined_sha256(parts: DataFrame, keys: list[str], order: str, separator: str) -> DataFrame:
    """``keys`` and ``sha256``: the digest of each key's ``text``s, joined in ``order``.

    Texts pass through the hash one by one, so a key may have any number of them.
    """
    bound_batches(parts.sparkSession)
    schema = parts.select(*keys).schema.add("sha256", "string")
    arrow, link = to_arrow_schema(schema), separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, text in zip(*(batch[c].to_pylist() for c in (*keys, "text"))):
                if key == now:
                    state.update(link)
                else:
                    if now is not None:
                        done.append((*now, state.hexdigest()))
                    now, state = key, hashlib.sha256()
                state.update(text.encode("utf-8", "surrogatepass"))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), arrow)], schema=arrow)
        if now is not None:
            last = (*now, state.hexdigest())
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(last, arrow)], schema=arrow)

    rows = parts.select(*keys, order, "text").repartition(*keys).sortWithinPartitions(*keys, order)
    return rows.mapInArrow(run, schema)
