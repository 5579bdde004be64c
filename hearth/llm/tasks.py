"""Helpers for functions that run in Python workers: models and batches of texts."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

from pyspark import SparkContext, cloudpickle
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters handled at once: bounds a worker's memory whatever the batch size.
SLICE_CHARS = 2_000_000


def slices(texts: Sequence[str], limit: int = SLICE_CHARS) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of at most ``limit`` characters each; a
    longer text is a slice of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


class Shared:
    """A model sent to every executor once and loaded once per task. It travels as
    bytes that carry its classes, so executors need no installed copy of them."""

    def __init__(self, context: SparkContext, value: object):
        self._sent = context.broadcast(cloudpickle.dumps(value))
        self._value: object = None

    def __getstate__(self) -> dict:
        return {"_sent": self._sent, "_value": None}

    @property
    def value(self):
        if self._value is None:
            self._value = cloudpickle.loads(self._sent.value)
        return self._value


def extended(schema: StructType, columns: str) -> StructType:
    """``schema`` followed by ``columns``, written as in a table definition."""
    return StructType([*schema.fields, *StructType.fromDDL(columns).fields])
