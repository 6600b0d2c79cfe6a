"""Helpers that the text operators share: words, row keys and functions over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()

#: Words of lower-cased text: runs of ASCII digits, a-z and every character beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Runs of anything but ASCII white space.
TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "array<bigint>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, UPPER, LOWER)


def words_of(text: bytes | None) -> list[bytes]:
    """Words (see ``WORD_PATTERN``) of a UTF-8 text after lower-casing A-Z; none for NULL."""
    return (text or b"").translate(_WORD_BYTES).split()


def row_key(*columns: Column) -> Column:
    """A digest of some columns: rows share it only if they agree in all of them, NULLs included."""
    parts = [F.coalesce(F.concat(F.length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.md5(F.concat(*parts))


def text_function(compute: Callable[[bytes | None], tuple], fields: Mapping[str, str]) -> Callable[[Column], Column]:
    """A column function that applies ``compute`` to each whole text (UTF-8 bytes or None).

    ``compute`` returns a tuple with a value for each of ``fields`` (name to SQL
    type); the result is a struct.  Only the text travels to Python, in Arrow batches.
    """
    names = list(fields)
    kinds = [_ARROW_TYPES[fields[n]] for n in names]

    def over_batch(texts: pa.Array) -> pa.Array:
        rows = [compute(t.as_py()) for t in texts]
        columns = zip(*rows) if rows else [[] for _ in names]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    udf = F.arrow_udf(over_batch, ", ".join(f"{n} {fields[n]}" for n in names))
    return lambda text: udf(text.cast("binary"))


def with_fields(df: DataFrame, struct: Column, names: Mapping[str, str] | list[str]) -> DataFrame:
    """Add a struct's fields as columns; columns of ``df`` with those names are replaced."""
    held = "__fields"
    while held in df.columns:
        held += "_"
    return df.withColumn(held, struct).withColumns({n: F.col(f"{held}.{n}") for n in names}).drop(held)
