"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def in_pieces(texts: list[bytes], size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Cut a batch into lists of about ``size`` bytes, so that work arrays stay small."""
    piece, held = [], 0
    for text in texts:
        piece.append(text)
        held += len(text)
        if held > size:
            yield piece
            piece, held = [], 0
    yield piece


def bucket(column: str, parts: int) -> Column:
    """A fixed share of the rows: crc32 of the column's text, modulo ``parts``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def all_columns(df: DataFrame) -> list[Column]:
    """Every column of ``df``, whatever its name."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
