"""Deterministic text hashes used as surrogate keys, row keys and ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablework.functions.columns import col_of, iso_seconds_text

NUL = "\u0000"


def text_parts(*parts: str | Column) -> list[Column]:
    """Each part as text with null rendered as "" (concat_ws would skip nulls)."""
    return [F.coalesce(col_of(p).cast("string"), F.lit("")) for p in parts]


def sha256_hex(*parts: str | Column, sep: str = NUL) -> Column:
    """Lowercase sha256 hex of the UTF-8 parts joined by ``sep``."""
    return F.sha2(F.concat_ws(sep, *text_parts(*parts)), 256)


def md5_hex(*parts: str | Column, sep: str = "||") -> Column:
    return F.md5(F.concat_ws(sep, *text_parts(*parts)))


def scd_surrogate_key(key: str | Column, valid_from: str | Column) -> Column:
    """Type-2 row id: sha256 of key, NUL, valid_from as YYYY-MM-DDTHH:MM:SS."""
    return sha256_hex(key, iso_seconds_text(valid_from))


def row_fingerprint(columns: Sequence[str]) -> Column:
    """128 bits that are equal for equal rows, nulls included, and differ for others.

    For comparing wide rows by key: a shuffle then moves 16 bytes a row instead of its values."""
    # a null leaves xxhash64 unchanged, so the places of nulls are hashed as well
    values = [*map(F.col, columns), *[F.isnull(c) for c in columns]]
    return F.struct(F.xxhash64(F.lit(1), *values).alias("a"), F.xxhash64(F.lit(2), *values).alias("b"))


def template_key(template: str, df_columns: list[str]) -> Column:
    """Render a ``{col}`` template per row (missing or null columns as "") and hash it.

    Used by sinks to remember which rows were already sent.
    """
    import re

    pieces: list[Column] = []
    pos = 0
    for m in re.finditer(r"\{([^{}]+)\}", template):
        if m.start() > pos:
            pieces.append(F.lit(template[pos:m.start()]))
        name = m.group(1)
        if name in df_columns:
            pieces.append(F.coalesce(F.col(name).cast("string"), F.lit("")))
        else:
            pieces.append(F.lit(""))
        pos = m.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    return F.sha2(F.concat(*pieces) if pieces else F.lit(""), 256)
