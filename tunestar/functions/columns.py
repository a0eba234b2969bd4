"""Strict casts, labels and other per-row column expressions."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_int(text: Column) -> Column:
    """Decimal integer text as a 32-bit int; NULL for '', other text or out of range.

    Stricter than a cast, which would accept outer spaces; the session's ANSI setting does
    not matter because ``try_cast`` never raises.
    """
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def as_float32(x: Column) -> Column:
    """Nearest 4-byte float."""
    return x.cast("float")


def label(first: Column, sep: str, second: Column) -> Column:
    """``first || sep || second``; NULL when either part is NULL (unlike ``concat_ws``)."""
    return F.concat(first, F.lit(sep), second)


def utc_date_from_path(path: Column) -> Column:
    """The yyyy-mm-dd date written in a delivered file's name."""
    text = F.regexp_extract(path, r"(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text != "", text.cast("date"))


def run_uuid(*position: Column, nonce: str | None = None) -> Column:
    """A random-looking version-4 UUID per row, fixed within one run.

    It is a SHA-256 of a random per-run nonce and the row's delivery position, so a new
    run gives new ids, while a task re-run after a lost executor gives the same id again
    (``uuid()`` would not, which makes a half-written output impossible to repair).
    """
    nonce = nonce or uuid.uuid4().hex
    parts = [F.lit(nonce)] + [p.cast("string") for p in position]
    h = F.sha2(F.concat_ws("/", *parts), 256)
    variant = F.lower(F.hex(F.pmod(F.conv(F.substring(h, 17, 1), 16, 10).cast("int"), F.lit(4)) + 8))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))
