"""Keys that stand for users without telling who they are."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 64


def keyed_digest(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text under a secret, in lower-case hexadecimal; NULL stays NULL.

    The secret itself isn't part of the plan, but two blocks made from it are, and whoever has
    those can compute keys. Treat plans and event logs of such a job as secret too.
    """
    if not secret:
        raise ValueError("without a secret, anyone could find the users by trying all ids")
    key = secret.encode("utf-8")
    if len(key) > BLOCK:
        key = hashlib.sha256(key).digest()
    inner, outer = (F.lit(bytearray(b ^ pad for b in key.ljust(BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    first = F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))
    return F.sha2(F.concat(outer, first), 256)


def pseudonymised(rows: DataFrame, secret: str, leave_out: tuple[str, ...] = ("review_text",)) -> DataFrame:
    """Rows with ``user_key`` in place of ``user_id``, and without columns in which people may name themselves."""
    kept = [c for c in rows.columns if c not in leave_out]
    return rows.select(*(keyed_digest(F.col(c), secret).alias("user_key") if c == "user_id" else c for c in kept))
