"""Pseudonyms and deterministic pseudorandom values derived from a secret.

Unlike ``rand()``, a value derived from a secret and a row key is stable across task retries and
repartitioning. It can't be predicted without the secret.
"""

import hashlib
import secrets

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, log, sha2, substring, when

# Secrets appear in query plans only in this format, so one redaction rule covers them all.
KEY_PATTERN = "key:[0-9a-f]{32}"

_UNIFORM_HEX_DIGITS = 13


def new_secret() -> str:
    """Generate a cryptographically secure random secret."""
    return secrets.token_hex(32)


def keyed_hash(secret: str, *cols: Column) -> Column:
    """Return the SHA-256 hash of the columns, keyed by the secret, as 64 hex digits."""
    if not secret:
        raise ValueError("The secret must not be empty")
    key = "key:" + hashlib.sha256(secret.encode()).hexdigest()[:32]
    return sha2(concat_ws("|", lit(key), *(col.cast("string") for col in cols)), 256)


def keyed_sign(secret: str, *cols: Column) -> Column:
    """Return -1 or +1 with equal probability."""
    return when(keyed_hash(secret, *cols) < "8", -1).otherwise(1)


def keyed_uniform(secret: str, *cols: Column) -> Column:
    """Return a uniformly distributed value in the open interval (0, 1)."""
    hex_prefix = substring(keyed_hash(secret, *cols), 1, _UNIFORM_HEX_DIGITS)
    return (conv(hex_prefix, 16, 10).cast("long") + 0.5) / 16**_UNIFORM_HEX_DIGITS


def keyed_laplace(secret: str, scale: float, *cols: Column) -> Column:
    """Return zero-mean Laplace noise, sampled as the difference of two exponential variables."""
    u1, u2 = (keyed_uniform(secret, lit(salt), *cols) for salt in ("up", "down"))
    return scale * log(u1 / u2)
