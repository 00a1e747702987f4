"""Pseudonymisation and masking of personal data, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salt prepended to a national id before hashing in the lake's Bronze tables.
LAKE_SALT = "lake-salt-5d81c2"
# Prefix that replaces all but the last four characters of an account.
ACCOUNT_MASK = "****"


def hash_national_id(national_id: Column, salt: str = LAKE_SALT) -> Column:
    """Lower-case hex SHA-256 of salt + id; null for a null id.

    ``concat`` (not ``concat_ws``) keeps a null id null instead of hashing the
    bare salt.
    """
    return F.sha2(F.concat(F.lit(salt), national_id), 256)


def mask_account(account: Column) -> Column:
    """``****`` and the last four characters (code points); null stays null."""
    return F.concat(F.lit(ACCOUNT_MASK), F.right(account, F.lit(4)))


def normalise_national_id(raw: Column) -> Column:
    """Strip white space and '-' from a typed id; null unless 13 ASCII digits remain."""
    cleaned = F.regexp_replace(raw, r"(?U)[\s\-]", "")
    return F.when(cleaned.rlike(r"^[0-9]{13}$"), cleaned)
