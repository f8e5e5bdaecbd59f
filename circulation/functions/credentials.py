"""Salts and password digests.

Stored hashes use a single round of salted SHA-512, so that scheme is retained to verify them. It
is fast and therefore vulnerable to brute-force attacks: treat every table of hashes as a secret.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, encode, lower, sha2, unhex, upper, uuid


def sha512(text: Column | str) -> Column:
    """Return the 64-byte SHA-512 digest of the UTF-16LE encoded text."""
    return unhex(sha2(encode(text, "UTF-16LE"), 512))


def format_guid(guid: Column | str) -> Column:
    """Normalise a GUID to its canonical uppercase format."""
    return upper(guid)


def new_guid() -> Column:
    """Generate a random GUID per row. Write the rows before reuse, as recomputing may change it."""
    return format_guid(uuid())


def password_digest(password: Column | str, salt: Column | str) -> Column:
    """Hash the password with the salt appended. Return null if either is null."""
    return sha512(concat(password, format_guid(salt)))


def to_hex(digest: Column | str) -> Column:
    return lower(F.hex(digest))
