"""Table content checksums that are independent of row order and file layout."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, xxhash64


def table_checksum(columns: list[str]) -> Column:
    """Return an aggregate expression for the exact sum of 64-bit row hashes, as a string.

    Spark's hash skips nulls, so each value is followed by its null flag; otherwise moving a value
    to an adjacent null column would not change the hash. Unlike XOR, a sum also detects a row
    inserted twice. The checksum detects accidental corruption, not tampering.
    """
    hash_inputs = [expr for column in columns for expr in (column, isnull(column))]
    hash_sum = F.sum(xxhash64(*hash_inputs).cast("decimal(28,0)"))
    return coalesce(hash_sum, lit(0)).cast("string")
