"""Hash and verify passwords in bulk. These jobs never output plaintext passwords."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from circulation.functions.credentials import (
    format_guid,
    to_hex,
    new_guid,
    password_digest,
)
from circulation.operators.joins import skew_join
from circulation.sources.folders import Folder
from circulation.sources.outputs import publish
from circulation.sources.tables import load_table, load_tables


def hash_credentials(
    df: DataFrame,
    password_col: str = "plain_password",
    salt: Column | str | None = None,
) -> DataFrame:
    """Replace `password_col` with `password_hash` and the `salt` used to compute it.

    If `salt` is omitted, each row gets a random one. That result is nondeterministic, so write
    it out before reusing it.
    """
    salted = df.withColumn("salt", new_guid() if salt is None else format_guid(salt))
    return salted.withColumn(
        "password_hash", password_digest(password_col, "salt")
    ).drop(password_col)


def verify_passwords(attempts: DataFrame, members: DataFrame) -> DataFrame:
    """Compare each submitted `plain_password` with the stored hash for its `member_id`.

    The `verdict` is 'no_member', 'no_salt', 'same' or 'different'.
    """
    submitted = attempts.filter(isnotnull("plain_password"))
    stored = members.select(
        "member_id", "salt", "password_hash", lit(True).alias("is_member")
    )
    verdict = (
        when(isnull("is_member"), "no_member")
        .when(isnull("salt"), "no_salt")
        .when(password_digest("plain_password", "salt") == col("password_hash"), "same")
        .otherwise("different")
    )
    return skew_join(submitted, stored, "member_id", "left").select(
        "seq", "member_id", verdict.alias("verdict")
    )


def _format_credentials(hashed: DataFrame) -> DataFrame:
    return hashed.select("seq", "salt", to_hex("password_hash").alias("password_hash"))


def run_hash_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Hash the password of each membership request with its supplied salt."""
    return _format_credentials(
        hash_credentials(load_table(spark, root, "member_requests"), salt="salt")
    )


def run_issue_salts(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Hash the password of each membership request with a new random salt.

    Publishes `credentials` as `out/issued_salts`, persisting the salts so they are not regenerated.
    """
    requests = load_table(spark, root, "member_requests")

    def write(folder: Folder) -> None:
        passwords = requests.filter(isnotnull("plain_password")).select(
            "seq", "plain_password"
        )
        folder.write("credentials", hash_credentials(passwords))

    output = publish(spark, out, "issued_salts", write, root, ["member_requests"])
    return _format_credentials(output.read("credentials"))


def run_verify_passwords(spark: SparkSession, root: str) -> DataFrame:
    """Check whether each password change matches the member's stored password."""
    return verify_passwords(*load_tables(spark, root, "member_patches", "members"))
