"""Desk queries that return one row per member."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, year

from circulation.functions.credentials import format_guid, to_hex, new_guid, sha512
from circulation.functions.text import folded
from circulation.sources.folders import Folder
from circulation.sources.outputs import publish
from circulation.sources.tables import load_table


def run_contact_list(spark: SparkSession, root: str) -> DataFrame:
    """List every member's contact details, without reading their credentials."""
    return load_table(spark, root, "members").select(
        "member_id", col("last_name").alias("surname"), "email", "telephone"
    )


def run_member_names(spark: SparkSession, root: str) -> DataFrame:
    """Return each member's short name and long name (null if they have no middle name)."""
    space = lit(" ")
    return load_table(spark, root, "members").select(
        "member_id",
        concat("first_name", space, "last_name").alias("short_name"),
        concat("first_name", space, "middle_name", space, "last_name").alias(
            "long_name"
        ),
    )


def run_membership_years(spark: SparkSession, root: str) -> DataFrame:
    """Return the year each member joined and, if applicable, the year they left."""
    return load_table(spark, root, "members").select(
        "member_id",
        year("date_joined").alias("year_joined"),
        year("date_left").alias("year_left"),
    )


def run_email_digests(spark: SparkSession, root: str) -> DataFrame:
    """Hash each email so that two branches can compare lists without exchanging addresses."""
    digest = to_hex(sha512(folded("email"))).alias("email_digest")
    return load_table(spark, root, "members").select("member_id", digest)


def run_canonical_salts(spark: SparkSession, root: str) -> DataFrame:
    """Return each member's canonical salt, as used for hashing, and if the stored value matches."""
    canonical_salt = format_guid("salt")
    return load_table(spark, root, "members").select(
        "member_id",
        canonical_salt.alias("salt"),
        (canonical_salt == col("salt")).alias("is_canonical"),
    )


def run_card_numbers(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Generate a random GUID for each member's library card.

    Publishes `card_numbers` to `out/cards`, so the numbers stay stable once generated.
    """
    members = load_table(spark, root, "members")

    def write_outputs(folder: Folder) -> None:
        folder.write(
            "card_numbers", members.select("member_id", new_guid().alias("card_number"))
        )

    return publish(spark, out, "cards", write_outputs, root=root).read("card_numbers")
