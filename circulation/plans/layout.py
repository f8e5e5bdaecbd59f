"""Cluster a stored table on disk to enable Parquet data skipping."""

from pyspark.sql import DataFrame, SparkSession

from circulation.schema import STORED_TABLES
from circulation.sources.folders import Folder
from circulation.sources.outputs import publish
from circulation.sources.tables import load_table

# The column of each table that jobs filter on most often.
CLUSTER_COLUMNS = {
    "members": "date_joined",
    "catalogue": "date_added",
    "loans": "loan_date",
    "overdue_fines": "member_id",
    "repayments": "repayment_date",
}


def run_cluster_table(
    spark: SparkSession, root: str, out: str | None = None, table: str = "loans"
) -> DataFrame:
    """Rewrite and return a table, sorted so that filters on its cluster column skip most files.

    Sorting by date puts a single day's loans, the loans now due and most open loans in a few files
    each. The primary key is the secondary sort column, so a skewed date is split across tasks.
    Publishes the table as `out/clustered_TABLE`.
    """

    def write(folder: Folder) -> None:
        df = load_table(spark, root, table)
        folder.write(
            table, df.orderBy(CLUSTER_COLUMNS[table], STORED_TABLES[table].key)
        )

    return publish(spark, out, f"clustered_{table}", write, root=root).read(table)
