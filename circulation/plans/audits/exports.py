"""Pre-load data quality audits for branch exports. Malformed lines are skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from circulation.functions.conversions import to_date, to_money, to_time
from circulation.functions.rules import any_of
from circulation.operators.constraints import check_not_null, check_primary_key
from circulation.operators.rows import explode_cases, union_all
from circulation.schema import DATE, MONEY, SMALL_MONEY, STORED_TABLES, TIME, Table
from circulation.sources.dumps import parse_lines
from circulation.sources.scratch import materialise
from circulation.sources.tables import load_table

# Maps each audited type to the output column for its converted value.
_VALUE_COLUMN_BY_TYPE = {
    DATE: "date_value",
    TIME: "time_value",
    MONEY: "money_value",
    SMALL_MONEY: "money_value",
}
_CONVERTERS = {"date_value": to_date, "time_value": to_time, "money_value": to_money}


def find_primary_key_violations(dump: DataFrame) -> DataFrame:
    """Return lines whose primary key is missing, non-numeric or duplicated within their table."""
    keys = union_all(
        parse_lines(dump, table, table.fields[:1])
        .filter("well_formed")
        .select("seq", "target_table", col(table.key).alias("key_text"))
        for table in STORED_TABLES.values()
    )
    return check_primary_key(materialise(keys), "key_text", within=["target_table"])


def find_not_null_violations(dump: DataFrame) -> DataFrame:
    """Return one row for each required column that is missing or null in a line."""

    def check_required_fields(table: Table) -> DataFrame:
        required = [field for field in table.fields if field.required]
        lines = parse_lines(dump, table, required).filter("well_formed")
        return check_not_null(
            lines, [field.name for field in required], ["seq", "target_table"]
        )

    return union_all(map(check_required_fields, STORED_TABLES.values()))


def coerce_types(dump: DataFrame) -> DataFrame:
    """Return the raw text and, if valid, the converted value of each date, time and money field."""

    def unpivot_raw_values(table: Table) -> DataFrame:
        fields = [
            field for field in table.fields if field.type in _VALUE_COLUMN_BY_TYPE
        ]
        cases = [
            (
                isnotnull(f.name),
                {
                    "column_name": f.name,
                    "raw_text": col(f.name),
                    "shown_as": _VALUE_COLUMN_BY_TYPE[f.type],
                },
            )
            for f in fields
        ]
        return explode_cases(parse_lines(dump, table, fields), ["seq"], cases)

    values = {
        name: when(col("shown_as") == name, convert(col("raw_text")))
        for name, convert in _CONVERTERS.items()
    }
    is_converted = any_of(isnotnull(name) for name in values)
    return (
        union_all(map(unpivot_raw_values, STORED_TABLES.values()))
        .withColumns(values)
        .select(
            "seq", "column_name", "raw_text", is_converted.alias("converted"), *values
        )
    )


def run_check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Audit the export for missing, invalid or duplicate primary keys in all five tables."""
    return find_primary_key_violations(load_table(spark, root, "branch_dump"))


def run_check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Audit the export for missing or null values in required columns."""
    return find_not_null_violations(load_table(spark, root, "branch_dump"))


def run_coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """Convert the export's dates, times and amounts from text, and flag conversion failures."""
    return coerce_types(load_table(spark, root, "branch_dump"))
