"""Table schemas: columns, data types and constraints.

Parquet enforces none of these constraints. Audits report the rows that violate them, and the jobs
that insert rows reject such rows; both use the definitions in this module.
"""

from dataclasses import dataclass
from decimal import Decimal

ID = "bigint"
TEXT = "string"
DATE = "date"
TIME = "timestamp_ntz"
DIGEST = "binary"
SMALL_MONEY = "decimal(10,4)"
MONEY = "decimal(19,4)"
MONEY_TOTAL = "decimal(38,4)"

# The minimum and maximum value allowed for each money type.
MONEY_RANGES = {
    SMALL_MONEY: (Decimal("-214748.3648"), Decimal("214748.3647")),
    MONEY: (Decimal("-922337203685477.5808"), Decimal("922337203685477.5807")),
}
DIGEST_BYTES = 64


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    `width` is the maximum string length in UTF-16 code units. `unique` values are compared ignoring
    case and trailing spaces, and nulls never conflict. `parent` is the table referenced by a
    foreign key.
    """

    name: str
    type: str
    width: int | None = None
    required: bool = False
    unique: bool = False
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table schema whose first field is the primary key.

    The files of a `sparse` table may omit optional columns.
    """

    name: str
    fields: tuple[Field, ...]
    sparse: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def unique_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.unique]

    @property
    def parents(self) -> dict[str, str]:
        """The parent table of each foreign key column."""
        return {field.name: field.parent for field in self.fields if field.parent}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


_SEQ = Field("seq", ID, required=True)
_BATCH = Field("batch_id", ID, required=True)
_USERNAME = Field("username", TEXT, 40, required=True, unique=True)
_PASSWORD = Field("plain_password", TEXT, 50, required=True)
_SALT = Field("salt", TEXT, 36)
_PERSON_FIELDS = (
    Field("first_name", TEXT, 30, required=True),
    Field("middle_name", TEXT, 30),
    Field("last_name", TEXT, 30, required=True),
    Field("address_1", TEXT, 50, required=True),
    Field("address_2", TEXT, 50),
    Field("city", TEXT, 50),
    Field("postcode", TEXT, 10, required=True),
    Field("dob", DATE, required=True),
    Field("email", TEXT, 100, unique=True),
    Field("telephone", TEXT, 20),
    Field("date_joined", DATE, required=True),
    Field("date_left", DATE),
)


def _make_optional(*fields: Field) -> tuple[Field, ...]:
    return tuple(Field(field.name, field.type, field.width) for field in fields)


MEMBERS = Table(
    "members",
    (
        Field("member_id", ID, required=True),
        _USERNAME,
        Field("password_hash", DIGEST, required=True),
        _SALT,
        *_PERSON_FIELDS,
    ),
)
CATALOGUE = Table(
    "catalogue",
    (
        Field("item_id", ID, required=True),
        Field("item_title", TEXT, 100, required=True),
        Field("item_type", TEXT, 30, required=True),
        Field("author", TEXT, 100, required=True),
        Field("year_of_publication", DATE, required=True),
        Field("date_added", DATE, required=True),
        Field("current_status", TEXT, 30, required=True),
        Field("date_lost_or_removed", DATE),
        Field("isbn_no", TEXT, 50, unique=True),
    ),
)
LOANS = Table(
    "loans",
    (
        Field("loan_id", ID, required=True),
        Field("member_id", ID, required=True, parent="members"),
        Field("item_id", ID, required=True, parent="catalogue"),
        Field("loan_date", DATE, required=True),
        Field("loan_due_date", DATE),
        Field("loan_return_date", DATE),
    ),
)
OVERDUE_FINES = Table(
    "overdue_fines",
    (
        Field("fine_id", ID, required=True),
        Field("member_id", ID, required=True, parent="members"),
        Field("total_overdue_fine", SMALL_MONEY, required=True),
        Field("fines_paid", SMALL_MONEY, required=True),
        Field("fines_outstanding", SMALL_MONEY, required=True),
    ),
)
REPAYMENTS = Table(
    "repayments",
    (
        Field("repayment_id", ID, required=True),
        Field("fine_id", ID, required=True, parent="overdue_fines"),
        Field("repayment_date", TIME, required=True),
        Field("amount_repaid", MONEY, required=True),
        Field("repayment_method", TEXT, 10, required=True),
    ),
)

# Raw inputs. `seq` is the order in which their rows were issued. Returns, changes, intake,
# searches and desk entries may arrive late or duplicated; rows with the same `seq` are identical.
MEMBER_REQUESTS = Table(
    "member_requests", (_SEQ, _USERNAME, _PASSWORD, _SALT, *_PERSON_FIELDS), sparse=True
)
MEMBER_PATCHES = Table(
    "member_patches",
    (
        _SEQ,
        Field("patched_at", TIME),
        Field("member_id", ID),
        *_make_optional(_USERNAME, _PASSWORD, *_PERSON_FIELDS),
    ),
    sparse=True,
)
LOAN_RETURNS = Table(
    "loan_returns",
    (
        _SEQ,
        Field("scanned_at", TIME, required=True),
        Field("item_id", ID),
        Field("loan_id", ID),
        Field("loan_return_date", DATE),
    ),
)
LOAN_CHANGES = Table(
    "loan_changes", (_SEQ, Field("changed_at", TIME, required=True), *LOANS.fields)
)
LOAN_INTAKE = Table(
    "loan_intake",
    (
        _SEQ,
        _BATCH,
        Field("member_id", ID),
        Field("item_id", ID),
        Field("loan_date", TEXT),
        Field("loan_due_date", TEXT),
        Field("loan_return_date", TEXT),
    ),
)
TITLE_SEARCHES = Table(
    "title_searches",
    (
        _SEQ,
        Field("searched_at", TIME, required=True),
        Field("member_id", ID),
        Field("search_term", TEXT),
    ),
)
BRANCH_DUMP = Table(
    "branch_dump", (_SEQ, _BATCH, Field("target_table", TEXT), Field("payload", TEXT))
)
DESK_JOURNAL = Table(
    "desk_journal",
    (
        _SEQ,
        _BATCH,
        Field("entered_at", TIME, required=True),
        Field("entry_kind", TEXT),
        Field("member_id", ID),
        Field("item_id", ID),
        Field("fine_id", ID),
        Field("amount", MONEY),
        Field("repayment_method", TEXT),
    ),
)

# In dependency order: parent tables come before their children.
STORED_TABLES = {
    table.name: table
    for table in (MEMBERS, CATALOGUE, LOANS, OVERDUE_FINES, REPAYMENTS)
}
INPUT_TABLES = {
    table.name: table
    for table in (
        MEMBER_REQUESTS,
        MEMBER_PATCHES,
        LOAN_RETURNS,
        LOAN_CHANGES,
        LOAN_INTAKE,
        TITLE_SEARCHES,
        BRANCH_DUMP,
        DESK_JOURNAL,
    )
}
TABLES = STORED_TABLES | INPUT_TABLES
