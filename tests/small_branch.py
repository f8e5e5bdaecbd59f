"""A 42-row branch dataset, small enough to verify every result by hand. Members are fictional."""

from tests.support import item, member

_JOIN_DATES = (
    "2019-02-12 2021-05-08 2020-01-01 2023-01-01 2021-06-17 2020-03-14 2021-08-01 2022-09-18 "
    "2019-05-17 2021-08-07 2022-12-21 2023-02-21 2022-03-17 2021-12-19 2023-04-04"
).split()
_LEAVE_DATES = {3: "2023-03-12", 6: "2023-01-09", 7: "2023-02-13", 11: "2023-01-29"}

# (title, type, publication year, status). Item 9 has an author name in its type field.
_ITEMS = [
    ("All About Pineapples", "Book", 2004, "On Loan"),
    ("The Good Dog", "Book", 2005, "Overdue"),
    ("Principles of Programming", "DVD", 2011, "On Loan"),
    ("The CookBook", "Book", 2012, "Available"),
    ("Music and Soul", "Other Media", 2015, "Available"),
    ("The Three Wise Friends", "Journal", 2017, "Overdue"),
    ("Thats the Way its Done", "Journal", 2020, "Lost/Removed"),
    ("Hello World", "Journal", 2009, "Overdue"),
    ("Amazing World of Kitty", "An Author", 2013, "Overdue"),
    ("Snail Farming", "Journal", 2020, "On Loan"),
]

SMALL_BRANCH = {
    "members": [
        member(
            member_id, date_joined=date_joined, date_left=_LEAVE_DATES.get(member_id)
        )
        for member_id, date_joined in enumerate(_JOIN_DATES, 1)
    ],
    "catalogue": [
        item(
            item_id,
            item_title=title,
            item_type=item_type,
            year_of_publication=f"{year}-01-01",
            current_status=status,
            isbn_no=f"isbn-{item_id}" if item_type == "Book" else None,
        )
        for item_id, (title, item_type, year, status) in enumerate(_ITEMS, 1)
    ],
    "loans": [
        (1, 2, 1, "2023-01-05", "2023-05-28", None),
        (2, 1, 2, "2023-02-06", "2023-04-12", None),
        (3, 14, 3, "2023-04-02", "2023-05-24", None),
        (4, 12, 6, "2023-03-01", "2023-04-17", None),
        (5, 7, 4, "2023-02-01", "2023-02-13", "2023-02-13"),
        (6, 3, 5, "2023-01-12", "2023-03-01", "2023-03-01"),
        (7, 8, 8, "2023-02-27", "2023-03-27", None),
        (8, 5, 9, "2023-02-19", "2023-03-19", None),
        (9, 4, 7, "2023-02-24", "2023-03-01", "2023-03-04"),
    ],
    "overdue_fines": [
        (1, 1, "0.7", "0", "0.7"),
        (2, 12, "0.2", "0", "0.2"),
        (3, 8, "2.3", "1.3", "1.0"),
        (4, 5, "3.1", "2.0", "1.1"),
        (5, 4, "0.2", "0.2", "0"),
    ],
    "repayments": [
        (1, 3, "2023-04-13 11:00", "1.3", "Card"),
        (2, 4, "2023-03-27 10:00", "2.0", "Cash"),
        (3, 5, "2023-03-04 13:00", "0.2", "Card"),
    ],
}
