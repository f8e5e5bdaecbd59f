"""Generate a small random library dataset consisting mostly of edge cases.

Values are sampled from short lists of boundary cases, so ties, collisions and hot keys are
common. All names, passwords and malformed lines are synthetic.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.support import SALT, make_member_request, item, member, make_person

TITLES = [
    "The Garden of Rivers",
    "the garden of rivers  ",
    "The Garden of Riverss",
    "Gärden of OTHERS",
    "G🎵rden out of tune",
    "100% [a-c] back\\slash",
    "line\nbreak (the) *.+?",
    "ab",
    "",
    "the " * 30,
    "🎵" * 51,
]
TERMS = [
    None,
    "",
    " ",
    "the",
    " THE ",
    "garden",
    "g_rden%of",
    "%",
    "___",
    "_%_",
    "100%",
    "[a-c]",
]
TERMS += [
    "\\",
    "🎵",
    "ä",
    "(the) *.",
    "e_b",
    "garden of rivers",
    "nowhere",
    "%t%h%e%t%h%e%x",
]
TYPES = ["Book", "Book", "BOOK ", " Book", "DVD", "journal", "Other Media", "", "all"]
STATUSES = [
    "Available",
    "available  ",
    "On Loan",
    "OVERDUE ",
    "lost/removed",
    " Overdue",
]
BAD_EMAILS = ["", "@b.c", "a@.c", "a@b.", "a@b", "x" * 101 + "@b.c"]
DATE_TEXTS = ["2023-04-20", "2023- 4-2", "1998", " 2020-02-29", "0001-1-1"]
BAD_DATE_TEXTS = [
    None,
    "",
    "2023-02-29",
    "17/03/2022",
    "0000",
    "2023-04",
    "2023-04-20T1",
    "２０２３",
]
FINES = [
    "0",
    "0",
    "0.1",
    "2.5",
    "30",
    "-1",
    "214748.3647",
    "214748.3648",
    "-214748.3649",
]
PAYMENTS = ["0", "0.1", "0.1", "2.5", "-2.5", "300000", "922337203685477.5808"]

MEMBERS, ITEMS, LOANS = 40, 30, 300


class _RandomDataGenerator(Random):
    def one(self, *options):
        return self.choice(options)

    def rarely(self, edge_cases, default, probability=0.1):
        return self.choice(edge_cases) if self.random() < probability else default

    def mostly(self, value, null_probability=0.1):
        return self.rarely([None], value, null_probability)

    def key(self, max_id):
        """Return a skewed ID: 1 about a third of the time, and occasionally above `max_id`."""
        return self.rarely([1], self.randint(1, max_id + 2), 1 / 3)

    def day(self):
        days_back = self.one(
            -6, -5, 0, 1, 7, 8, 30, 31, 90, 91, 364, 365, 366, self.randrange(500)
        )
        return date(2023, 4, 19) - timedelta(days_back)

    def moment(self, *dates):
        minutes = self.one(0, 15, 30, 60, 90, 120, 150, 1425)
        offset = timedelta(minutes=minutes, microseconds=self.rarely([1], 0))
        return datetime.fromisoformat(self.choice(dates)) + offset

    def spelled(self, text):
        return self.rarely(
            [text.upper(), text + " ", " " + text, "é" + text], text, 0.3
        )

    def names(self, pool):
        username, email = (
            self.spelled(f"user{self.randrange(pool)}") for _ in range(2)
        )
        return {
            "username": self.rarely(["", "🎵" * 20, "🎵" * 20 + " "], username),
            "email": self.rarely(
                [None, None, "a b@@c..d", *BAD_EMAILS], email + "@b.c", 0.2
            ),
        }

    def loan(self, loan_id):
        dates = self.day(), self.mostly(self.day()), self.mostly(self.day(), 0.2)
        return loan_id, self.key(MEMBERS), self.key(ITEMS), *dates

    def redelivered(self, rows):
        rows = rows + self.sample(rows, len(rows) // 5)
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed):
    rng = _RandomDataGenerator(seed)
    return _generate_stored_tables(rng) | _generate_input_tables(rng)


def _generate_stored_tables(rng):
    return {
        "members": [
            member(
                member_id,
                **rng.names(pool=60),
                salt=rng.rarely([None, SALT.lower()], SALT, 0.3),
                last_name=rng.rarely(["De Wit", "dewit", " "], f"Last{member_id}", 0.3),
                city=rng.one(None, "Northby", "NORTHBY ", "", "ALL"),
                dob=rng.one("1990-01-01", "1950-06-01", "2010-01-01"),
                telephone=rng.rarely(["01 23", "0123", "n/a", "9" * 21], None, 0.4),
                date_joined=rng.rarely(["2020-12-31", "2021-01-01"], rng.day(), 0.4),
                date_left=rng.one(None, "2022-04-19", "2022-04-20"),
            )
            | rng.rarely([{"password_hash": b"short"}], {})
            for member_id in [*range(1, MEMBERS + 1), 77, 78]
        ],
        "catalogue": [
            item(
                item_id,
                item_title=rng.choice(TITLES),
                item_type=rng.choice(TYPES),
                year_of_publication=rng.one("1999-01-01", "2020-01-01"),
                date_added=rng.rarely([rng.day()], "2010-01-01", 0.3),
                current_status=rng.choice(STATUSES),
                date_lost_or_removed=rng.one(None, rng.day()),
                isbn_no=rng.one(None, rng.spelled(f"isbn{rng.randrange(30)}")),
            )
            | rng.rarely([{"item_type": "book", "current_status": "On Loan "}], {}, 0.2)
            for item_id in [*range(1, ITEMS + 1), 55, 56]
        ],
        "loans": [rng.loan(loan_id) for loan_id in range(1, LOANS + 1)]
        + [
            (LOANS + item_id, 2, item_id, "2023-04-01", "2023-04-24")
            for item_id in range(1, 13)
        ],
        "overdue_fines": [
            (fine_id, rng.key(MEMBERS), *rng.choices(FINES, k=3))
            for fine_id in range(1, 41)
        ],
        "repayments": [
            (
                repayment_id,
                rng.key(40),
                rng.moment("2023-02-28", "2023-03-12"),
                rng.rarely(PAYMENTS, rng.choice(PAYMENTS[:5])),
                rng.one("Card", "card ", "", "ALL", "Bank transfer"),
            )
            for repayment_id in range(1, 121)
        ],
    }


def _generate_input_tables(rng):
    change_dates = ("2023-03-12", "2023-05-04", "2023-05-05", "2023-07-30")
    search_dates = (
        "2022-04-18",
        "2023-03-12",
        "2023-04-11",
        "2023-04-12",
        "2023-04-18",
    )
    return {
        "member_requests": [
            make_member_request(
                seq * 3,
                **rng.names(pool=90),
                plain_password=rng.rarely([None, "", "é 🎵", "x" * 51], "secret", 0.2),
                salt=rng.one(None, SALT, SALT.lower()),
                dob=rng.rarely([None], "1990-01-01", 0.05),
            )
            for seq in rng.sample(range(120), 120)
        ],
        "member_patches": [
            _generate_patch(rng, seq) for seq in rng.sample(range(-5, 120), 125)
        ],
        "loan_returns": rng.redelivered(
            [
                (
                    seq,
                    rng.moment(*change_dates),
                    *map(rng.mostly, (rng.key(ITEMS), rng.key(LOANS), rng.day())),
                )
                for seq in range(60)
            ]
        ),
        "loan_changes": rng.redelivered(
            [
                (seq, rng.moment(*change_dates), *rng.loan(rng.key(350)))
                for seq in range(120)
            ]
        ),
        "loan_intake": rng.redelivered(
            [
                (
                    seq**5,
                    rng.randrange(40),
                    *[rng.mostly(rng.key(max_id), 0.05) for max_id in (MEMBERS, ITEMS)],
                    *[_generate_date_text(rng, 0.08) for _ in range(3)],
                )
                for seq in range(100)
            ]
        ),
        "title_searches": rng.redelivered(
            [
                (
                    seq,
                    rng.moment(*search_dates),
                    rng.mostly(rng.key(8)),
                    rng.choice(TERMS),
                )
                for seq in range(200)
            ]
        ),
        "branch_dump": [
            _generate_dump_line(rng, seq) for seq in rng.sample(range(400), 400)
        ],
        "desk_journal": rng.redelivered(
            [_generate_desk_entry(rng, seq) for seq in range(150)]
        ),
    }


def _generate_desk_entry(rng, seq):
    return (
        seq,
        rng.randrange(80),
        rng.moment("2023-04-20", "2023-06-18"),
        rng.rarely(
            [None, "Fine", "loss "], rng.one("loan", "loss", *["fine", "repayment"] * 3)
        ),
        *[rng.mostly(rng.key(max_id), 0.05) for max_id in (MEMBERS, ITEMS, 40)],
        rng.rarely([None, *FINES, *PAYMENTS], rng.choice(PAYMENTS[:5]), 0.3),
        rng.rarely([None, "", "🎵" * 5, "🎵" * 6, "Bank transfer"], "Card", 0.2),
    )


def _generate_patch(rng, seq):
    fields = rng.names(pool=70) | {
        "plain_password": rng.one("secret1", "secret2", "", "x" * 51),
        "address_1": rng.one("1", "2"),
        "address_2": rng.one("A Lane", "a lane"),
        "city": rng.one("Northby", ""),
        "date_left": rng.day(),
    }
    return {
        "seq": seq,
        "patched_at": rng.moment("2023-04-20"),
        "member_id": rng.mostly(rng.key(MEMBERS), 0.05),
    } | {name: value for name, value in fields.items() if rng.random() < 0.3}


def _generate_date_text(rng, invalid_probability):
    return rng.rarely(BAD_DATE_TEXTS, rng.choice(DATE_TEXTS), invalid_probability)


def _generate_dump_line(rng, seq):
    def random_id(upper_bound):
        text = rng.one("{}", "00{}", " {} ").format(rng.randrange(upper_bound))
        return rng.rarely([None, "", "-1", "1.0", "9" * 19, "7\n", 7, True], text, 0.05)

    def random_amount():
        edge_cases = [None, "1,20", ".5", "1.", "214748.36475", "9" * 15]
        return rng.rarely(
            edge_cases, rng.one("0.12345", " -2 ", "214748.3647", 3), 0.05
        )

    def random_date():
        return _generate_date_text(rng, 0.04)

    timestamps = [
        "2023-03-12",
        " 2023-03-12 02:30",
        "2023-04-01 10:00:59",
        "2023-04-01 24:00",
    ]
    payloads = {
        "members": make_person(
            seq, member_id=random_id(30), dob=random_date(), **rng.names(pool=200)
        )
        | {"password_hash": rng.rarely(["abc", "aB", "", None], "aB" * 64)},
        "catalogue": item(
            random_id(30),
            item_title=rng.choice(TITLES),
            year_of_publication=random_date(),
        )
        | {
            "isbn_no": rng.one(None, rng.spelled(f"isbn{rng.randrange(40)}")),
            "dob": "ignored",
        },
        "loans": {
            "loan_id": random_id(200),
            "member_id": random_id(30),
            "item_id": random_id(30),
        }
        | {"loan_date": random_date()},
        "overdue_fines": {"fine_id": random_id(40), "member_id": random_id(30)}
        | {
            name: random_amount()
            for name in ("total_overdue_fine", "fines_paid", "fines_outstanding")
        },
        "repayments": {
            "repayment_id": random_id(200),
            "fine_id": random_id(40),
            "amount_repaid": random_amount(),
        }
        | {"repayment_date": rng.choice(timestamps), "repayment_method": "Card"},
    }
    table = rng.choice(list(payloads))
    text = json.dumps(payloads[table])
    malformed = [
        None,
        "",
        "[]",
        "null",
        "{}",
        text[:-1],
        text + " x",
        text * 2,
        f"[{text}]",
    ]
    target_table = rng.rarely([None, "Loans", "reservations"], table, 0.03)
    return (
        seq,
        rng.randrange(60),
        target_table,
        rng.rarely([*malformed, text.upper()], text),
    )
