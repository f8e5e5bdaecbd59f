"""Row-at-a-time versions of the jobs whose result depends on order, to check the bulk ones by."""

import re
from operator import itemgetter

from tests.support import digest

MAX_LENGTHS = {
    "username": 40,
    "plain_password": 50,
    "salt": 36,
    "first_name": 30,
    "middle_name": 30,
    "last_name": 30,
    "address_1": 50,
    "address_2": 50,
    "city": 50,
    "postcode": 10,
    "email": 100,
    "telephone": 20,
}
REQUIRED_COLUMNS = "username plain_password first_name last_name address_1 postcode dob date_joined".split()
UNIQUE_COLUMNS = ("username", "email")


def normalize_text(text):
    return None if text is None else text.lower().rstrip(" ")


def sort_by_seq(rows):
    return sorted(rows, key=itemgetter("seq"))


def _get_validation_error(row):
    if any(
        len((row.get(c) or "").encode("utf-16-le")) > 2 * n
        for c, n in MAX_LENGTHS.items()
    ):
        return "bounds"
    if row["email"] is not None and not re.fullmatch(
        r".+@.+\..+", row["email"], re.DOTALL
    ):
        return "email"
    return None


def _taken(row, others):
    for name in UNIQUE_COLUMNS:
        wanted = normalize_text(row.get(name))
        if wanted is not None and any(
            normalize_text(other.get(name)) == wanted for other in others
        ):
            return f"{name}_taken"
    return None


def register(members, requests):
    holders, report = list(members), []
    last_id = max((row["member_id"] for row in members), default=0)
    for request in sort_by_seq(requests):
        lacks = any(request[column] is None for column in REQUIRED_COLUMNS)
        reason = (
            "required"
            if lacks
            else _get_validation_error(request) or _taken(request, holders)
        )
        hashed = digest(request["plain_password"], request["salt"])
        if not reason:
            holders.append(request)
            last_id += 1
        report.append(
            {column: request[column] for column in ("seq", *UNIQUE_COLUMNS)}
            | {
                "member_id": None if reason else last_id,
                "password_hash": hashed.hex() if hashed and not reason else None,
                "reason": reason,
            }
        )
    return report


def _get_patch_validation_error(patch, stored):
    if stored is None:
        return "no_member"
    lacks_salt = patch["plain_password"] is not None and stored["salt"] is None
    return _get_validation_error(patch) or ("no_salt" if lacks_salt else None)


def _get_column_updates(patch, stored):
    hashed = patch | {"password_hash": digest(patch["plain_password"], stored["salt"])}
    return {
        column: hashed[column] for column in stored if hashed.get(column) is not None
    }


def apply_patches_sequentially(members, patches):
    """The final members and the log."""
    current = {row["member_id"]: dict(row) for row in members}
    log = []
    for patch in sort_by_seq(patches):
        stored = current.get(patch["member_id"])
        others = [row for row in current.values() if row is not stored]
        refusal = _get_patch_validation_error(patch, stored) or _taken(patch, others)
        if not refusal:
            stored |= _get_column_updates(patch, stored)
        log.append(
            {
                "seq": patch["seq"],
                "member_id": patch["member_id"],
                "outcome": refusal or "applied",
            }
            | {name: stored and stored[name] for name in UNIQUE_COLUMNS}
        )
    return list(current.values()), log


def apply_patches_in_batch(members, patches):
    """Every member afterwards, with their outcome."""
    stored = {row["member_id"]: row for row in members}
    folded = {}
    report = []
    for patch in sort_by_seq(patches):
        key = patch["member_id"]
        if not _get_patch_validation_error(patch, stored.get(key)):
            folded[key] = folded.get(key, {}) | _get_column_updates(patch, stored[key])
    for key, row in stored.items():
        others = [
            other for other in [*members, *folded.values()] if other["member_id"] != key
        ]
        if key not in folded:
            report.append(row | {"outcome": "untouched"})
        elif _taken(folded[key], others):
            report.append(row | {"outcome": "clash"})
        else:
            report.append(row | folded[key] | {"outcome": "patched"})
    return report


def components(links):
    """The lowest node connected to each node, given `(node, shared value)` pairs."""
    label = {node: node for node, _ in links}
    while True:
        lowest = {}
        for node, value in links:
            lowest[value] = min(lowest.get(value, label[node]), label[node])
        better = {
            node: lowest[value] for node, value in links if lowest[value] < label[node]
        }
        if not better:
            return label
        label |= better
