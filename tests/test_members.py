"""Tests for member registration, updates and credentials. All people and passwords are fictitious."""

import re
from collections import Counter
from datetime import date
from unittest.mock import Mock

import pytest

from circulation.operators import turns
from circulation.plans.desk.people import run_card_numbers, run_email_digests
from circulation.plans.members import credentials
from circulation.plans.members.archive import (
    ARCHIVED_TABLES,
    run_archive_former_members,
)
from circulation.plans.members.duplicates import run_duplicate_member_clusters
from circulation.plans.members.merging import run_merge_duplicate_members
from circulation.plans.members.patches import patch_members, run_patch_members
from circulation.plans.members.registration import (
    register_members,
    run_register_members,
)
from circulation.plans.members.replay import (
    replay_member_patches,
    run_replay_member_patches,
)
from circulation.schema import MEMBERS
from circulation.sources.tables import load_tables
from tests import one_by_one
from tests.support import (
    make_member_request,
    assert_no_passwords,
    assert_same_rows,
    create_df_from_columns,
    collect_as_dicts,
    digest,
    create_df,
    load_rows,
    collect_as_map,
    member,
    read_rows,
    values,
    write_tables,
)

GUID = re.compile(r"[0-9A-F]{8}(-[0-9A-F]{4}){3}-[0-9A-F]{12}")


def test_registration_matches_sequential_reference(spark, root, out):
    existing_members = read_rows(root, "members")
    requests = read_rows(root, "member_requests")
    expected = one_by_one.register(existing_members, requests)
    assert_same_rows(collect_as_dicts(run_register_members(spark, root, out)), expected)

    members = {
        row["member_id"]: row
        for row in load_rows(spark, f"{out}/registrations", "members")
    }
    assert [
        members.pop(row["member_id"]) for row in existing_members
    ] == existing_members
    passwords = {row["seq"]: row["plain_password"] for row in requests}
    accepted = {row["member_id"]: row["seq"] for row in expected if not row["reason"]}
    assert members.keys() == accepted.keys()
    for member_id, row in members.items():
        assert list(row) == MEMBERS.columns and GUID.fullmatch(row["salt"])
        assert row["password_hash"] == digest(
            passwords[accepted[member_id]], row["salt"]
        )
    assert_no_passwords(out)


def test_rejected_request_does_not_block_later_requests(spark):
    identities = [("a", "x"), ("a", "y"), ("b", "y")]
    requests = [
        make_member_request(n, username=u, email=f"{e}@b.c")
        for n, (u, e) in enumerate(identities)
    ]
    registered_df, rejected_df = register_members(
        create_df(spark, "members", []),
        create_df(spark, "member_requests", requests).drop("salt"),
    )
    assert collect_as_map(registered_df, "seq", "member_id") == {0: 1, 2: 2}
    assert collect_as_map(rejected_df, "seq", "reason") == {1: "username_taken"}


def test_bulk_patches_match_brute_force_reference(spark, root, out):
    members = read_rows(root, "members")
    patches = read_rows(root, "member_patches")
    expected = one_by_one.apply_patches_in_batch(members, patches)
    expected_report = [
        row | {"password_hash": row["password_hash"].hex()} for row in expected
    ]
    assert_same_rows(
        collect_as_dicts(run_patch_members(spark, root, out)), expected_report
    )
    expected_table = [
        {column: row[column] for column in MEMBERS.columns} for row in expected
    ]
    assert_same_rows(read_rows(f"{out}/patched_members", "members"), expected_table)
    assert_no_passwords(out)


def test_patches_allow_omitted_columns_and_fail_atomically(spark):
    members_df = create_df(
        spark, "members", [member(1), member(2, salt=None), member(3)]
    )
    patches_df = create_df_from_columns(
        spark,
        seq=[1, 2, 3, 4],
        member_id=[1, 2, 3, 99],
        city=["Northby", "Northby", None, "Northby"],
        plain_password=[None, "new secret", None, None],
    )
    patched_df, rejected_df, _ = patch_members(members_df, patches_df)
    first, *others = collect_as_dicts(members_df)
    assert_same_rows(
        collect_as_dicts(patched_df), [first | {"city": "Northby"}, *others]
    )
    assert collect_as_map(rejected_df, "seq", "reason") == {2: "no_salt"}


def test_replay_matches_sequential_reference(spark, root, out):
    members, log = one_by_one.apply_patches_sequentially(
        read_rows(root, "members"), read_rows(root, "member_patches")
    )
    assert_same_rows(collect_as_dicts(run_replay_member_patches(spark, root, out)), log)
    assert_same_rows(read_rows(f"{out}/replayed_patches", "members"), members)
    assert_no_passwords(out)


@pytest.mark.usefixtures("many_partitions")
def test_replay_handles_groups_too_large_for_one_pass(
    spark, odd, tmp_path, monkeypatch
):
    components_spy = Mock(wraps=turns.connected_components)
    monkeypatch.setattr(turns, "connected_components", components_spy)
    chained_renames = [
        {"member_id": n, "username": f"user{n - 1}"} for n in range(500, 540)
    ]
    email_conflicts = [
        {"member_id": n, "email": "USER500@example.com"} for n in range(500, 540)
    ]
    hot_key_updates = [
        {"member_id": 500, one_by_one.UNIQUE_COLUMNS[n % 2]: f"own{n}@b.c"}
        for n in range(40)
    ]
    updates = chained_renames + email_conflicts + hot_key_updates + email_conflicts
    extra_patches = [row | {"seq": seq} for seq, row in enumerate(updates, 500)]
    root = write_tables(
        tmp_path,
        members=read_rows(odd, "members") + [member(n) for n in range(500, 540)],
        member_patches=read_rows(odd, "member_patches") + extra_patches,
    )
    expected = one_by_one.apply_patches_sequentially(
        read_rows(root, "members"), read_rows(root, "member_patches")
    )
    tables = load_tables(spark, root, "members", "member_patches")
    for actual_df, expected_rows in zip(
        replay_member_patches(*tables, rows_per_group=30), expected
    ):
        assert_same_rows(collect_as_dicts(actual_df), expected_rows)
    assert components_spy.call_count == 1


def test_password_hashes_match_hashlib(spark, root):
    def build_expected_row(row):
        password_hash = digest(row["plain_password"], row["salt"])
        salt = row["salt"] and row["salt"].upper()
        return {
            "seq": row["seq"],
            "salt": salt,
            "password_hash": password_hash and password_hash.hex(),
        }

    actual = collect_as_dicts(credentials.run_hash_credentials(spark, root))
    assert_same_rows(
        actual, map(build_expected_row, read_rows(root, "member_requests"))
    )


def test_email_digests_match_hashlib(spark, odd):
    members = read_rows(odd, "members")
    hashes = {
        row["member_id"]: digest(one_by_one.normalize_text(row["email"]), "")
        for row in members
    }
    actual = collect_as_map(run_email_digests(spark, odd), "member_id", "email_digest")
    assert actual == {
        member_id: email_hash and email_hash.hex()
        for member_id, email_hash in hashes.items()
    }


def test_issued_salts_are_unique_and_stable_across_restarts(spark, odd, out):
    passwords = {
        row["seq"]: row["plain_password"] for row in read_rows(odd, "member_requests")
    }
    issued = collect_as_dicts(credentials.run_issue_salts(spark, odd, out))
    salts = {row["salt"] for row in issued}
    assert len(salts) == sum(password is not None for password in passwords.values())
    for row in issued:
        assert GUID.fullmatch(row["salt"])
        assert row["password_hash"] == digest(passwords[row["seq"]], row["salt"]).hex()
    assert_same_rows(
        collect_as_dicts(credentials.run_issue_salts(spark, odd, out)), issued
    )
    assert salts.isdisjoint(values(credentials.run_issue_salts(spark, odd), "salt"))


def test_each_member_gets_unique_card_number(spark, odd):
    card_numbers = set(values(run_card_numbers(spark, odd), "card_number"))
    assert len(card_numbers) == len(read_rows(odd, "members")) and all(
        map(GUID.fullmatch, card_numbers)
    )


def test_password_verification_matches_reference(spark, root):
    members = {row["member_id"]: row for row in read_rows(root, "members")}

    def get_expected_verdict(patch):
        stored_member = members.get(patch["member_id"])
        if stored_member is None or stored_member["salt"] is None:
            return "no_salt" if stored_member else "no_member"
        is_match = (
            digest(patch["plain_password"], stored_member["salt"])
            == stored_member["password_hash"]
        )
        return "same" if is_match else "different"

    patches = [
        p for p in read_rows(root, "member_patches") if p["plain_password"] is not None
    ]
    actual = collect_as_map(
        credentials.run_verify_passwords(spark, root), "seq", "verdict"
    )
    assert actual == {patch["seq"]: get_expected_verdict(patch) for patch in patches}


def test_duplicate_clusters_match_brute_force_reference(spark, root):
    edges = []
    for row in read_rows(root, "members"):
        name, postcode = (
            row[c].lower().replace(" ", "") for c in ("last_name", "postcode")
        )
        match_keys = [
            ("self", row["member_id"]),
            ("email", one_by_one.normalize_text(row["email"])),
            (row["dob"], re.sub("[^0-9]", "", row["telephone"] or "")),
            (row["dob"], name, postcode),
        ]
        edges += [
            (row["member_id"], match_key) for match_key in match_keys if all(match_key)
        ]
    labels = one_by_one.components(edges)
    cluster_sizes = Counter(labels.values())
    clusters_df = run_duplicate_member_clusters(spark, root)
    assert max(cluster_sizes.values()) > 2
    assert values(clusters_df, *clusters_df.columns) == sorted(
        (m, c, cluster_sizes[c]) for m, c in labels.items()
    )


@pytest.mark.parametrize("months", [12, 1200])
def test_archiving_does_not_drop_or_duplicate_rows(spark, odd, out, months):
    run_archive_former_members(spark, odd, out, months=months)
    for name in ARCHIVED_TABLES:
        retained, archived = (
            read_rows(f"{out}/archive", table) for table in (name, f"archived_{name}")
        )
        assert_same_rows(retained + archived, read_rows(odd, name))


def test_merge_consolidates_duplicate_accounts_into_lowest_id(spark, tmp_path, out):
    shared_fields = {"last_name": "Same", "email": None}
    earliest_dates = {"date_joined": "2019-01-01", "date_left": "2020-01-01"}
    root = write_tables(
        tmp_path,
        members=[
            member(1, **shared_fields, date_left="2021-01-01"),
            member(
                2,
                **shared_fields | {"email": "x@b.c"},
                telephone="5",
                date_left="2022-01-01",
            ),
            member(3, email="X@B.C ", telephone="", **earliest_dates),
            member(4, telephone="01 23", date_left="2021-01-01"),
            member(5, telephone="0123"),
            member(6, email=None),
        ],
        loans=[
            (loan_id, member_id, 1, "2023-01-01")
            for loan_id, member_id in enumerate([1, 2, 3, 3, 5, 99])
        ],
        overdue_fines=[
            (1, 3, "2", "0", "2"),
            (2, 1, "1", "0.5", "0.5"),
            (3, 99, "1", "0", "1"),
        ],
    )
    date_joined = date(2020, 1, 1)
    assert sorted(run_merge_duplicate_members(spark, root, out).collect()) == [
        (1, "X@B.C ", "", date(2019, 1, 1), date(2022, 1, 1), 3, 4, 2, 2.5),
        (4, "user4@example.com", "01 23", date_joined, None, 2, 1, 0, 0),
        (6, None, None, date_joined, None, 1, 0, 0, 0),
    ]
    loans, removed = (
        read_rows(f"{out}/merged_members", n) for n in ("loans", "removed_accounts")
    )
    assert sorted(row["member_id"] for row in loans) == [1, 1, 1, 1, 4, 99]
    assert {row["member_id"]: row["survivor_id"] for row in removed} == {
        2: 1,
        3: 1,
        5: 4,
    }
