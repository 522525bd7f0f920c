from __future__ import annotations

from datetime import datetime
from random import Random

import pytest

from hiremart.llm.url_lists import ACTIONS, classify_captures, build_validity_intervals
from tests.builders import create_df_from_ddl
from tests.comparison import assert_rows
from tests.llm.corpus import add_clashing_columns


def make_datetime(day: int) -> datetime:
    return datetime(2024, 3, day)


def create_entries_df(spark, rows):
    ddl = "pattern string, action string, effective_at timestamp_ntz"
    return create_df_from_ddl(spark, ddl, rows)


def create_captures_df(spark, rows):
    ddl = "page_id bigint, url string, fetched_at timestamp_ntz"
    return add_clashing_columns(create_df_from_ddl(spark, ddl, rows))


def test_builds_validity_intervals_from_entries(spark):
    rows = [
        ("A.test", "block", make_datetime(1)),
        ("a.test/", "block", make_datetime(1)),
        ("a.test", "allow", make_datetime(1)),
    ]
    rows += [
        ("a.test", "remove", make_datetime(5)),
        ("https://a.test", "allow", make_datetime(9)),
    ]
    rows += [
        (None, "block", make_datetime(2)),
        ("a.test", None, make_datetime(2)),
        ("a.test", "block", None),
    ]
    rows += [
        ("/path", "block", make_datetime(2)),
        ("a.test", "ban", make_datetime(2)),
        ("b.test", "remove", make_datetime(2)),
    ]
    assert_rows(
        build_validity_intervals(create_entries_df(spark, rows)),
        [
            ("a.test", "block", make_datetime(1), make_datetime(5)),
            ("a.test", "allow", make_datetime(9), None),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_classify_captures_matches_brute_force_with_skewed_hosts(spark):
    rng = Random(1)
    hosts = ["a.test"] * 4 + ["www.a.test", "x.www.a.test", "aa.test", "b.test"]
    paths = ["", "/p", "/p/q", "/pq"]

    def sample_url_and_time() -> tuple[str, str, datetime]:
        return rng.choice(hosts), rng.choice(paths), make_datetime(rng.randint(1, 20))

    entries = [(*sample_url_and_time(), rng.choice(ACTIONS)) for _ in range(70)]
    captures = [sample_url_and_time() for _ in range(400)]
    expected = []
    for page_id, (host, path, fetched_at) in enumerate(captures):
        latest_actions = {
            (domain, path_prefix): action
            for domain, path_prefix, effective_at, action in sorted(
                entries, key=lambda entry: (entry[2], ACTIONS.index(entry[3]))
            )
            if effective_at <= fetched_at and f".{host}".endswith(f".{domain}")
            if f"{path}/".startswith(f"{path_prefix}/")
        }
        active_patterns = [
            key for key in latest_actions if latest_actions[key] != "remove"
        ]
        longest_match = max(
            active_patterns, key=lambda key: tuple(map(len, key)), default=None
        )
        expected.append(
            (
                page_id,
                latest_actions.get(longest_match) == "block",
                longest_match and "".join(longest_match),
            )
        )
    classified_df = classify_captures(
        create_captures_df(
            spark,
            [
                (n, f"http://{h}{p}?x=/p", fetched_at)
                for n, (h, p, fetched_at) in enumerate(captures)
            ],
        ),
        create_entries_df(
            spark,
            [
                (host + path, action, effective_at)
                for host, path, effective_at, action in entries
            ],
        ),
    )
    assert_rows(classified_df.select("page_id", "blocked", "pattern"), expected)


def test_classify_captures_handles_edge_cases(spark):
    # The username and password are dummy test credentials.
    cases = [
        ("HTTPS://user:pw@WWW.A.Test.:8080//x#y", make_datetime(1), True),
        ("a.test" + "/x" * 50_000, make_datetime(4), True),
        ("http://a.test", make_datetime(5), False),
        ("http://a.test@b.test/a.test", make_datetime(2), False),
        ("http://a.test", None, False),
        *((url, make_datetime(2), False) for url in (None, "", "://", "http://[::1]/")),
    ] * 2
    entries_df = create_entries_df(
        spark,
        [("a.test", "block", make_datetime(1)), ("a.test", "remove", make_datetime(5))],
    )
    classified_df = classify_captures(
        create_captures_df(spark, [(None, *case[:2]) for case in cases]), entries_df
    )
    assert_rows(classified_df.select("url", "fetched_at", "blocked"), cases)
    assert classify_captures(create_captures_df(spark, []), entries_df).collect() == []


def test_empty_list_blocks_nothing(spark):
    classified_df = classify_captures(
        create_captures_df(spark, [(1, "a.test", make_datetime(1))]),
        create_entries_df(spark, []),
    )
    assert_rows(
        classified_df, [(1, "a.test", make_datetime(1), False, None, None, None, None)]
    )
