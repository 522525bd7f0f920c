"""Generate a small dataset covering the edge cases that the tables allow.

All data is synthetic, including the deliberately malformed fields and files. It contains nulls in
every optional column, orphaned foreign keys, duplicates, ties, boundary values, and skewed keys
that account for a third of the rows.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from random import Random

from hiremart.sources.deliveries import POSTING_FILE

TEXTS = [
    None,
    "",
    " ",
    "plain",
    "Plain",
    " padded ",
    'with "quotes", commas',
    "two\nlines",
    "two\r\nlines",
    "back\\slash\\",
    "#hash",
    "null",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "e\N{COMBINING ACUTE ACCENT}",
]
TITLES = (
    ["Analyst"] * 6
    + ["Engineer"] * 3
    + ["analyst", "Analyst ", *TEXTS[:2], *TEXTS[12:14]]
)
FLAGS = [True, False, None]
SALARIES = [None] * 5 + [
    0.0,
    -5.0,
    0.25,
    99_999.99,
    100_000.0,
    100_000.01,
    100_001.0,
    3e12,
]
SKILL_IDS = [0] * 6 + [1] * 5 + [2] * 2 + list(range(-1, 14)) + [2**40]
COMPANY_IDS = [1] * 8 + [None, 404, -3, 2**62, *range(2, 12)]
POSTED_DATES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 6, 30, 23, 59, 59, 999_999),
    datetime(2023, 7, 1),
    datetime(2023, 7, 31),
    datetime(2023, 8, 30, 0, 0, 1),
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 12),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 1, 1),
    datetime(2025, 1, 20, 0, 0, 1),
]

# Valid and subtly malformed string representations of each data type.
VALID_FIELDS = {
    "boolean": ["true", "FALSE", " True ", "", " ", None],
    "double": ["1", "+1.0", "-0.5", " 70000.25 ", "12345678901234567890123", "", None],
    "timestamp_ntz": [
        "2023-03-12 02:30:00",
        " 2024-02-29 23:59:59",
        "2023-01-01 00:00:00",
        "",
    ],
    "string": TEXTS,
}
MALFORMED_FIELDS = {
    "bigint": [
        "1.0",
        "1e3",
        "1\n",
        "\t1",
        str(2**63),
        "\N{ARABIC-INDIC DIGIT ONE}",
        "+",
    ],
    "boolean": ["yes", "1", "t", "true\n", "fal\N{LATIN SMALL LETTER LONG S}e"],
    "double": ["1e3", ".5", "5.", "NaN", "Infinity", "1,000", "1d"],
    "timestamp_ntz": [
        "2023-02-29 00:00:00",
        "2023-01-01",
        "2023-01-01T00:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 23:59:60",
        "2023-1-1 00:00:00",
        "2023-01-01 00:00:00.5",
        "0000-01-01 00:00:00",
    ],
}
FILE_NAMES = [
    "a.csv",
    "B.csv",
    "with space+plus.csv",
    "100%25.csv",
    "_hidden.csv",
    ".dot",
    "../up.csv",
    "a:b*[c].csv",
    "packed.csv.gz",
    "encoded=x.csv",
    "\N{GRINNING FACE}.csv",
    "\N{FULLWIDTH TILDE}.csv",
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    job_ids = [-7, 2**61, *range(0, 3300, 3)]
    changes = _changes(rng)
    return {
        "dim_company": [(n, rng.choice(TEXTS)) for n in (-3, 2**62, *range(1, 14))],
        "dim_skills": [
            (0, "quervel", "programming"),
            (1, "sarnith", None),
            (2, "sarnith", "cloud"),
            (3, "quervel", "programming"),
            (4, None, None),
            (99, "unused", "Cloud"),
            *((n, rng.choice(TEXTS), rng.choice(TEXTS)) for n in range(5, 12)),
        ],
        "fact_job_postings": [_generate_posting(rng, job_id) for job_id in job_ids],
        "bridge_job_skills": _generate_job_skill_pairs(rng, [*job_ids, 1, 2, 4]),
        "posting_changes": changes,
        "new_job_skills": _new_pairs(rng, changes),
        **_generate_raw_tables(rng),
        "posting_files": _files(rng),
        "run_log": _generate_run_log(rng),
    }


def _generate_posting(rng: Random, job_id: int) -> dict:
    return {
        "job_id": job_id,
        "company_id": rng.choice(COMPANY_IDS),
        "job_title_short": rng.choice(TITLES),
        "job_title_long": rng.choice(["Data Analyst"] * 20 + TEXTS + ["long " * 2000]),
        "job_location": rng.choice(["Here"] * 6 + ["here", None]),
        "job_via": rng.choice(TEXTS),
        "job_schedule_type": rng.choice(["Full-time", "full-time", "Contractor", None]),
        "job_work_from_home": rng.choice(FLAGS),
        "job_posted_date": rng.choice(POSTED_DATES),
        "job_no_degree_mention": rng.choice(FLAGS),
        "job_health_insurance": rng.choice(FLAGS),
        "job_country": rng.choice(["North", "North", "north", "", None]),
        "salary_year_avg": rng.choice(
            [*SALARIES, *(rng.uniform(0, 2e5) for _ in range(9))]
        ),
        "salary_hour_avg": rng.choice([None, None, 0.0, 50.0, 50.01, 1e-5]),
    }


def _generate_job_skill_pairs(rng: Random, job_ids: list[int]) -> list[tuple]:
    pairs = {
        (job_id, skill_id)
        for job_id in job_ids
        for skill_id in rng.choices(SKILL_IDS, k=rng.choice([0, 1, 2, 3, 4]))
    }
    high_fanout_pairs = {
        (job_id, skill_id) for job_id in job_ids[:6] for skill_id in range(20, 31)
    }
    chained_pairs = {
        (job_ids[20 + n], 40 + n + offset) for n in range(12) for offset in (0, 1)
    }
    distinct_pairs = sorted(pairs | high_fanout_pairs | chained_pairs)
    return distinct_pairs + rng.sample(distinct_pairs, 40)


def _changes(rng: Random) -> list[dict]:
    changes = []
    for change_id in rng.sample(range(-20, 2000), 400):
        op = rng.choice(
            ["insert", "insert", "update", "update", "delete", "DELETE", "insert "]
        )
        job_id = rng.choice([3, rng.randrange(400), rng.randrange(400)])
        minutes = rng.choice([25, 720]) * rng.randrange(31)
        received_at = datetime(2025, 1, 1) + timedelta(minutes=minutes)
        delay = timedelta(seconds=rng.choice([-5, 0, 3600, 3600.000001, 200_000]))
        row = {"job_id": job_id} if op == "delete" else _generate_posting(rng, job_id)
        row |= dict(
            change_id=change_id,
            op=op,
            changed_at=received_at - delay,
            received_at=received_at,
        )
        changes += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(changes)
    return changes


def _new_pairs(rng: Random, changes: list[dict]) -> list[tuple]:
    offsets = [0, 1800, 3600, -3600, 3600.000001, -3600.000001, -7000, 400_000]
    return [
        (
            rng.choice([change["job_id"]] * 6 + [None, 9999, 900]),
            rng.choice([*SKILL_IDS, None]),
            change["received_at"] + timedelta(seconds=rng.choice(offsets)),
        )
        for change in rng.choices(changes, k=700)
    ]


def _generate_id_field(rng: Random, max_id: int) -> str | None:
    if rng.random() < 0.06:
        return rng.choice(
            [*MALFORMED_FIELDS["bigint"], "", " ", None, "-9223372036854775808"]
        )
    id_value = rng.choice([1, rng.randint(0, max_id), rng.randint(0, max_id)])
    return rng.choice(["{}", "{}", " {} ", "+{}", "00{}"]).format(id_value)


def _generate_posting_record(rng: Random) -> dict:
    record = {
        "job_id": _generate_id_field(rng, 300),
        "company_id": _generate_id_field(rng, 40),
    }
    for name, sql_type in list(POSTING_FILE.field_types.items())[2:]:
        is_malformed = sql_type != "string" and rng.random() < 0.03
        record[name] = rng.choice(
            (MALFORMED_FIELDS if is_malformed else VALID_FIELDS)[sql_type]
        )
    return record | ({"company_id": None} if rng.random() < 0.4 else {})


def _generate_raw_tables(rng: Random) -> dict[str, list]:
    postings = [_generate_posting_record(rng) for _ in range(400)]
    padded_id_postings = [
        row | {"job_id": f"{row['job_id']} "} for row in postings[:30]
    ]
    names = [
        *TEXTS,
        "P.l, ain",
        "\N{LATIN CAPITAL LETTER E WITH ACUTE}",
        *"abcdefghijklmnopqrs",
    ]
    links = [None, None, None, "", "x.example", "X.example", *map(str, range(30))]
    companies = [
        (_generate_id_field(rng, 40), rng.choice(names), rng.choice(links))
        for _ in range(60)
    ]
    chained_companies = [
        (str(100 + n * 7 % 40), f"n{n // 2}", f"l{(n + 1) // 2}") for n in range(40)
    ]
    skills = [
        (_generate_id_field(rng, 20), *rng.choices(TEXTS, k=2)) for _ in range(30)
    ]
    return {
        "raw_companies": [
            *companies,
            *companies[:9],
            *chained_companies,
            ("77", "", "a"),
            ("077", None, "b"),
        ],
        "raw_skills": skills + skills[:5],
        "raw_postings": [
            *postings,
            *postings[20:50],
            *padded_id_postings,
            {n: n for n in postings[0]},
        ],
        "raw_job_skills": [
            (_generate_id_field(rng, 300), _generate_id_field(rng, 20))
            for _ in range(2500)
        ],
    }


def _files(rng: Random) -> list[tuple]:
    contents = [_generate_csv_content(rng) for _ in FILE_NAMES]
    files = dict(zip(FILE_NAMES, contents)) | {
        "again.csv": contents[0],
        "empty.csv": "",
        "blank.csv": "\N{BYTE ORDER MARK}\r\n\n",
        "header.csv": "job_id,job_title",
        "one_column.csv": '\njob_id\n5\n""\n \n5',
    }
    start = datetime(2025, 1, 1)
    return [
        (name, start + timedelta(rng.randrange(9)), text)
        for name, text in files.items()
    ]


def _generate_csv_content(rng: Random) -> str:
    columns = rng.sample([*POSTING_FILE.field_types, "note"], k=rng.choice([15, 17]))
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
    writer.writerow(rng.choice([name, name.upper()]) for name in columns)
    for _ in range(rng.choice([1, 3, 40])):
        record = _generate_posting_record(rng)
        fields = [record.get(name) for name in columns]
        writer.writerow(rng.choice([fields] * 12 + [fields[:-1], [*fields, ""], []]))
    bom = rng.choice(["", "\N{BYTE ORDER MARK}"])
    return bom + buffer.getvalue().removesuffix(rng.choice(["", line_end]))


def _generate_run_log(rng: Random) -> list[dict]:
    rows = []
    base_times = [
        datetime(2023, 3, 12),
        datetime(2023, 3, 31, 22),
        datetime(2024, 1, 1),
    ]
    for _ in range(600):
        started_at = rng.choice(base_times) + timedelta(minutes=30 * rng.randrange(8))
        duration_sec = rng.choice([0.0, 0.000001, 1800.0, 1800.5, 3600.0])
        row = {
            "run_id": f"run-{rng.choice([0, rng.randrange(150), rng.randrange(150)])}",
            "step_name": rng.choice(["load", "load", "mart", "Mart"]),
            "sql_file": "step",
            "table_name": rng.choice(["a", "a", "b", None]),
            "status": rng.choice(["SUCCESS"] * 6 + ["FAILED", "failed"]),
            "rows_affected": rng.choice([None, 0, 89, 90, 100, 2**62]),
            "started_at": started_at,
            "finished_at": started_at + timedelta(seconds=duration_sec),
            "duration_sec": duration_sec,
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows
