from __future__ import annotations

from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import col

from hiremart.functions import dates
from hiremart.functions.fields import (
    LOSSLESS_FIELD_PATTERNS,
    format_field,
    is_malformed,
    parse_field,
)
from tests.awkward import MALFORMED_FIELDS
from tests.builders import create_df_from_ddl
from tests.comparison import assert_rows

VALID_VALUES_BY_TYPE = {
    "bigint": {
        " 7 ": 7,
        "+007": 7,
        "-9223372036854775808": -(2**63),
        "0" * 30 + "1": 1,
    },
    "boolean": {"TRUE": True, " fAlse ": False},
    "double": {"5": 5.0, " -0.25": -0.25, "+1.50": 1.5},
    "timestamp_ntz": {" 2023-03-12 02:30:00 ": datetime(2023, 3, 12, 2, 30)},
}


@pytest.mark.parametrize("sql_type", VALID_VALUES_BY_TYPE)
def test_parses_valid_empty_and_malformed_fields(spark, sql_type):
    expected = [
        *(
            (text, value, False)
            for text, value in VALID_VALUES_BY_TYPE[sql_type].items()
        ),
        *((text, None, False) for text in (None, "", "  ")),
        *((text, None, True) for text in MALFORMED_FIELDS[sql_type]),
    ]
    field = col("field")
    fields_df = create_df_from_ddl(spark, "field string", [row[:1] for row in expected])
    parsed_df = fields_df.select(
        field, parse_field(field, sql_type), is_malformed(field, sql_type)
    )
    assert parsed_df.collect() == expected


def test_doubles_of_any_magnitude_round_trip(spark):
    rows = [
        (x,)
        for x in (0.1, -1e7, 12345678.9, 1e-5, 5e-324, 1.7976931348623157e308, None)
    ]
    formatted = format_field(col("value"), "double")
    df = create_df_from_ddl(spark, "value double", rows)
    assert df.select(parse_field(formatted, "double")).collect() == rows


def test_date_functions_ignore_dst_gap(spark):
    gap_timestamp = dates.timestamp_ntz_literal(
        datetime(2023, 3, 12, 2, 30, 0, 250_000)
    )
    result_df = spark.range(1).select(
        dates.month_start(gap_timestamp),
        dates.hour_start(gap_timestamp),
        dates.seconds_between(
            dates.timestamp_ntz_literal(date(2023, 3, 12)), gap_timestamp
        ),
        dates.month_label(gap_timestamp),
    )
    assert result_df.first() == (
        date(2023, 3, 1),
        datetime(2023, 3, 12, 2),
        9000.25,
        "2023-03",
    )


@pytest.mark.parametrize(
    ("sql_type", "values"),
    [
        ("double", [nan, inf, -inf]),
        ("timestamp_ntz", [datetime(2023, 3, 12, 2, 30, 0, 1)]),
    ],
)
def test_special_values_are_preserved_or_rejected_but_never_truncated(
    spark, sql_type, values
):
    formatted = format_field(col("value"), sql_type)
    df = create_df_from_ddl(spark, f"value {sql_type}", [(value,) for value in values])
    parsed = parse_field(formatted, sql_type, LOSSLESS_FIELD_PATTERNS)
    result_df = df.select(parsed, is_malformed(formatted, sql_type))
    assert_rows(result_df, [(value, True) for value in values])
