"""Tests for wire format parsing. All input lines, including the malformed ones, are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from meterloom.functions.epoch import MIN_EPOCH_MS, MAX_EPOCH_MS
from meterloom.operators import parsing
from meterloom.schemas import EVENT_FIELDS, USAGE_MESSAGES
from tests.support import make_df, collect_rows


def parse(spark, lines):
    messages = make_df(
        spark,
        [(message_id, line, None) for message_id, line in enumerate(lines)],
        USAGE_MESSAGES,
    )
    parsed = collect_rows(
        parsing.parse_messages(messages), "message_id", "reject_reason", *EVENT_FIELDS
    )
    return [reason or tuple(values) for _, reason, *values in parsed]


def reference_parse(line):
    fields = [
        field.strip("".join(map(chr, range(33))))
        for field in (line or "").rstrip(",").split(",")
    ]
    if len(fields) < 7:
        return "too_few_fields"
    if (
        not re.fullmatch(r"[+-]?[0-9]+", fields[6])
        or not MIN_EPOCH_MS <= int(fields[6]) <= MAX_EPOCH_MS
    ):
        return "bad_timestamp"
    return (*fields[:6], int(fields[6]))


def test_parses_valid_lines_and_rejects_malformed_lines(spark):
    expected_by_line = {
        "e1,Login,wf,u,s,r,1000,1970-01-01 00:00:01.000": (
            "e1",
            "Login",
            "wf",
            "u",
            "s",
            "r",
            1000,
        ),
        " e10 ,\tLogin , wf ,u\x00, s ,r, +007\r\n,x,y": (
            "e10",
            "Login",
            "wf",
            "u",
            "s",
            "r",
            7,
        ),
        ",,,,,,-1": ("", "", "", "", "", "", -1),
        '"e",Login\xa0,a b,u,s,r,0': ('"e"', "Login\xa0", "a b", "u", "s", "r", 0),
        None: "too_few_fields",
        "": "too_few_fields",
        "e,Login,wf": "too_few_fields",
        "e,Login,wf,u,s,r,,": "too_few_fields",
        "e,Login,wf,u,s,r, ": "bad_timestamp",
        "e,Login,wf,u,s,r,,,,x": "bad_timestamp",
        "e,Login,wf,u,s,r,1.5": "bad_timestamp",
        "e,Login,wf,u,s,r,12\x7f": "bad_timestamp",
        "e,Login,wf,u,s,r,١٢": "bad_timestamp",
        "e,Login,wf,u,s,r,9223372036854775808": "bad_timestamp",
        f"e,Login,wf,u,s,r,{MAX_EPOCH_MS + 1}": "bad_timestamp",
        'e,Login,"w,f",u,s,r,1000': "bad_timestamp",
    }
    assert parse(spark, expected_by_line) == list(expected_by_line.values())


FIELD_STRATEGY = st.text(
    " \t\n\x00\x7f\x85\xa0+-.019aé\U0001f600", max_size=4
) | st.integers().map(str)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    lines=st.lists(
        st.lists(FIELD_STRATEGY, min_size=5, max_size=10).map(",".join),
        min_size=30,
        max_size=60,
    )
)
def test_parser_matches_reference_implementation(spark, lines):
    assert parse(spark, lines) == [reference_parse(line) for line in lines]
