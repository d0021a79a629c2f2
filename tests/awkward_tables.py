"""Small input tables covering edge cases. All rows, including the malformed ones, are synthetic."""

import random
from collections import defaultdict

from meterloom.functions.epoch import (
    DAY_MS,
    MIN_EPOCH_MS,
    HOUR_MS,
    MAX_EPOCH_MS,
    MINUTE_MS,
)
from meterloom.policy import BILLABLE_NAMES
from tests.support import Event, cycle_id, make_event, label, to_csv_line, ms

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

# The last two ids sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = (
    "",
    "",
    "e1",
    "e2",
    "e10",
    "E1",
    "é",
    "é",
    "a b",
    "a!",
    "a",
    "～",
    "\U0001f600",
)
NAMES = (
    *BILLABLE_NAMES[4:6] * 5,
    *BILLABLE_NAMES[-3:] * 3,
    *(
        "",
        "Login",
        "structurestarted",
        "Structure Ended",
        "StructurEnded",
        "StructureFailed",
    ),
)
# Month boundaries in UTC and Chicago, plus a DST gap in the test session's time zone.
BASE_TIMES_MS = (
    ms("2023-11-01 05:00"),
    ms("2024-01-01 00:00"),
    ms("2024-01-31 23:50"),
    ms("2024-02-01 06:00"),
    ms("2024-03-01 00:00"),
    ms("2024-09-29 03:00"),
)
OFFSETS_MS = (
    0,
    0,
    -1,
    1,
    59_999,
    2 * MINUTE_MS,
    599_999,
    600_000,
    HOUR_MS,
    DAY_MS,
    -7 * DAY_MS,
    7 * DAY_MS,
)
EXTREME_TIMES = (
    MIN_EPOCH_MS + DAY_MS,
    ms("1582-10-10"),
    -1_200_001,
    -1,
    0,
    ms("2044-05-05"),
    MAX_EPOCH_MS,
)
OUT_OF_RANGE_TIMES = (LONG_MIN, MIN_EPOCH_MS - 1, MAX_EPOCH_MS + 1, LONG_MAX)
INVALID_TIME_STRINGS = (
    *(
        "",
        " ",
        "1.5",
        "1e3",
        "0x1F",
        "1_000",
        "--1",
        "+",
        "١٢٣",
        "12\x7f",
        "1 2",
        "7L",
        "9" * 25,
    ),
    *map(str, OUT_OF_RANGE_TIMES),
)
FORMATTED_TIME_STRINGS = (
    *(
        "2024-02-29 23:59:59.999",
        " 0001-01-01 00:00:00.000\t",
        "1582-10-10 00:00:00.000",
        "2024-09-29 03:00:00.000",
    ),
    *(
        "2023-02-29 00:00:00.000",
        "0000-01-01 00:00:00.000",
        "2024-01-01 24:00:00.000",
        "2024-01-01 00:00:60.000",
    ),
    *(
        "2024-1-01 00:00:00.000",
        "2024-01-01T00:00:00.000",
        "2024-01-01 00:00:00",
        "２０２４-01-01 00:00:00.000",
        "",
    ),
)


def generate_tables(seed=0):
    """Generate rows for each input table, skewed so that one billing record has about a third of the events."""
    rng = random.Random(seed)
    events = _generate_events(rng)
    return {
        "usage_messages": _generate_messages(
            rng, [event for event in events if rng.random() < 0.7]
        ),
        "metered_events": [event for event in events if rng.random() < 0.9]
        + _make_unserializable_events(),
        "billing_store": _generate_store_records(rng, events),
        "invoice_revisions": _generate_revisions(rng),
        "unit_prices": _generate_prices(rng, events),
        "billable_lists": [
            ("one", "Login"),
            ("one", "Login"),
            ("one", NAMES[0]),
            ("", ""),
            ("none", None),
        ],
    }


def _generate_events(rng):
    def make_random_event(time_ms):
        event_id = (
            rng.choice(EDGE_CASE_IDS)
            if rng.random() < 0.4
            else f"{rng.getrandbits(32):x}"
        )
        user = rng.choice(("ann", "Ann", "", None))
        correlation_id = rng.choice(("r1", "r1", "r2", "", None))
        return Event(
            event_id,
            rng.choice(NAMES),
            rng.choice(("wf", "")),
            user,
            rng.choice(("s1", "S1", "")),
            correlation_id,
            time_ms,
        )

    events = [
        make_random_event(rng.choice(BASE_TIMES_MS) + rng.choice(OFFSETS_MS))
        for _ in range(400)
    ]
    events += [
        make_random_event(BASE_TIMES_MS[1] + rng.randrange(20 * DAY_MS))
        for _ in range(100)
    ]
    events += [
        make_random_event(time_ms)
        for time_ms in (*EXTREME_TIMES, *OUT_OF_RANGE_TIMES) * 3
    ]
    events += [
        make_random_event(BASE_TIMES_MS[2] + rng.randrange(40) * 15_000)._replace(
            event_name=NAMES[0],
            workflow_name="wf",
            subscription_id="s1",
            correlation_id="r1",
        )
        for _ in range(300)
    ]
    for index in range(20):
        events.append(
            make_event(
                "chain",
                BASE_TIMES_MS[0],
                user=f"u{index // 2}",
                subscription=f"c{(index + 1) // 2 * 7 % 11}",
            )
        )
    return events + rng.sample(events, 60) + [events[0]] * 40


def _make_unserializable_events():
    return [
        make_event(event_id, BASE_TIMES_MS[2], NAMES[0], subscription="s1")
        for event_id in ("z,a", "a\nb", "a\r", " a", "a\x00", "a\tb")
    ]


def _generate_messages(rng, events):
    def choose_publish_time(event):
        if not MIN_EPOCH_MS <= event.timestamp_ms <= MAX_EPOCH_MS or rng.random() < 0.1:
            return rng.choice((None, None, *BASE_TIMES_MS, *OUT_OF_RANGE_TIMES))
        window_start_ms = event.timestamp_ms - event.timestamp_ms % 600_000
        boundary_ms = (
            window_start_ms
            + rng.choice((600_000, 1_200_000, 600_000 + 3 * DAY_MS))
            - rng.randrange(2)
        )
        return (
            boundary_ms
            if rng.random() < 0.25
            else event.timestamp_ms + rng.randrange(-2, 10) * MINUTE_MS
        )

    def serialize_event(event):
        padded = ",".join(f" {'' if value is None else value}\t\x01" for value in event)
        signed = to_csv_line(event._replace(timestamp_ms=f"{event.timestamp_ms:+030d}"))
        return rng.choice(
            (
                padded,
                signed,
                *(
                    to_csv_line(event) + suffix
                    for suffix in ("", ",x,y,z", ",,", "\r\n")
                ),
            )
        )

    timestamped_lines = [
        (serialize_event(event), choose_publish_time(event)) for event in events
    ]
    malformed_lines = [
        None,
        "",
        ",,,,,,",
        "a,b,c",
        "a,b,c,d,e,f,",
        "a,b,c,d,e,f,,,,x",
        'a,b,"c,d",e,f,g,1',
        "a;b;c;d;e;f;1",
    ]
    malformed_lines += [
        f"b,{NAMES[0]},wf,,s1,r1,{invalid_time},{rng.choice(FORMATTED_TIME_STRINGS)}"
        for invalid_time in INVALID_TIME_STRINGS
    ]
    malformed_lines += [
        f"b,{NAMES[0]},wf,,s1,r1,n/a,{formatted_time},x"
        for formatted_time in FORMATTED_TIME_STRINGS
    ]
    timestamped_lines += [
        (text, rng.choice((None, *BASE_TIMES_MS))) for text in malformed_lines
    ]
    messages = [
        (message_id, text, time_ms)
        for message_id, (text, time_ms) in enumerate(timestamped_lines)
    ]
    messages += rng.sample(messages, 40)
    rng.shuffle(messages)
    return messages


def _generate_store_records(rng, events):
    ids_by_key = defaultdict(list)
    for event in events:
        if MIN_EPOCH_MS <= event.timestamp_ms <= MAX_EPOCH_MS and rng.random() < 0.8:
            key = (
                cycle_id(event.timestamp_ms),
                event.subscription_id,
                event.event_name,
                event.workflow_name,
            )
            ids_by_key[key].append(event.id)
    edge_case_cycles = [
        formatted_time + "01-2024" for formatted_time in FORMATTED_TIME_STRINGS
    ]
    edge_case_cycles += [
        "",
        "13-2024",
        "2024-01-01 00:00:00.00001-2024\n",
        "2024-01-01 00:00:00.00013-2024",
        "a/b=c",
    ]
    ids_by_key.update(
        {(cycle, "s1", NAMES[0], "wf"): ["e1", "", "e1"] for cycle in edge_case_cycles}
    )
    return [
        (*key, rng.choice((1050, 1050, 975.5, 0, -1050)) * len(ids), ",".join(ids))
        for key, ids in ids_by_key.items()
    ]


def _generate_revisions(rng):
    return [
        (
            rng.choice(("s1", "s1", "")),
            NAMES[0],
            "wf",
            rng.randrange(-1, 4) * 1050.0,
            rng.choice(EDGE_CASE_IDS),
            label(rng.choice((BASE_TIMES_MS[0],) * 6 + BASE_TIMES_MS)),
            rng.choice((None, *range(-1, 12))),
        )
        for _ in range(300)
    ]


def _generate_prices(rng, events):
    def choose_valid_from():
        return (
            rng.choice(OUT_OF_RANGE_TIMES)
            if rng.random() < 0.1
            else rng.choice(BASE_TIMES_MS) + rng.choice(OFFSETS_MS)
        )

    keys = [
        (event.subscription_id, event.event_name, event.workflow_name)
        for event in rng.sample(events, 150)
    ]
    return [
        (index, *key, choose_valid_from(), rng.choice((None, 0.0, index + 0.1)))
        for index, key in enumerate(keys)
    ]
