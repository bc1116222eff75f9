"""Synthetic retail data that covers the jobs' edge cases and boundary conditions.

Values are sampled from small sets, so ties are common and gaps of exactly 30 minutes, 24 hours and 90
days occur. The corrupted CSV records and invalid scores are also synthetic.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from lapsewatch.schemas import INVOICE_EXPORT_SCHEMA
from tests.builders import make_line, score

MARKETPLACE_CUSTOMER_ID = 7
CUSTOMERS = [*range(-2, 45), 2**53 + 1, 2**53 + 2, 2**63 - 1]
PRICES = ["0.005", "0.015", "0.125", "2.5", "100", "499.9975", "999.995", "2500"]
COUNTRIES = [
    "Brevland",
    "Brevland",
    "brevland",
    "Brevland ",
    "",
    "Châlon",
    "Châlon",
    "\U0001f3dd",
    "Ｚ",
]

# Gaps between trading days leave whole months empty. Day 70 at 02:30 falls in the test time zone's DST gap.
HISTORY_DAYS = [0, 1, 2, 30, 31, 70, 89, 160, 161, 179, 180, 250, 251, 270, 339, 340]
FEED_DAYS = [160, 251, 300, 339, 340, 341, 342, 360, 430, 431, 432, 450, 521, 522, 540]
MINUTES = [0, 0, 30, 60, 91, 150, 150, 1439]
EDGE_CASE_RECORDS = [
    '1001,A1,"7"" CAFÉ, BLUE",+2,03/07/2023 09:05,2.50005,17.9,"Zelmark, Republic of"',
    '#1002,A\\1,"back\\",-0,3/12/2023 2:30,-1.00005,9223372036854775807.0,"open, to the end',
    ' C1003 , na ,"",007,2/29/2024 0:00,3,-4.0, ',
    '1004,"NA",NULL,N/A,null,NaN,nan,',
    '1005,A1,"""",1,1/1/2024 23:59,1,5,ÿ\tX\rY',
    '1006,A1,"\x00,",1,1/1/2024 23:59,1,5,"',
    ",,,,,,,",
]


def _generate_lines(rng: random.Random, days: list[int], count: int) -> list[dict]:
    lines = []
    for _ in range(count):
        sold_at = datetime(2023, 1, 1) + timedelta(
            rng.choice(days), minutes=rng.choice(MINUTES)
        )
        base_line = make_line(
            customer=(
                MARKETPLACE_CUSTOMER_ID
                if rng.random() < 1 / 3
                else rng.choice(CUSTOMERS)
            ),
            when=sold_at + timedelta(microseconds=rng.random() < 0.1),
            price=rng.choice([*PRICES, *PRICES, "0", "-3"]),
            quantity=rng.choice([1, 1, 1, 1, 2, 2, 2, 0, -1]),
            invoice=rng.choice(["", "", "", "", "", "C", "c", " C"])
            + str(rng.randrange(25)),
            product=rng.choice(["A1", "a1", "A1 ", "", *"BCDEFGHIJK"]),
            country=rng.choice(COUNTRIES),
            description=rng.choice(["MUG", "", "見本"]),
        )
        lines.append(base_line)
        if rng.random() < 0.25:
            delay = timedelta(minutes=rng.choice([-1, 0, 30, 1440, 1441]))
            cancellation = {
                "invoice_no": "C9",
                "quantity": rng.choice([-1, -2, -3]),
                "invoice_date": sold_at + delay,
            }
            repurchase = {
                "invoice_no": "77",
                "invoice_date": sold_at + delay * rng.randrange(2),
            }
            lines += [base_line | cancellation, base_line | repurchase]
    return [
        {name: None if rng.random() < 0.03 else value for name, value in line.items()}
        for line in lines
    ]


def _generate_feed(rng: random.Random) -> list[dict]:
    delays = [
        timedelta(seconds=seconds) for seconds in (-1, 0, 0, 60, 259_200, 259_201)
    ]
    feed = []
    for line_id, line in zip(
        rng.sample(range(10_000), 1_000), _generate_lines(rng, FEED_DAYS, 200)
    ):
        # Most lines are posted long after the sale, with posting times concentrated in a few months.
        base_time = max(
            line["invoice_date"] or datetime.min, datetime(2024, 5, 30)
        ).replace(microsecond=0)
        feed.append(
            {"line_id": line_id, "posted_at": base_time + rng.choice(delays), **line}
        )
    feed += rng.choices(feed, k=40) + feed[:1] * 100
    rng.shuffle(feed)
    return feed


def _generate_stored_scores(rng: random.Random) -> list[dict]:
    revenues = [
        "-25.50",
        "0",
        "0.01",
        "50",
        "999.99",
        "1000",
        "4999.99",
        "5000",
        "10000",
        "1234567.5",
    ]
    return [
        score(
            customer_id,
            "".join(rng.choices("1234512345123456", k=3)),
            rng.choice(revenues),
            recency=rng.choice([1, 90, 91, 120, 121, 300]),
            frequency=rng.randrange(1, 5),
        )
        for customer_id in [*range(20, 140), 2**63 - 1]
    ]


def _generate_audit_scores(rng: random.Random, stored_scores: list[dict]) -> list[dict]:
    faults = [{name: None} for name in stored_scores[0]]
    faults += [
        {"r_score": 0},
        {"f_score": 2**31 - 1},
        {"m_score": -1},
        {"rfm_score": 16},
        {"rfm_segment": "33"},
    ]
    faults += [
        {"monetary": Decimal("7.77")},
        {"recency": -3, "frequency": 9},
        {"customer_id": 999},
    ]
    audit_scores = stored_scores[10:] + stored_scores[10:20] + stored_scores[20:21] * 40
    return [
        row | rng.choice(faults) if rng.random() < 0.4 else row for row in audit_scores
    ]


def _generate_slicer_states() -> list[dict]:
    segments = [
        None,
        [],
        [None],
        ["Champions"],
        ["At Risk", "At Risk", None],
        ["lost", "Nobody"],
        ["Lost", "Others"],
    ]
    tiers = [None, [], ["Mid Value"], ["High Value", None, "Low Value"], ["none"]]
    pairs = [
        (selected_segments, selected_tiers)
        for selected_segments in segments
        for selected_tiers in tiers
    ]
    return [
        {"slicer_id": index, "segments": pair[0], "tiers": pair[1]}
        for index, pair in enumerate(pairs)
    ]


def _generate_draft_rules(rng: random.Random) -> list[dict]:
    return [
        {
            "rule_id": rule_id,
            "rule_set": rng.choice(["spring", "Spring", "autumn", ""]),
            "rule_order": rng.randrange(4),
            "segment_name": rng.choice(["Gold", "Silver", "Others"]),
            **{f"{s}_min": rng.choice([None, None, -1, 1, 2, 3, 4, 6]) for s in "rfm"},
            **{f"{s}_max": rng.choice([None, None, 0, 2, 3, 4, 5, 9]) for s in "rfm"},
        }
        for rule_id in range(40)
    ]
