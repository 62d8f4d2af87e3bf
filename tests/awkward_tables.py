"""Small input tables covering boundary values, ties, duplicates and hot keys.

All data is synthetic, including the deliberately corrupted payloads and text.
"""

import json
import math
import random
from decimal import Decimal

from tests.support import RUN_EPOCH, utc_from_epoch

INT64_MAX = 2**63 - 1
SECONDS_PER_DAY = 86_400
# Names that sort differently by code point and UTF-16 code unit, or differ only in case or spacing.
EDGE_CASE_NAMES = ["", " ", "a", "A", "a ", "￿", "\U0001f600"]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "17",
    "{}",
    "{bad",
    '[{"event_id": "x", "timestamp": 5, "device_id": 1, "reading_value": 1.0}]',
    '{"event_id": "x", "timestamp": "5", "device_id": 1, "reading_value": 99',
    '{"device_id": 1, "reading_value": 99.0,}',
    '{"EVENT_ID": "x", "Device_Id": 1, "reading_value": 99.0}',
    '{"relay": {"device_id": 1}, "reading_value": 99.0}',
    '{"event_id": "x", "timestamp": 5.0, "device_id": 1e0, "reading_value": 1e1}',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate randomly ordered rows for every input table, keyed by table name."""
    rng = _EdgeCaseRandom(seed)
    tables = {
        "sensor_readings": _generate_readings(rng),
        "sensor_messages": _generate_messages(rng),
        "sensor_points": _generate_points(rng),
        "feature_writes": _generate_feature_writes(rng),
        "device_labels": [
            (device_id, rng.mostly(rng.uniform(0, 400), None, math.nan))
            for device_id in range(-1, 14)
        ],
        "source_orders": _generate_source_orders(rng),
        "shop_customers": [
            (
                customer_id,
                rng.choice([None, *EDGE_CASE_NAMES, 'Ann, "Jr."\n']),
                rng.order_date(),
            )
            for customer_id in range(1, 30, 2)
        ],
        "raw_orders": _generate_raw_orders(rng),
        "warehouse_orders": _generate_warehouse_orders(rng),
        "consumer_offsets": _offsets(rng),
        "catalog_datasets": [
            (name, None) for name in [*EDGE_CASE_NAMES, *map(str, range(40)), "1", "2"]
        ],
        "lineage_edges": _generate_lineage_edges(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


class _EdgeCaseRandom(random.Random):
    def mostly(self, typical, *edge_cases):
        return typical if self.random() < 0.85 else self.choice(edge_cases)

    def device(self):
        return self.mostly(
            self.choice([1, self.randint(2, 12)]), None, 0, -1, INT64_MAX
        )

    def moment(self):
        """Return epoch seconds that often fall on or next to window and gap boundaries."""
        start = RUN_EPOCH - self.choice(
            [
                9 * SECONDS_PER_DAY,
                3 * SECONDS_PER_DAY + 3000,
                SECONDS_PER_DAY + 3000,
                6000,
            ]
        )
        return start + 300 * self.randrange(24) + self.choice([-1, 0, 0, 0, 1])

    def event_time(self, arrival_epoch):
        typical = arrival_epoch - self.choice([-1, 0, 0, 300, 600, 601, 3600])
        return self.mostly(typical, None, 0, -5, 1, arrival_epoch * 1000, INT64_MAX)

    def value(self):
        typical = self.choice([70.0, 70.01, 85.5, round(self.uniform(0, 100), 2)])
        return self.mostly(typical, None, 0.0, -0.0, 100.0, 100.01, -4.0, 1e30)

    def order_date(self):
        days_ago = self.choice([1, 2, 9, 30, 31, 62, 200])
        return self.mostly(
            utc_from_epoch(
                RUN_EPOCH
                - days_ago * SECONDS_PER_DAY
                + self.choice([-0.5, 0, 60, 60.25])
            ),
            None,
        )


def _generate_readings(rng):
    rows = []
    for i in range(500):
        arrival_epoch = rng.moment()
        event_id = rng.mostly(f"e{i}", None, *EDGE_CASE_NAMES)
        value = rng.mostly(rng.value(), math.nan, math.inf, -math.inf)
        arrived_at = utc_from_epoch(arrival_epoch + rng.choice([0, 0, 0.25]))
        rows.append(
            (event_id, rng.event_time(arrival_epoch), rng.device(), value, arrived_at)
        )
    periodic_rows = [
        (
            f"s{n}",
            RUN_EPOCH - 5 * SECONDS_PER_DAY + n // 2,
            1,
            90.0 if n % 27 == 26 else 40.0,
            utc_from_epoch(RUN_EPOCH),
        )
        for n in range(60)
    ]
    redelivered_rows = [(*row[:4], utc_from_epoch(RUN_EPOCH - 10)) for row in rows[:30]]
    duplicate_rows = [
        ("copy", RUN_EPOCH - 3000, 1, 75.0, utc_from_epoch(RUN_EPOCH - 900))
    ] * 100
    return (
        rows
        + periodic_rows
        + redelivered_rows
        + duplicate_rows
        + [(None, None, None, None, utc_from_epoch(RUN_EPOCH))]
    )


def _generate_messages(rng):
    rows = []
    offsets = [4093, -7, 2**40 - 2]
    for i in range(400):
        arrival_epoch = rng.moment()
        fields = {
            "event_id": rng.mostly(
                f"e{i}", "12", "true", "[", 12, True, {"a": 1}, *EDGE_CASE_NAMES
            ),
            "timestamp": rng.mostly(
                rng.event_time(arrival_epoch), "7", 7.5, 2**63, 9223372036
            ),
            "device_id": rng.mostly(rng.device(), "1", 1.5, [1], ""),
            "reading_value": rng.mostly(rng.value(), 71, "71", "NaN", True, {"raw": 1}),
        }
        included_fields = {
            key: value for key, value in fields.items() if rng.random() > 0.02
        }
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.mostly(1, 2, 1000)
        payload = rng.mostly(json.dumps(included_fields), *MALFORMED_PAYLOADS)
        rows.append(
            (partition, offsets[partition], utc_from_epoch(arrival_epoch), payload)
        )
    return rows


def _generate_points(rng):
    field_names = ["battery_level", "battery_level", "reading_value"]
    return [
        (
            write_id,
            rng.mostly("sensor_readings", "Sensor_Readings", "self_test"),
            rng.mostly(
                rng.choice(["1", "1", "2", None]), "", " 1", "01", "+1", "1.0", "a,\n"
            ),
            rng.mostly(
                rng.choice(field_names), "signal_dbm", "reboot_count", "Battery_Level"
            ),
            rng.mostly(rng.uniform(0, 100), math.nan, math.inf, 0.0),
            utc_from_epoch(rng.moment() + rng.mostly(0, 0.5, -0.5)),
        )
        for write_id in range(500)
    ]


def _generate_feature_writes(rng):
    return [
        (
            rng.device() or 99,
            write_id,
            rng.mostly(rng.uniform(0, 90), None, math.nan, 0.0),
            rng.mostly(rng.uniform(10, 100), None, 0.0, math.inf, -3.0),
            rng.mostly(rng.moment(), 0, -INT64_MAX),
        )
        for write_id in range(150)
    ]


def _generate_source_orders(rng):
    edge_case_amounts = ["0.01", "72.50", "72.51", "9999999"]
    return [
        (
            order_id,
            rng.choice([1, rng.randint(2, 20)]),
            Decimal(rng.mostly(rng.choice(["5.00", "7.25"]), *edge_case_amounts)),
            rng.order_date(),
        )
        for order_id in [*range(-1, 300), INT64_MAX]
    ]


def _generate_warehouse_orders(rng):
    rows = [
        (
            rng.mostly(rng.randint(0, 330), None, 7),
            rng.mostly(1, None, 2),
            rng.mostly(Decimal("5.00"), None, Decimal(0), Decimal("-99999999.99")),
            rng.mostly(
                utc_from_epoch(RUN_EPOCH - 14 * SECONDS_PER_DAY),
                None,
                utc_from_epoch(0.000001),
                utc_from_epoch(-(2**33)),
            ),
        )
        for _ in range(300)
    ]
    return rows + rows[:10] + [(None, None, None, None)]


def _generate_raw_orders(rng):
    parseable_ids = [
        " 7 ",
        "007",
        "+7",
        "7.0",
        "3.",
        ".5",
        "-1.9",
        "-.5",
        str(INT64_MAX),
    ]
    unparseable_ids = [
        None,
        "",
        " ",
        "x",
        "1e2",
        ".",
        "+",
        "7\n",
        "\t7",
        "٧",
        str(INT64_MAX + 1),
    ]
    amounts = ["1.005", "2.675", " 3. ", ".5", "1e2", "NaN", "1e999", "1d", "1,5"]
    amounts += ["123456789", None]
    dates = [
        None,
        "",
        " ",
        "2025-02-30 00:00:00",
        "2025-06-30T00:00:00",
        'a "b"\r\nc\\',
        "\n",
    ]
    rows = []
    for file_no, file_name in enumerate(
        [*EDGE_CASE_NAMES, "tidy", "bad_id", "bad_amount", "bad_customer"]
    ):
        for line_no in range(120 if file_no == 2 else 25):
            record = [
                str(rng.randint(1, 90)),
                str(rng.randint(1, 4)),
                "5",
                "2025-06-30 23:59:59",
            ]
            if file_name != "tidy":
                edge_cases = [
                    parseable_ids,
                    [*unparseable_ids, "10000000"],
                    amounts,
                    dates,
                ]
                record = [
                    rng.mostly(typical, *alternatives)
                    for typical, alternatives in zip(record, edge_cases)
                ]
            rows.append((file_name, line_no, *record))
    rows += [
        ("bad_id", 100 + n, raw_id, "1", "5", None)
        for n, raw_id in enumerate(unparseable_ids)
    ]
    return rows + [
        ("bad_amount", 100, "1", "1", "0.009", None),
        ("bad_customer", 100, "1", ".5", "-1", None),
        ("A", 100, "555", "3", "1e300", None),
        ("a", 200, "555", "4", "0.1", None),
    ]


def _offsets(rng):
    rows = []
    for consumer_partition, num_polls in [
        (("g", "t", 0), 260),
        (("g", "t", 1), 30),
        (("G", "t", 0), 30),
    ]:
        committed = latest = 0
        for poll in range(num_polls):
            latest = max(0, latest + rng.mostly(rng.choice([0, 1, 10]), -3, 11, 40))
            if rng.random() < 0.01:
                committed = latest = 0
            if poll % 130 > 110 or num_polls < 100:
                committed = rng.choice([committed, latest, latest - 10, latest - 11])
            polled_at = utc_from_epoch(RUN_EPOCH + 3600 * poll + rng.choice([0, 0.75]))
            row = (
                polled_at,
                *consumer_partition,
                rng.mostly(committed, None),
                rng.mostly(latest, None),
            )
            rows += [row] * rng.mostly(1, 0, 2)
    return rows


def _generate_lineage_edges(rng):
    chain = [(n, n + 1) for n in range(14)]
    cycles = [
        (20, 21),
        (21, 22),
        (22, 20),
        (22, 23),
        (23, 24),
        (24, 25),
        (25, 24),
        (25, 26),
        (5, 5),
    ]
    fan_out = [("a", n) for n in range(8, 34, 3)]
    special_cases = [
        (None, "a"),
        ("a", None),
        (None, None),
        ("nowhere", "a"),
        ("a", "nowhere"),
    ]
    special_cases += [("￿", "\U0001f600"), ("\U0001f600", "￿"), ("", " ")]

    def generate_attributes():
        names = rng.choices(["job", "job", "Job", None], k=rng.randrange(3))
        entries = [
            {"attr_name": name, "attr_value": rng.choice([None, *EDGE_CASE_NAMES])}
            for name in names
        ]
        return rng.mostly(entries, None, [None, *entries])

    edges = [
        tuple(None if node is None else str(node) for node in edge)
        for edge in chain + cycles + fan_out + special_cases
    ]
    return [
        (*edge, generate_attributes(), utc_from_epoch(rng.moment()))
        for edge in edges + edges[::3]
    ]
