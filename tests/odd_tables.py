"""Small test tables sampled from a few edge-case values per column, so that combinations occur frequently.

All names, addresses, messages and log lines are synthetic, and some are intentionally malformed.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta
from email.message import EmailMessage
from email.policy import SMTP
from itertools import cycle
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

TEXTS = [
    "a",
    "A",
    "a ",
    " a",
    "",
    "NULL",
    "café",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "\U0001f600",
    "\\",
]
# Just before the spring-forward DST transition in the test time zone.
START = datetime(2025, 3, 9, 1, 0)
TIME_GAPS = [
    timedelta(seconds=s)
    for s in (
        0,
        0,
        1e-6,
        59,
        359,
        360,
        1800,
        1859.999999,
        1860,
        1861,
        3660,
        7260,
        90000,
    )
]

CLAIM_VALUES = {
    "policy_number": ["P10", "P10", "P10", "p10", "P10 ", "P21", "P35", "P42", None],
    "months_insured": [0, 12, 120, -1, None],
    "has_claims": [True, False, None],
    "items_insured": [1, 7, None],
    "claim_reference": ["C1", "C2", "c2", "C3", None],
    "insured_name": [*TEXTS, None],
    "policy_start_date": ["2020-01-01", "", None],
    "date_of_loss": ["2025-01-01", None],
    "date_reported": [
        "2025-04-15",
        "2025-04-16",
        "2025-07-16",
        "2025-02-30",
        "2025-7-1",
        " 2025-07-01",
        "soon",
        None,
    ],
    "claim_status": ["Open", "open", "Open ", "Pending", None],
    "loss_type": ["Fire", None],
    "paid_amount": [10000.0, 10000.01, -5.5, 0.0, None],
    "reserve_amount": [0.0, -0.0, 1.5, None],
    "total_incurred": [2.25, 1e9, None],
    "claim_propensity": [0.5, None],
    "broker_id": ["B1", "B2", "b1", "", None],
}
POLICY_COLUMNS = """policy_number months_insured has_claims insured_name policy_start_date reserve_amount
    total_incurred claim_propensity broker_id""".split()
SHEET_COLUMNS = "visited_at full_name email company team_size wants_demo favorite_color comments".split()
CELLS = [
    "7",
    " -7 ",
    "+7",
    "1.50",
    "1.",
    "1e3",
    "1,250.00",
    "9223372036854775808",
    "TRUE",
    " false",
    "yes",
    "n/a",
]


def write_edge_case_tables(
    output_dir: Path, seed: int = 1, max_rows: int | None = None
) -> str:
    """Write each table as Parquet, limited to ``max_rows`` if set, and return the output directory."""
    for builder in _BUILDERS:
        table = pa.Table.from_pylist(builder(Random(seed)))
        type_overrides = _NARROW_TYPES.get(builder.__name__, {})
        schema = pa.schema(
            [
                (field.name, type_overrides.get(field.name, field.type))
                for field in table.schema
            ]
        )
        pq.write_table(
            table.cast(schema)[:max_rows], output_dir / f"{builder.__name__}.parquet"
        )
    return str(output_dir)


def make_log_line(feed: str, time: str, event: int, user: str = "7", **fields) -> str:
    """Build a valid log line for the feed, using defaults for omitted fields."""
    defaults = {
        "web": {"path": "/", "referrer": "/", "user_agent": '""'},
        "cart": {
            "cart_id": 1,
            "action": "add",
            "product_id": 1,
            "quantity": 1,
            "price": 1,
        },
        "purchase": {
            "cart_id": 1,
            "order_id": 1,
            "total": 1,
            "currency": "USD",
            "payment_method": "card",
        },
    }[feed]
    payload = " ".join(
        f"{name}={fields.get(name, value)}" for name, value in defaults.items()
    )
    return f"{time} event_id={event:08x}-0000-4000-A000-000000000000 type={feed} user_id={user} {payload}"


def mail(
    *attachments: tuple[str, str],
    encoding: str = "base64",
    disposition: str = "attachment",
) -> EmailMessage:
    """Build an email with the given ``(filename, text)`` attachments."""
    message = EmailMessage()
    message["Subject"] = "Claims return"
    message.set_content("See the attachments.")
    for name, text in attachments:
        message.add_attachment(
            text.encode(),
            "text",
            "csv",
            filename=name,
            cte=encoding,
            disposition=disposition,
        )
    return message


def _generate_rows(random: Random, count: int, **choices: list) -> list[dict]:
    return [
        {name: random.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _generate_timestamps(
    random: Random, count: int, start: datetime = START
) -> list[datetime]:
    return [start := start + random.choice(TIME_GAPS) for _ in range(count)]


def _generate_csv_text(random: Random, choices: dict[str, list]) -> str:
    header = random.sample(
        list(choices), random.randint(len(choices) - 4, len(choices))
    )
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=random.choice(["\n", "\r\n"]))
    writer.writerow(header)
    for record in _generate_rows(
        random, random.choice([0, 1, 6]), **{name: choices[name] for name in header}
    ):
        fields = [*record.values(), "surplus"]
        writer.writerow(
            fields[
                : random.choice(
                    [0, 3, len(header), len(header), len(header), len(fields)]
                )
            ]
        )
    return random.choice(["", "\ufeff"]) + buffer.getvalue().removesuffix(
        random.choice(["", "\r\n"])
    )


def event_history(random: Random) -> list[dict]:
    return _generate_rows(
        random,
        500,
        event_id=["a", "b", "B", "", None, *map(str, range(12))],
        event_time=[
            None,
            *_generate_timestamps(random, 45),
            *_generate_timestamps(random, 25, datetime(2024, 12, 15)),
        ],
        user_id=["guest", "guest", "guest", "2", "10", "02", "", "é", None],
        user_action=[
            "web",
            "web",
            "cart_add",
            "cart_remove",
            "purchase",
            "Purchase",
            "purchase_retry",
            " ",
            "",
            None,
        ],
        loaded_at=[
            START + timedelta(days=7 * week, minutes=90, microseconds=1500)
            for week in range(4)
        ],
    )


def activity_logs(random: Random) -> list[dict]:
    times = [
        f"{time.isoformat()}{zone}"
        for time in _generate_timestamps(random, 12)
        for zone in ("Z", "Z", "+05:30", "-01:00")
    ]
    names = [
        "web_a.log.1",
        "web_b +%41.log.2",
        "web_.log.",
        "cart_a.log.1",
        "cart_a.log.2",
        "purchase_a.log.1",
    ]
    names += [
        "purchase_a.log.10",
        "web_a.log",
        "Web_a.log.1",
        "audit_a.log.1",
        "cartxa.log.1",
    ]
    rows = []
    for name, delay in zip(
        names,
        cycle([timedelta(20), timedelta(microseconds=1), timedelta(0), timedelta(2)]),
    ):
        modified_at = datetime(2025, 1, 1) + delay
        records = _generate_rows(
            random,
            60,
            time=[*times, "2025-02-30T00:00:00Z", "2025-01-01T25:00:00Z"],
            event=list(range(150)),
            user=["guest", "guest", "7", "07", "x_1"],
            path=["/", "/a", "/a?b=1", "/A", "/trap"],
            referrer=["/", "/a?c", "/b"],
            user_agent=['""', '"x user_id=9 "y""', '"$1 \\ ü\u2028"'],
            cart_id=list(range(2 if name.startswith("purchase") else 4)) + ["c"],
            action=["add", "add", "remove", "Add"],
            product_id=["+007", "-1", "2147483648"],
            quantity=["1", "3", "-2", "0", "2147483647", "-2147483648", "2147483648"],
            price=["1", "1.005", "-0.015", "+2.994999"],
            order_id=list(range(25)),
            total=["1", "1.005", "-3.5"],
        )
        messages = []
        for record in records:
            feeds = ["web", "cart", "purchase"]
            line = make_log_line(
                random.choice(feeds + [feed for feed in feeds if feed in name] * 20),
                **record,
            )
            malformed = [
                "",
                line[:50],
                line + " ",
                " " + line,
                line.replace(" ", "\t", 1),
                "-- restarted (%{x}) --",
            ]
            messages.append(random.choice([*malformed, *messages[-4:], *[line] * 25]))
        rows += [
            {
                "file_name": name,
                "line_no": line_no,
                "file_modified": modified_at,
                "message": message,
            }
            for line_no, message in enumerate(messages, 1)
        ]
    return rows


def claim_mails(random: Random) -> list[dict]:
    choices = {**CLAIM_VALUES, "Policy_Number": TEXTS, "insured_country": CELLS}
    choices.update(
        {
            name: choices[name] * 4 + CELLS
            for name in ("months_insured", "has_claims", "paid_amount")
        }
    )
    names = ["TPA_Claim_Data.csv"] * 4 + [
        "TPA_Claim_Data_rév.csv.csv",
        "tpa_claim_data.csv",
        "TPA_Claim_Data.CSV",
    ]
    bounds = [
        datetime(2024, 11, 27),
        datetime(2024, 12, 27),
        datetime(2025, 6, 16),
        datetime(2025, 7, 16),
    ]
    times = [
        *bounds,
        *(bound - timedelta(microseconds=1) for bound in bounds),
        *_generate_timestamps(random, 8),
    ]
    emails = []
    for mail_id in random.sample(range(100), 50):
        files = [
            (random.choice(names), _generate_csv_text(random, choices))
            for _ in range(random.choice([0, 1, 1, 2]))
        ]
        encoding = random.choice(["base64", "quoted-printable", "8bit"])
        message = mail(
            *files,
            encoding=encoding,
            disposition=random.choice(["attachment"] * 8 + ["inline"]),
        )
        if random.random() < 0.2:
            message, forwarded = (
                mail((names[0], _generate_csv_text(random, choices))),
                message,
            )
            message.add_attachment(forwarded)
        elif files and random.random() < 0.1:
            message = message.get_payload()[-1]
        emails.append(
            {
                "mail_id": mail_id,
                "received_at": random.choice(times),
                "seen": random.random() < 0.2,
                "raw_message": message.as_bytes(policy=SMTP),
            }
        )
    return emails


def claim_history(random: Random) -> list[dict]:
    rows = _generate_rows(
        random,
        70,
        **CLAIM_VALUES,
        date_loaded=[date(2025, month, 15) for month in (1, 2, 3)],
    )
    return [
        {"row_id": row_id, **row}
        for row_id, row in zip(random.sample(range(-50, 500), 70), rows)
    ]


def policy_dim(random: Random) -> list[dict]:
    choices = {
        **CLAIM_VALUES,
        "has_claims": [0, 1, -2, None],
        "policy_number": ["P10", "P21", "P99", None],
    }
    rows = _generate_rows(random, 8, **{name: choices[name] for name in POLICY_COLUMNS})
    return [*rows, rows[0], {**rows[1], "policy_number": "P35", "broker_id": "B1"}]


def taxi_trips(random: Random) -> list[dict]:
    pickups = [
        datetime(2025, 2, 28, 23, 59, 30),
        datetime(2008, 1, 1),
        *_generate_timestamps(random, 8),
    ]
    pickups += [datetime(2025, 3, day, 12) for day in range(1, 15)]
    trips = []
    for _ in range(250):
        pickup = random.choice(pickups)
        dropoff = pickup + random.choice(TIME_GAPS) * random.choice([1, 1, -1])
        trips += _generate_rows(
            random,
            1,
            file_month=["2024-12", "2025-01", "2025-03", "2025-04", "2025-07"],
            tpep_pickup_datetime=[pickup] * 9 + [None],
            tpep_dropoff_datetime=[dropoff] * 9 + [None],
            pu_location_id=[1, 1, 2, None],
            passenger_count=[1, None],
            trip_distance=[1.5, None],
            total_amount=[12.5, -12.5, 0.0, 48211.75, None],
        )
    return trips


def weather_payloads(random: Random) -> list[dict]:
    def generate_payload(days: range) -> str:
        metrics = {
            "temperature_2m_mean": [-0.1, -0.0, 0, 4.9, 5, -5.0, 11.5],
            "wind_speed_10m_max": [1, 7.5, 20.25],
            "precipitation_hours": [0, 0.0, 2, 3, 9, None],
            "sunshine_duration": [
                0,
                1234.56,
                35999.1,
                4518,
                1236.6,
                -4518,
                0.036,
                3.6e7,
            ],
        }
        daily = {
            name: random.choices(values, k=len(days) + random.randint(-1, 1))
            for name, values in metrics.items()
        }
        return json.dumps(
            {
                "daily": {**daily, "time": [f"2025-03-{day:02d}" for day in days]},
                "unit": "s",
            },
            indent=1,
        )

    payloads = {
        datetime(2025, 3, 9, 2, 30): generate_payload(range(1, 8)),
        datetime(
            2025, 4, 15, 23, 59
        ): '{"daily": {"time": ["2025-02-28", "2025-03-02"]}}',
        datetime(2025, 5, 1): '{"daily": {"time": []}}',
        datetime(2025, 7, 15, 6): generate_payload(range(3, 15)),
        datetime(2025, 7, 15, 7): generate_payload(range(1, 20))[:-8],
        datetime(2025, 7, 15, 8): generate_payload(range(1, 20)) + " oops",
        datetime(2025, 7, 15, 9): f"[{generate_payload(range(1, 20))}]",
        datetime(2025, 7, 15, 10): '{"daily": {"time": "2025-03-01"}}',
        datetime(2025, 7, 15, 11): "{'daily': {'time': ['2025-03-01']}}",
        datetime(2025, 7, 15, 12): "",
        datetime(2025, 7, 16): generate_payload(range(4, 16)),
        datetime(2025, 7, 17): '{"error": true}',
    }
    return [
        {"fetched_at": fetched_at, "payload": payload}
        for fetched_at, payload in payloads.items()
    ]


def customer_leads(random: Random) -> list[dict]:
    phones = [
        "",
        "",
        " ",
        "x@y",
        *(f"{pad}0{number}" for number in range(120) for pad in ("", " ")),
    ]
    rows = _generate_rows(
        random,
        60,
        **dict.fromkeys(
            [
                "first_name",
                "last_name",
                "company_name",
                "address",
                "city",
                "county",
                "postal",
            ],
            TEXTS,
        ),
        phone1=phones,
        phone2=phones + [""] * 60,
        email=[
            "",
            "x@y",
            " X@Y",
            "É@y",
            "é@y",
            *(f"{number}@y" for number in range(40)),
        ],
        web=TEXTS,
        deal_value=[0, 3999, 4000, 4000, 2_000_000_000],
        load_no=[1, 1, 1, 2, 5],
    )
    return [
        *rows,
        *rows[:5],
        *[
            {**rows[0], "email": " ", "phone1": "", "phone2": blank}
            for blank in ("", "", " ")
        ],
    ]


def sheet_exports(random: Random) -> list[dict]:
    choices = dict.fromkeys([*SHEET_COLUMNS, "Email"], TEXTS + CELLS)
    return [
        {
            "export_id": i,
            "fetched_at": START,
            "csv_text": _generate_csv_text(random, choices),
        }
        for i in range(20)
    ]


def customer_snapshots(random: Random) -> list[dict]:
    def generate_customers(count: int) -> list[dict]:
        names = {
            "first_name": ["a", "A", "two\nlines", None],
            "last_name": ["\U0001f600", None],
        }
        return _generate_rows(
            random,
            count,
            seq=[None, *range(25)],
            **names,
            age=[-7, None],
            state=["X"],
            zip=["007", ""],
        )

    rows, current = [], generate_customers(20)
    for step in range(6):
        taken_at = START + step * timedelta(minutes=45, microseconds=1)
        # One snapshot has no valid rows, and another is identical to the previous snapshot.
        snapshot = [{**current[0], "seq": None}] if step == 1 else current
        rows += [{**row, "taken_at": taken_at} for row in snapshot]
        current = (
            current
            if step == 2
            else random.choices(current, k=20) + generate_customers(8)
        )
    return rows


def lead_reports(random: Random) -> list[dict]:
    statuses = ["New", "New", "new", "New ", "", "Qualified", "Converted", "Lost", None]
    rows = []
    for week in range(4):
        common = {
            "lead_source": "Web, form",
            "owner_name": None,
            "pulled_at": START + timedelta(weeks=week, hours=1.5),
        }
        lead_ids = random.sample(range(30), 22)
        rows += [
            {"lead_id": lead_id, "status": random.choice(statuses), **common}
            for lead_id in lead_ids
        ]
        rows += [
            {"lead_id": 98, "status": "Parked", **common},
            {"lead_id": 99, "status": f"Only{week % 2}", **common},
        ]
    return rows


def raw_customer_data(random: Random) -> list[dict]:
    texts = [
        *TEXTS,
        None,
        "\r",
        "\N{LINE SEPARATOR}\t",
        "e\N{COMBINING ACUTE ACCENT}",
        "007",
        "#",
        "long " * 4000,
    ]
    text_columns = "first_name last_name email gender ip_address phone_number date_of_birth ssn address city state"
    numbers = [0, -1, 2**62, None]
    rows = _generate_rows(
        random,
        25,
        id=[1, 2, None],
        **dict.fromkeys([*text_columns.split(), "postal_code", "country"], texts),
        account_balance=numbers,
        loyalty_points=numbers,
        signup_date=texts,
        notes_extra=texts,
    )
    return [*rows, rows[0], dict.fromkeys(rows[0])]


_BUILDERS = [
    event_history,
    activity_logs,
    claim_mails,
    claim_history,
    policy_dim,
    taxi_trips,
    weather_payloads,
    customer_leads,
    sheet_exports,
    customer_snapshots,
    lead_reports,
    raw_customer_data,
]
_NARROW_TYPES = {
    "policy_dim": {"has_claims": pa.int8()},
    "taxi_trips": {"passenger_count": pa.int32()},
    "customer_leads": {"deal_value": pa.int32(), "load_no": pa.int32()},
    "lead_reports": {"owner_name": pa.string()},
}
