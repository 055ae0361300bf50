"""Builders for small test tables. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.schemas import APP_EVENTS, ENTITIES, TABLE_SCHEMAS, TRANSACTIONS, USERS


def at(text):
    """Parse ``MM-DD`` or ``MM-DD HH:MM[:SS[.ffffff]]`` as a UTC timestamp in 2026."""
    return datetime.fromisoformat(f"2026-{text}") if isinstance(text, str) else text


def user(
    user_id,
    signup="01-01",
    is_deleted=False,
    deleted=None,
    country="GB",
    kyc="approved",
):
    return user_id, at(signup), country, kyc, "ios", is_deleted, at(deleted)


def payment(
    transaction_id,
    created="01-12",
    sender="u1",
    receiver="u2",
    amount=10,
    currency="GBP",
    status="succeeded",
):
    decimal_amount = None if amount is None else Decimal(str(amount))
    return (
        transaction_id,
        at(created),
        sender,
        receiver,
        decimal_amount,
        currency,
        status,
        "p2p_send",
    )


def event(
    event_id, event_ts="01-10", user_id="u1", kind="login", session_id="s1", page=None
):
    return event_id, at(event_ts), user_id, kind, session_id, page, None, "ios"


def make_feed_rows(*arrivals):
    """Build feed rows from (arrival time, record) pairs, numbered in the given order."""
    return [
        (seq, at(arrival_ts), *record)
        for seq, (arrival_ts, record) in enumerate(arrivals)
    ]


def make_csv_line_rows(files):
    """Build one row per CSV line from a mapping of file names to lines."""
    lines = [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(content, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def create_df(spark, rows, schema):
    """Create a DataFrame, treating naive datetimes as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(data_dir, **tables):
    """Append one Parquet file with the given rows to each named table, and return the data directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it, so that a running stream never reads a partial file.
        temp_path = table_dir / ".unfinished"
        pq.write_table(_to_arrow_table(rows, TABLE_SCHEMAS[name]), temp_path)
        temp_path.rename(table_dir / f"{uuid4().hex}.parquet")
    return str(data_dir)


def make_edge_case_tables(seed=7):
    """Generate all input tables from small value pools, so ties, duplicates, nulls and boundary values are common."""
    generator = _EdgeCaseRowGenerator(seed)
    tables = {
        USERS.bronze: generator.repeating(generator.user, 60),
        TRANSACTIONS.bronze: generator.repeating(generator.payment, 900),
        APP_EVENTS.bronze: generator.repeating(generator.event, 900),
        "user_feed": generator.feed(
            lambda: (generator.instant(), *generator.account_change()), 150
        ),
        "transaction_feed": generator.feed(generator.payment, 300),
        "event_feed": generator.feed(generator.event, 400),
        "fx_rates": [
            (at(day).date(), currency, rate and Decimal(rate))
            for day, currency, rate in [
                ("01-01", "EUR", "0.83"),
                ("01-12", "EUR", None),
                ("01-13", "USD", "0.770451"),
            ]
        ],
    }
    for entity, make_row in zip(
        ENTITIES, (generator.user, generator.payment, generator.event)
    ):
        tables[entity.delivery] = generator.csv_files(entity, make_row)
    return tables


class _EdgeCaseRowGenerator(random.Random):
    ANCHORS = [
        datetime(2025, 12, 29),
        *map(at, ["01-01", "01-05", "01-12", "01-13", "01-19 12:00", "01-26", "02-01"]),
    ]
    RARE_ANCHORS = [
        datetime(1970, 1, 1),
        at("03-08 02:30"),
        at("11-01 08:30"),
        at("11-01 09:30"),
    ]
    OFFSETS = [
        0,
        0,
        0,
        -0.000001,
        -1,
        0.25,
        59,
        60,
        60.000001,
        300,
        301,
        600,
        1800,
        3600,
        3600.5,
        5400,
        -300,
        -1800,
    ]
    USER_IDS = [*(f"u{n}" for n in range(24)), "", "é", "\U0001f381", "￮", "a-b", "#1"]
    UNKNOWN_IDS = ["U1", " u2", "AB", "late1", "late2", "ghost"]
    AMOUNTS = [
        "10",
        "10",
        "10",
        "10",
        "2.125",
        "2.135",
        "17.3",
        "100",
        "100.000000001",
        "499.999",
        "2500.005",
    ]
    RARE_AMOUNTS = [
        "0",
        "-3.245",
        "0.000000001",
        "100000",
        "100000.000000001",
        "9" * 29,
    ]

    def maybe(self, value):
        return None if self.random() < 0.04 else value

    def mostly(self, common, rare):
        return self.choice(rare if self.random() < 0.1 else common)

    def near(self, base_ts):
        return base_ts + timedelta(seconds=self.choice(self.OFFSETS))

    def instant(self):
        return self.near(self.mostly(self.ANCHORS, self.RARE_ANCHORS))

    def user_id(self):
        return self.maybe(
            "u0"
            if self.random() < 0.33
            else self.mostly(self.USER_IDS, self.UNKNOWN_IDS)
        )

    def category(self, *valid_values):
        return self.maybe(
            self.mostly(
                valid_values,
                [valid_values[0].swapcase(), f" {valid_values[0]} ", "", "other"],
            )
        )

    def user(self):
        return (
            self.maybe(self.choice(["u0", "u0", *self.USER_IDS])),
            self.maybe(self.choice([self.ANCHORS[0], self.instant()])),
            self.category("GB", "US", "DE"),
            self.category("approved", "approved", "none", "pending", "rejected"),
            self.category("ios", "web"),
            self.choice([False, False, True, None]),
            self.choice([None, self.instant()]),
        )

    def account_change(self):
        signup = self.maybe(self.mostly(self.ANCHORS[:1], self.ANCHORS))
        user_id = self.choice([self.user_id(), self.user_id(), "late1", "late2"])
        return (
            user_id,
            signup,
            "GB",
            self.category("approved", "pending"),
            "ios",
            self.maybe(False),
            None,
        )

    def payment(self):
        return (
            self.maybe(self.mostly([f"t{self.randrange(900)}"], ["", "t0"])),
            self.maybe(self.instant()),
            self.user_id(),
            self.user_id(),
            self.maybe(Decimal(self.mostly(self.AMOUNTS, self.RARE_AMOUNTS))),
            self.category("GBP", "GBP", "EUR", "USD"),
            self.category("succeeded", "succeeded", "succeeded", "failed", "reversed"),
            self.category("p2p_send", "p2p_qr"),
        )

    def event(self):
        return (
            self.maybe(self.mostly([f"e{self.randrange(600)}"], ["", "#e"])),
            self.maybe(self.instant()),
            self.user_id(),
            self.category("page_view", "p2p_initiate", "p2p_confirm", "login"),
            self.maybe(
                self.choice(["s0", f"s{self.randrange(9)}", f"s{self.randrange(300)}"])
            ),
            self.mostly(
                [None, "/home"],
                [
                    '/a?q="x",y',
                    "back\\slash",
                    " padded ",
                    "two\nlines",
                    "a\rb",
                    "ありがとう",
                ],
            ),
            self.choice([None, "send_cta"]),
            self.category("ios", "android"),
        )

    def repeating(self, make_row, count):
        rows = [make_row() for _ in range(count)]
        return self.sample(rows + rows[: count // 10], count + count // 10)

    def feed(self, make_row, count):
        days = [at("01-12"), at("01-13"), at("02-01"), at("02-02"), at("02-04")]
        return make_feed_rows(
            *(
                (self.near(self.choice(days)), row)
                for row in self.repeating(make_row, count)
            )
        )

    def csv_files(self, entity, make_row):
        header = ",".join(entity.columns)
        corruptions = [
            lambda line: "",
            lambda line: header,
            lambda line: line[: len(line) // 2],
            lambda line: line + ",extra",
            lambda line: line.replace(",", ',"', 1),
            lambda line: line.replace("Z,", "+05:30,", 1),
            lambda line: line.replace("Z,", ",", 1),
            lambda line: line.replace("-01-", "-13-", 1),
        ]

        def make_lines(count):
            return [
                self.mostly([str], corruptions)(
                    to_csv_record(make_row()).replace("\n", " ")
                )
                for _ in range(count)
            ]

        files = {
            "a b+c%20.csv": [header, *make_lines(80)],
            "second.csv": [header, *make_lines(80)],
            "header_only.csv": [header],
            "swapped.csv": [",".join(reversed(entity.columns)), header, *make_lines(5)],
            "blank_first.csv": ["", header, *make_lines(5)],
            "headless.csv": [header, header, *make_lines(5)],
        }
        return [
            row for row in make_csv_line_rows(files) if row[1:3] != ("headless.csv", 1)
        ]


def to_csv_record(row):
    """Serialize a row in the CSV delivery format."""

    def format_field(value):
        if isinstance(value, datetime):
            return f"{value.isoformat()}Z"
        text = (
            ""
            if value is None
            else f"{value:f}" if isinstance(value, Decimal) else str(value)
        )
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        )

    return ",".join(map(format_field, row))


def _to_arrow_table(rows, schema):
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
