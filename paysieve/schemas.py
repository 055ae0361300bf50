"""Schemas of all input tables. All columns are nullable and no key constraints are enforced."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
TIMESTAMP = TimestampType()
DATE = DateType()
BOOLEAN = BooleanType()
LONG = LongType()
MONEY = DecimalType(38, 9)


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``columns`` as nullable fields."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Entity:
    """Schema, key columns and table names for one of the three record types that the payments app produces."""

    name: str
    key: str
    time: str
    schema: StructType
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def bronze(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver(self) -> str:
        return f"silver_{self.name}"

    @property
    def delivery(self) -> str:
        return f"{self.name}_csv"

    @property
    def rejected_lines(self) -> str:
        return f"rejected_{self.name}_lines"


USERS = Entity(
    name="users",
    key="user_id",
    time="signup_ts",
    schema=build_schema(
        user_id=STRING,
        signup_ts=TIMESTAMP,
        country=STRING,
        kyc_status=STRING,
        device_os=STRING,
        is_deleted=BOOLEAN,
        deleted_ts=TIMESTAMP,
    ),
    required=("user_id", "signup_ts"),
)

TRANSACTIONS = Entity(
    name="transactions",
    key="transaction_id",
    time="created_ts",
    schema=build_schema(
        transaction_id=STRING,
        created_ts=TIMESTAMP,
        sender_user_id=STRING,
        receiver_user_id=STRING,
        amount=MONEY,
        currency=STRING,
        status=STRING,
        channel=STRING,
    ),
    required=(
        "transaction_id",
        "created_ts",
        "sender_user_id",
        "receiver_user_id",
        "amount",
        "currency",
        "status",
    ),
)

APP_EVENTS = Entity(
    name="app_events",
    key="event_id",
    time="event_ts",
    schema=build_schema(
        event_id=STRING,
        event_ts=TIMESTAMP,
        user_id=STRING,
        event_type=STRING,
        session_id=STRING,
        page=STRING,
        button_id=STRING,
        platform=STRING,
    ),
    required=("event_id", "event_ts", "user_id", "event_type"),
)

ENTITIES = (USERS, TRANSACTIONS, APP_EVENTS)

# The two user roles in a payment, used as column prefixes, e.g. ``sender_user_id``.
PARTIES = ("sender", "receiver")

_DELIVERY_METADATA = build_schema(delivery_id=LONG, arrived_ts=TIMESTAMP)
USER_FEED_SCHEMA = build_schema(
    _DELIVERY_METADATA, build_schema(changed_ts=TIMESTAMP), USERS.schema
)
TRANSACTION_FEED_SCHEMA = build_schema(_DELIVERY_METADATA, TRANSACTIONS.schema)
EVENT_FEED_SCHEMA = build_schema(_DELIVERY_METADATA, APP_EVENTS.schema)

FX_RATES_SCHEMA = build_schema(
    rate_date=DATE, currency=STRING, gbp_per_unit=DecimalType(12, 6)
)
CSV_LINES_SCHEMA = build_schema(
    line_id=LONG, file_name=STRING, line_no=LONG, line=STRING
)
REJECTED_LINES_SCHEMA = build_schema(file_name=STRING, line=STRING, reason=STRING)

TABLE_SCHEMAS = {
    **{entity.bronze: entity.schema for entity in ENTITIES},
    **{entity.silver: entity.schema for entity in ENTITIES},
    **{entity.delivery: CSV_LINES_SCHEMA for entity in ENTITIES},
    **{entity.rejected_lines: REJECTED_LINES_SCHEMA for entity in ENTITIES},
    "user_feed": USER_FEED_SCHEMA,
    "transaction_feed": TRANSACTION_FEED_SCHEMA,
    "event_feed": EVENT_FEED_SCHEMA,
    "fx_rates": FX_RATES_SCHEMA,
}

# The values that the app is known to send in each categorical column.
CATEGORICAL_VALUES = {
    "country": ("GB", "US", "ES", "BR", "NG", "DE", "FR", "IN", "MX", "PH"),
    "kyc_status": ("none", "pending", "approved", "rejected"),
    "device_os": ("ios", "android", "web"),
    "currency": ("GBP", "USD", "EUR"),
    "status": ("succeeded", "failed", "reversed"),
    "channel": ("p2p_send", "p2p_request", "p2p_qr"),
    "event_type": ("login", "page_view", "button_click", "p2p_initiate", "p2p_confirm"),
    "platform": ("ios", "android", "web"),
}

# Event types for the steps of the in-app payment funnel.
PAGE_VIEW_EVENT = "page_view"
INITIATE_EVENT = "p2p_initiate"
CONFIRM_EVENT = "p2p_confirm"
