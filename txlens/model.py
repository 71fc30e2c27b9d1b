"""Table schemas, window definitions and constants shared by all jobs."""

from dataclasses import dataclass
from datetime import timedelta

# The ten fields of a transfer message, in the order in which producers write them.
MESSAGE_FIELDS = {
    "msg_entity": "string",
    "app_type": "string",
    "send_entity": "string",
    "receive_entity": "string",
    "send_id": "string",
    "receive_id": "string",
    "amount": "double",
    "date": "string",
    "tx_type": "string",
    "tx_id": "string",
}

# The two `tx_type` values that producers are expected to send.
TRANSFER = "transfer"
FRAUD_ALERT = "fraud_alert"

MESSAGE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in MESSAGE_FIELDS.items()
)
TRANSFER_SCHEMA = f"{MESSAGE_SCHEMA}, event_time timestamp"
HISTORY_SCHEMA = f"{TRANSFER_SCHEMA}, batch_id bigint"
TRANSFER_CORE_SCHEMA = "tx_id string, send_id string, receive_id string, amount double, event_time timestamp"
RECORD_KEY_SCHEMA = "partition_id bigint, record_offset bigint"
RECORD_SCHEMA = f"{RECORD_KEY_SCHEMA}, appended_at timestamp, value string"
ACCOUNT_SCHEMA = (
    "account_id string, account_no bigint, bank string, income double, spending double, "
    "opening_balance double"
)
ORDER_SCHEMA = "order_id bigint, send_no bigint, receive_no bigint, amount double, tx_type string, ordered_at timestamp"

# Column groups: a record's partition and offset in the feed, the sender-receiver pair, the user and
# transfer direction, and the transfer columns shown in reports.
RECORD_KEY = ("partition_id", "record_offset")
PAIR_KEY = ("send_id", "receive_id")
USER_DIRECTION_KEY = ("user_id", "direction")
TRANSFER_CORE_COLUMNS = ("tx_id", "send_id", "receive_id", "amount", "event_time")

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)
MONTH = timedelta(days=30)


@dataclass(frozen=True)
class WindowSpec:
    """Half-open sliding windows of fixed `length` that start at every multiple of `slide` from the Unix epoch.

    `delay` is the watermark delay: how long a stream keeps a window open after its end.
    """

    label: str
    length: timedelta
    slide: timedelta
    delay: timedelta = timedelta(0)

    def __post_init__(self) -> None:
        if min(self.length, self.slide) <= timedelta(0) or self.delay < timedelta(0):
            raise ValueError(
                f"length and slide must be positive and delay must not be negative: {self}"
            )


THREE_HOURS = WindowSpec(
    "3h", timedelta(hours=3), timedelta(minutes=30), delay=timedelta(minutes=20)
)
SEVEN_DAYS = WindowSpec(
    "7d", timedelta(days=7), timedelta(hours=1), delay=timedelta(hours=2)
)
THREE_WEEKS = WindowSpec(
    "3w", timedelta(days=21), timedelta(hours=6), delay=timedelta(hours=12)
)
THREE_MONTHS = WindowSpec(
    "3mo", timedelta(days=90), timedelta(days=1), delay=timedelta(days=2)
)
STANDARD_WINDOWS = (THREE_HOURS, SEVEN_DAYS, THREE_WEEKS, THREE_MONTHS)
