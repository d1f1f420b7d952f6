"""The event record, table layouts and the names shared across jobs.

Events travel as camelCase JSON; stored tables use snake_case.  The rename happens
once, at parse time.  ``timeStamp`` (epoch milliseconds), ``userId`` and
``eventType`` are required; every other key may be absent.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Event types the rate jobs act on; matched exactly (case and spaces count).
LOGGED_IN = "LoggedIn"
PICK_CONFIRM = "PickConfirm"
LOGGED_OUT = "LoggedOut"
SESSION_TYPES = (LOGGED_IN, PICK_CONFIRM, LOGGED_OUT)

# Topic and message defaults of the publisher library.
PICK_TOPIC = "pick_event_topic"
EARLIER_TOPIC = "page_visits"
DASHBOARD_TOPIC = "dashboard_topic"
DEFAULT_TOPIC = "DEFAULT_TOPIC"
DEFAULT_KEY = "100"
DEFAULT_INSTANCE = "node-0"

# Micro-batch lengths of the jobs, in milliseconds.
LIVE_INTERVAL_MS = 15_000
SHARDED_INTERVAL_MS = 5_000
EARLIER_INTERVAL_MS = 10_000
ECHO_INTERVAL_MS = 2_000

# (JSON key, column, kind).  kind: "int" keeps a JSON integer in int range,
# "long" a JSON integer in long range, "id" a string or an integer as text,
# "text" a string, or a number as its text.
EVENT_FIELDS: tuple[tuple[str, str, str], ...] = (
    ("partitionerKey", "partitioner_key", "int"),
    ("timeStamp", "time_stamp", "long"),
    ("userId", "user_id", "id"),
    ("userName", "user_name", "text"),
    ("sessionId", "session_id", "text"),
    ("eventType", "event_type", "text"),
    ("item", "item", "text"),
    ("lot", "lot", "text"),
    ("orderId", "order_id", "text"),
    ("toteId", "tote_id", "text"),
    ("quantity", "quantity", "int"),
    ("fromLocation", "from_location", "text"),
    ("company", "company", "text"),
    ("fromLocationZone", "from_location_zone", "text"),
    ("fromWarehouse", "from_warehouse", "text"),
    ("orderLineNum", "order_line_num", "text"),
    ("trolleyId", "trolley_id", "text"),
    ("remarks", "remarks", "text"),
)

EVENT_COLUMNS = tuple(column for _, column, _ in EVENT_FIELDS)

# Columns stored by the live job's archive, in archive order (no routing key).
ARCHIVE_COLUMNS = tuple(c for c in EVENT_COLUMNS if c != "partitioner_key")

# The earlier job's nine archived columns.
EARLIER_ARCHIVE_COLUMNS = (
    "time_stamp", "user_id", "session_id", "event_type", "item",
    "order_id", "tote_id", "quantity", "from_location",
)

# Reasons a message is set aside, in the order they are checked.
NOT_ONE_OBJECT = "not_one_object"
MISSING_TIMESTAMP = "missing_timeStamp"
MISSING_USER = "missing_userId"
MISSING_EVENT_TYPE = "missing_eventType"

RATE_ROW = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("pick_rate", T.DoubleType()),
    T.StructField("time_stamp", T.LongType()),
])

CHILD = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("age", T.LongType()),
])
