"""Declared schemas of the topics and tables the jobs read and write.

Every payload field is nullable: a message may lack any field, and a value of
the wrong JSON type decodes to NULL for that field only.
"""

import re

# One message as a broker consumer receives it.
BROKER_RECORD = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
)

# Payload schemas of the three topics.
LOGS = "log_id STRING, user_id INT, action STRING, page STRING, timestamp TIMESTAMP"
SALES = "sale_id STRING, user_id INT, product_id INT, amount DECIMAL(10,2), timestamp TIMESTAMP"
ORDERS = (
    "order_id STRING, order_number STRING, user_id INT, product_id INT, quantity INT, "
    "price DECIMAL(10,2), status STRING, total DECIMAL(10,2), timestamp TIMESTAMP"
)

# Broker position columns appended to decoded sales and orders, in this order.
POSITION_COLUMNS = ["kafka_offset", "kafka_partition", "kafka_topic"]
POSITION = "kafka_offset BIGINT, kafka_partition INT, kafka_topic STRING"

SALES_TABLE = f"{SALES}, {POSITION}"
ORDER_TABLE = f"{ORDERS}, {POSITION}"

# One-minute activity counts, keyed on the window bounds and the two dimensions.
METRICS = "window_start TIMESTAMP, window_end TIMESTAMP, action STRING, page STRING, count BIGINT"
METRICS_KEY = ["window_start", "window_end", "action", "page"]

# The daily batch model, its item rollup and the record of loaded days.
MODEL = "id INT, item_id INT, event_date DATE"
ROLLUP = "item_id INT, num_orders BIGINT, first_event_date DATE"
LOADED_DAYS = "day DATE, loaded_at TIMESTAMP"

# Raw seed lines: every field is text until validated.
SEED_LINES = "line_no BIGINT, id STRING, item_id STRING, event_date STRING"

STAFF = "id INT, name STRING, salary INT"

PRODUCTS = "product_id BIGINT, name STRING, price DECIMAL(10,2)"
STATUS_MOVES = "from_status STRING, to_status STRING"

# Order-item statuses after which no further move is legal.
FINAL_STATUSES = ("delivered", "cancelled", "refunded", "lost")


def fields(ddl: str) -> list[str]:
    """The ``name TYPE`` entries of a DDL schema string (commas inside a type's parentheses kept)."""
    return [part.strip() for part in re.split(r",(?![^(]*\))", ddl) if part.strip()]


def field_names(ddl: str) -> list[str]:
    """Column names of a DDL schema string, in order."""
    return [part.split(" ", 1)[0] for part in fields(ddl)]


def prune(ddl: str, keep: list[str]) -> str:
    """The DDL of only the named fields, in declared order."""
    parts = fields(ddl)
    kept = [p for p in parts if p.split(" ", 1)[0] in keep]
    missing = set(keep) - {p.split(" ", 1)[0] for p in kept}
    if missing:
        raise ValueError(f"unknown fields {sorted(missing)}")
    return ", ".join(kept)
