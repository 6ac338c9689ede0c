"""Schemas for the shop's three business entities and the clickstream log."""

from collections.abc import Mapping
from dataclasses import dataclass

Fields = Mapping[str, str]
"""Column names with their Spark SQL types, in table order."""


def to_schema_ddl(fields: Fields) -> str:
    """Format ``fields`` as a DDL column list."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def to_struct_ddl(fields: Fields) -> str:
    return f"struct<{to_schema_ddl(fields)}>"


@dataclass(frozen=True, eq=False)
class Entity:
    """Definition of a business record type, shared by the topic, raw zone and warehouse."""

    tag: str
    table: str
    fields: Fields
    key: tuple[str, ...]
    id_column: str
    time_column: str

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.fields)

    @property
    def values(self) -> tuple[str, ...]:
        """The non-key columns, which a correction may update."""
        return tuple(name for name in self.fields if name not in self.key)

    @property
    def required(self) -> tuple[str, ...]:
        """The fields a message must have to be ingested."""
        return (self.id_column, self.time_column)


# Producer timestamps are kept as strings: they are part of two keys, and some are invalid.
SALES = Entity(
    tag="sales",
    table="sales",
    fields={
        "sale_id": "string",
        "user_id": "string",
        "price": "double",
        "product": "string",
        "quantity": "bigint",
        "timestamp": "string",
    },
    key=("sale_id", "user_id", "timestamp"),
    id_column="sale_id",
    time_column="timestamp",
)

# stock_count is a signed delta, not an absolute stock level.
INVENTORY = Entity(
    tag="inventory",
    table="inventory",
    fields={
        "inventory_id": "string",
        "product": "string",
        "stock_count": "bigint",
        "timestamp": "string",
    },
    key=("inventory_id", "timestamp"),
    id_column="inventory_id",
    time_column="timestamp",
)

# user_name is part of the key, so a renamed user has several rows.
USERS = Entity(
    tag="user",
    table="users",
    fields={
        "user_id": "string",
        "user_name": "string",
        "email": "string",
        "age": "bigint",
        "gender": "string",
        "registered_on": "string",
    },
    key=("user_id", "user_name"),
    id_column="user_id",
    time_column="registered_on",
)

ENTITIES = (SALES, INVENTORY, USERS)

INGEST_FIELDS: Fields = {"ingest_ts": "timestamp_ntz"}
"""The UTC timestamp at which a record reached its topic."""

BUSINESS_MESSAGE_FIELDS: Fields = {
    "message_id": "bigint",
    **INGEST_FIELDS,
    "value": "string",
}
LOG_MESSAGE_FIELDS: Fields = {"log_id": "bigint", **INGEST_FIELDS, "message": "string"}

# location holds latitude, longitude, place, country code and continent/city, in that order.
LOG_FIELDS: Fields = {
    "search_keywords": "string",
    "session_duration": "double",
    "ip_address": "string",
    "event": "string",
    "user_agent": "string",
    "location": "array<string>",
    "session_actions": "bigint",
    "page_views": "array<string>",
    "timestamp": "string",
    "user_id": "string",
}
