"""The business topic's wire format: ``{"table": <tag>, "data": {...}}``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.evaluation import once
from shoplake.functions.json_text import json_type, members, parse_json_object
from shoplake.operators.merge import has_non_null_key
from shoplake.schemas import ENTITIES, Entity, Fields, to_struct_ddl

# Shared fields have the same type in every entity, so one merged schema parses all three.
PAYLOAD_FIELDS: Fields = {
    name: dtype for entity in ENTITIES for name, dtype in entity.fields.items()
}
REJECT_FIELDS: Fields = {"message_id": "bigint", "reason": "string", "value": "string"}


def encode(entity: Entity) -> Column:
    """Serialise the entity's columns as a JSON envelope."""
    data = F.struct(*entity.columns)
    return F.to_json(F.struct(F.lit(entity.tag).alias("table"), data.alias("data")))


def _parse_envelopes(messages: DataFrame, data_type: str) -> DataFrame:
    envelope = parse_json_object(
        F.col("value"), to_struct_ddl({"table": "string", "data": data_type})
    )
    return messages.withColumn("envelope", once(envelope)).select(
        *messages.columns, F.col("envelope.table").alias("entity"), "envelope.data"
    )


def decode(messages: DataFrame) -> DataFrame:
    """Parse business messages, adding ``entity``, the payload fields and a rejection ``reason``.

    ``reason`` is null for valid messages. Otherwise it is the first failed check, in order:
    ``bad_envelope``, ``unknown_table``, ``missing_required``. A numeric field with the wrong type
    is parsed as null and does not cause a rejection.
    """
    tag = F.col("entity")
    reason = F.when(tag.isNull() | F.col("data").isNull(), "bad_envelope")
    for entity in ENTITIES:
        missing_required = ~has_non_null_key(entity.required)
        reason = reason.when(
            tag == entity.tag, F.when(missing_required, "missing_required")
        )
    return (
        _parse_envelopes(messages, to_struct_ddl(PAYLOAD_FIELDS))
        .select("*", "data.*")
        .withColumn("reason", reason.otherwise("unknown_table"))
        .drop("data")
    )


def get_valid_records(
    decoded: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return valid records for ``entities``, nulling fields outside each entity's schema."""
    tags_by_field: dict[str, list[str]] = {}
    for entity in entities:
        for name in entity.columns:
            tags_by_field.setdefault(name, []).append(entity.tag)
    tag = F.col("entity")
    fields = [
        F.when(tag.isin(tags), F.col(name)).alias(name)
        for name, tags in tags_by_field.items()
    ]
    is_valid = F.col("reason").isNull() & tag.isin([entity.tag for entity in entities])
    return decoded.filter(is_valid).select("message_id", "ingest_ts", "entity", *fields)


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return invalid messages with their original value and rejection reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(*REJECT_FIELDS)


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages by entity, field and JSON type, flagging fields declared in the schema."""
    declared_fields = [
        f"{entity.tag}.{name}" for entity in ENTITIES for name in entity.columns
    ]
    return (
        _parse_envelopes(messages, "map<string, variant>")
        .filter(F.col("entity").isin([entity.tag for entity in ENTITIES]))
        .select("*", F.inline(members(F.col("data"))).alias("field_name", "field"))
        .groupBy("entity", "field_name", json_type(F.col("field")).alias("json_type"))
        .agg(
            F.count("*").alias("messages"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
        )
        .withColumn(
            "declared", F.concat_ws(".", "entity", "field_name").isin(declared_fields)
        )
    )
