"""Republish stored records as topic messages, e.g. for a replay."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.evaluation import once
from shoplake.functions.times import to_utc_ntz, format_timestamp
from shoplake.plans.common import union_by_name
from shoplake.plans.ingest.envelopes import encode
from shoplake.schemas import ENTITIES, LOG_FIELDS, Entity, to_struct_ddl
from shoplake.sources.topics import BUSINESS_TOPIC, LOG_TOPIC, Broker


def publish(
    broker: Broker,
    records: Mapping[Entity, DataFrame],
    logs: DataFrame,
    business_topic: str = BUSINESS_TOPIC,
    log_topic: str = LOG_TOPIC,
) -> None:
    """Publish business records in envelopes and logs as plain JSON, skipping all-null rows.

    String time columns are published unchanged; timestamp columns are formatted in UTC.
    """
    messages = [
        _build_messages(
            _format_time_column(df, e.time_column, "T"),
            e.columns,
            encode(e),
            business_topic,
        )
        for e, df in records.items()
    ]
    log_message = F.to_json(F.struct(*LOG_FIELDS))
    logs = _format_time_column(logs, "timestamp", " ")
    broker.publish(
        union_by_name(
            [*messages, _build_messages(logs, LOG_FIELDS, log_message, log_topic)]
        )
    )


def _format_time_column(df: DataFrame, column: str, separator: str) -> DataFrame:
    dtype = dict(df.dtypes)[column]
    if dtype == "string":
        return df
    timestamp = to_utc_ntz(F.col(column)) if dtype == "timestamp" else F.col(column)
    return df.withColumn(column, format_timestamp(timestamp, separator))


def _build_messages(
    df: DataFrame, fields: Iterable[str], message: Column, topic: str
) -> DataFrame:
    any_non_null = F.greatest(*[F.col(name).isNotNull() for name in fields])
    return df.filter(any_non_null).select(
        F.lit(topic).alias("topic"), message.alias("value")
    )


def annotate_messages(messages: DataFrame) -> DataFrame:
    """Annotate published messages with their entity tag, record ID and record time."""
    required_fields = {
        name: "string" for entity in ENTITIES for name in entity.required
    }
    schema = {
        "table": "string",
        "data": to_struct_ddl(required_fields),
        **required_fields,
    }
    tag = F.col("parsed.table")

    def get_field_by_tag(entity_fields: list[str], log_field: str) -> Column:
        pairs = zip(ENTITIES, entity_fields, strict=True)
        cases = [
            F.when(tag == e.tag, F.col(f"parsed.data.{name}")) for e, name in pairs
        ]
        return F.coalesce(*cases, F.col(f"parsed.{log_field}"))

    return messages.withColumn(
        "parsed", once(F.from_json("value", to_struct_ddl(schema)))
    ).select(
        "topic",
        tag.alias("tag"),
        get_field_by_tag([entity.id_column for entity in ENTITIES], "user_id").alias(
            "record_id"
        ),
        get_field_by_tag(
            [entity.time_column for entity in ENTITIES], "timestamp"
        ).alias("record_time"),
        "value",
    )
