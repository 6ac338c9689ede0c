from datetime import datetime

from shoplake.sources.topics import from_kafka_records
from tests.support import assert_same_rows


def test_converts_kafka_records_to_messages_with_unique_ids_and_utc_timestamps(spark):
    records = spark.sql("""
        SELECT *, TIMESTAMP '2024-03-10 02:30:00Z' AS timestamp, encode('é', 'utf-8') AS value
        FROM VALUES (0, 5L), (1, 5L) AS records(partition, offset)
        """)
    ingest_ts = datetime(2024, 3, 10, 2, 30)
    assert_same_rows(
        from_kafka_records(records), [(5, ingest_ts, "é"), (2**48 + 5, ingest_ts, "é")]
    )
