"""Read-only source for hourly JSON Lines folders written by an external program.

::

    <root>/sales/sales-2024050113.json/
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.evaluation import once
from shoplake.functions.json_text import parse_json_object
from shoplake.schemas import Entity, to_struct_ddl
from shoplake.sources.files import Folder
from shoplake.sources.raw_zone import HOUR, get_stored_fields
from shoplake.sources.tables import empty_table


class PlainFolders:
    def __init__(self, root: Folder):
        self.root = root

    def read(self, entity: Entity) -> DataFrame:
        """Read one record per non-blank line, with ``ingest_hour`` and a derived ``ingest_ts``.

        Records are not validated: missing or mistyped fields are null, as are all fields of a
        line that is not a JSON object.
        """
        spark = self.root.spark
        pattern = f"{entity.tag}/{entity.tag}-{'[0-9]' * HOUR}.json"
        paths = [(self.root / name).path for name in sorted(self.root.glob(pattern))]
        if not paths:
            return empty_table(
                spark, {**get_stored_fields(entity), "ingest_hour": "string"}
            )
        ingest_hour = F.regexp_extract(
            "_metadata.file_path", rf".*/{entity.tag}-(\d{{{HOUR}}})\.json", 1
        )
        return (
            spark.read.text(paths, recursiveFileLookup=True)
            .filter(F.col("value").rlike(r"\S"))
            .select(
                once(parse_json_object(F.col("value"), to_struct_ddl(entity.fields))),
                ingest_hour,
            )
            .toDF("record", "ingest_hour")
            .withColumn(
                "ingest_ts", F.to_timestamp_ntz("ingest_hour", F.lit("yyyyMMddHH"))
            )
            .select("record.*", "ingest_ts", "ingest_hour")
        )
