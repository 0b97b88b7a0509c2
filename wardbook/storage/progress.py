"""Checkpoint log of committed chunks, used to resume a chunked load after a restart."""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardbook.schemas import BIGINT, STRING, build_schema
from wardbook.storage.table import DELETE, Table

CHUNK_COUNT_COLUMNS = (
    "extracted",
    "rejected",
    "inserted",
    "already_stored",
    "record_count",
)


class ProgressLog(Table):
    """One row per chunk for each ``input_id`` (the load mode and a hash of the labelled input).

    A batch of chunks is logged ahead of its data and counts as committed only once the request
    table has a write with the same ``tag``. Data and progress are therefore committed atomically.
    """

    helper_columns = ("tag",)

    def __init__(self, spark: SparkSession, path: str, requests: Table):
        count_fields = dict.fromkeys(CHUNK_COUNT_COLUMNS, BIGINT)
        schema = build_schema(
            input_id=STRING, run=BIGINT, tag=STRING, chunk_no=BIGINT, **count_fields
        )
        super().__init__(spark, path, schema)
        self.requests = requests

    def contents(self) -> DataFrame:
        """Return chunks committed since the last delete, which may have removed earlier rows."""
        valid_writes = takewhile(
            lambda write: write.kind != DELETE, reversed(self.requests.writes())
        )
        return (
            self.read()
            .filter(col("tag").isin({write.tag for write in valid_writes}))
            .drop("tag")
        )

    def last_chunk(self, input_id: str) -> int:
        """Return the input's last committed chunk number, or 0 if there is none."""
        input_chunks = self.contents().filter(col("input_id") == input_id)
        return input_chunks.agg(F.max("chunk_no")).first()[0] or 0
