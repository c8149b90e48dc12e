"""An append-only Parquet directory that supplies staged loads to the streaming jobs."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import Table
from tillbook.sources.files import FileStore
from tillbook.sources.warehouse import conform_to_schema


@dataclass(frozen=True)
class Inbox:
    """The streaming file source for one feed, stored in `<root>/<feed>`.

    Streams do not read staging directly: reloading a day writes new files, which they would double-count.
    """

    spark: SparkSession
    feed: Table
    root: str

    def deliver(self, delivery_id: str, df: DataFrame) -> None:
        """Publish complete loads under an ID, such as their load date. Does nothing if the ID already exists.

        Data is written to a temporary directory and then moved into place, so streams see the delivery atomically.
        """
        file_store = FileStore(self.spark, self.root)
        if not file_store.exists(self._delivery(delivery_id)):
            temp_dir = f"{self.root}/_delivering-{uuid.uuid4().hex}"
            conform_to_schema(df, self.feed).write.parquet(temp_dir)
            file_store.move(temp_dir, self._delivery(delivery_id))

    def stream(self) -> DataFrame:
        """Stream all existing and future deliveries. Each micro-batch reads all unprocessed files."""
        return self.spark.readStream.schema(self.feed.ddl).parquet(self._delivery("*"))

    def _delivery(self, delivery_id: str) -> str:
        return f"{self.root}/{self.feed.name}/delivery-{delivery_id}"
