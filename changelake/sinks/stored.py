"""Stored tables that writes change by key, and whose versions switch in one step.

A table's rows are dealt over buckets by their key.  A write reads and rewrites
only the buckets that hold keys it touches, into new folders, and then adds
one small file that lists the folders of the new version.  Readers in any
session open the newest list, so they see the old contents or the new ones and
never a mixture, even if a write fails midway.  Folders of earlier versions stay,
for readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.storage import names_in, read_text, write_once

BUCKET = "__bucket"


class StoredTable:
    """The table below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str] = (), buckets: int = 64) -> StoredTable:
        """The table below ``root``, made empty if there is none.

        Rows are dealt over ``buckets`` by ``keys``; a table that is only ever
        replaced as a whole needs no keys.  A bucket should hold a few files'
        worth of rows: 64 suit tables up to some ten gigabytes.
        """
        table = cls(spark, root)
        if table.version() == 0:
            table._commit(1, {"schema": schema.jsonValue(), "keys": list(keys), "buckets": buckets if keys else 1, "folders": {}})
        return table

    def version(self) -> int:
        """The number of the newest version; 0 if the table doesn't exist."""
        return max((int(n.split(".")[0]) for n in names_in(self.spark, f"{self.root}/versions") if n.endswith(".json") and n[0] != "."), default=0)

    def _commit(self, version: int, contents: dict) -> None:
        write_once(self.spark, f"{self.root}/versions/{version:010d}.json", json.dumps(contents))

    def _contents(self, version: int) -> dict:
        return json.loads(read_text(self.spark, f"{self.root}/versions/{version:010d}.json"))

    def _rows(self, contents: dict, buckets: Sequence[str] | None = None) -> DataFrame:
        schema = StructType.fromJson(contents["schema"])
        folders = [f"{self.root}/{f}" for b, f in contents["folders"].items() if buckets is None or b in buckets]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def read(self, version: int | None = None) -> DataFrame:
        """All rows of the newest version, or of an earlier one."""
        return self._rows(self._contents(version or self.version()))

    def _bucket(self, contents: dict) -> Column:
        return F.pmod(F.xxhash64(*contents["keys"]), F.lit(contents["buckets"])).cast("int") if contents["keys"] else F.lit(0)

    def _write(self, rows: DataFrame, contents: dict) -> dict[str, str]:
        """Write rows to a new folder; returns the folder of each bucket that has any."""
        folder = f"data/{uuid.uuid4().hex}"
        typed = rows.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in StructType.fromJson(contents["schema"])])
        # rebalancing gives each bucket few files, and a very large one several tasks
        typed.withColumn(BUCKET, self._bucket(contents)).hint("rebalance", F.col(BUCKET)) \
            .write.partitionBy(BUCKET).parquet(f"{self.root}/{folder}")
        return {n.split("=")[1]: f"{folder}/{n}" for n in names_in(self.spark, f"{self.root}/{folder}") if n.startswith(f"{BUCKET}=")}

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows`` in the place of the table's whole contents; its columns and their types stay."""
        version = self.version()
        contents = self._contents(version)
        self._commit(version + 1, contents | {"folders": self._write(rows, contents)})

    def truncate(self) -> None:
        """Empty the table and keep its columns."""
        version = self.version()
        self._commit(version + 1, self._contents(version) | {"folders": {}})

    def write_keys(self, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Change the rows of some keys; returns the buckets that were rewritten.

        ``keys`` holds the keys that may change.  ``change`` gets the rows of
        their buckets and returns what these hold from now on.  If another
        write comes first, this one raises ``FileExistsError`` and has no effect.
        """
        version = self.version()
        contents = self._contents(version)
        touched = {str(r[0]) for r in keys.select(self._bucket(contents)).distinct().collect()}  # one number for each bucket
        if touched:
            new = self._write(change(self._rows(contents, touched)), contents)
            kept = {b: f for b, f in contents["folders"].items() if b not in touched}
            self._commit(version + 1, contents | {"folders": kept | new})
        return sorted(map(int, touched))
