"""A stored table that takes batches of changed rows.

The rows of a batch replace those with the same keys.  A batch only writes its own
rows, dealt to buckets by key; the reader keeps the newest of each key.  A bucket is
rewritten alone, and only once the changes since its last rewriting have outgrown
it, so all rewriting together stays within a small multiple of the changed rows,
however large the table is.

Every batch gets a new folder and ends with a new list of the folders that count.
Until that list is there, readers see the table as it was before the batch.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propcast.session import has_data_files, path_exists, read_text, write_text
from propcast.sources.storage import latest_per_key

#: Buckets of a new table, and parts that a bucket may have before it is rewritten.
BUCKETS, PARTS = 16, 8


class KeyedTable:
    """The table under ``root``; ``order`` names the column that numbers the batches.

    Rows with a NULL key never match and are all kept, and so are all rows that one
    batch holds for a key.
    """

    def __init__(self, spark: SparkSession, root: str, schema, keys: list[str], order: str = "batch_id", buckets: int = BUCKETS):
        self.spark, self.root, self.schema, self.keys, self.order = spark, root.rstrip("/"), schema, keys, order
        self.state = {"version": 0, "last": None, "buckets": buckets, "parts": {}}
        while path_exists(spark, self._list(self.state["version"] + 1)):
            self.state = json.loads(read_text(spark, self._list(self.state["version"] + 1)))

    def _list(self, version: int) -> str:
        return f"{self.root}/lists/{version:06d}.json"

    def _stored(self, folder: str, rows: DataFrame) -> dict[str, list]:
        """Write rows by bucket; each bucket's new part as [folder, number of rows]."""
        # Rows without a key are never looked for, so they can lie anywhere.
        keyed = F.concat(*(F.col(k).cast("string") for k in self.keys)).isNotNull()
        place = F.when(keyed, F.xxhash64(*self.keys)).otherwise(F.xxhash64(*rows.columns))
        dealt = rows.withColumn("bucket", F.pmod(place, F.lit(self.state["buckets"])).cast("int"))
        dealt.hint("rebalance", "bucket").write.partitionBy("bucket").mode("errorifexists").parquet(folder)
        if not has_data_files(self.spark, folder):
            return {}
        counts = self.spark.read.schema("bucket int").parquet(folder).groupBy("bucket").count().collect()
        return {str(r["bucket"]): [f"{folder}/bucket={r['bucket']}", r["count"]] for r in counts}

    def _rows(self, parts: list[list]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return latest_per_key(self.spark.read.schema(self.schema).parquet(*(folder for folder, _ in parts)), self.keys, self.order)

    def apply(self, batch: DataFrame, number: int) -> bool:
        """Replace and add the rows of batch ``number``; False if the table already has it or a later one."""
        if self.state["last"] is not None and number <= self.state["last"]:
            return False
        version = self.state["version"] + 1
        parts = {b: list(p) for b, p in self.state["parts"].items()}
        attempt = 0
        while path_exists(self.spark, f"{self.root}/rows/{version:06d}.{attempt}"):
            attempt += 1  # what a failed attempt wrote is in no list
        folder = f"{self.root}/rows/{version:06d}.{attempt}"
        for bucket, part in self._stored(f"{folder}/changed", batch.select(self.schema.names)).items():
            parts.setdefault(bucket, []).append(part)
        full = [b for b, p in parts.items() if len(p) > PARTS and sum(n for _, n in p[1:]) >= p[0][1]]
        if full:
            merged = self._stored(f"{folder}/merged", self._rows([part for b in full for part in parts[b]]))
            parts |= {b: [part] for b, part in merged.items()}
        self.state = {"version": version, "last": number, "buckets": self.state["buckets"], "parts": parts}
        write_text(self.spark, self._list(version), json.dumps(self.state))
        return True

    def read(self) -> DataFrame:
        """The current rows."""
        return self._rows([part for parts in self.state["parts"].values() for part in parts])
