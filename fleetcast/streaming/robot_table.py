"""Tables with one row per robot that micro-batches keep up to date.

A table is split into parts by the robot's hash. A micro-batch reads and rewrites only the
parts of the robots it holds messages of, so its cost follows its own size and not that of
the fleet. What it writes goes to folders of its own, and a small index, written last, says
which batch wrote the newest version of each part. A batch that is repeated after a failure
starts from the index before it and replaces its own folders.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts of a new table. A table keeps the number it was made with.
PARTS = 32
#: Micro-batches for which replaced parts stay readable.
KEPT_BATCHES = 10


class RobotTable:
    """The table under ``path``, split by ``device_id``."""

    def __init__(self, spark: SparkSession, path: str, parts: int = PARTS):
        self.spark, self.path, self.parts = spark, path, parts
        self.replaced: deque[list[str]] = deque()
        self.own: dict[str, str] = {}  # folders of this run, by what they hold

    def _folder(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def index(self, before: int | None = None) -> dict[int, int]:
        """Per part the batch that wrote its newest version (below ``before`` if given)."""
        files, folder = self._folder("index")
        batches = []
        for entry in files.listStatus(folder) if files.exists(folder) else ():
            batch = int(entry.getPath().getName().removeprefix("batch="))
            if (before is None or batch < before) and files.exists(self._folder(f"index/batch={batch}/_SUCCESS")[1]):
                batches.append(batch)
        if not batches:
            return {}
        rows = self.spark.read.schema("part int, written long, parts int").parquet(f"{self.path}/index/batch={max(batches)}").collect()
        self.parts = rows[0]["parts"] if rows else self.parts
        return {r["part"]: r["written"] for r in rows}

    def part(self):
        return F.pmod(F.xxhash64("device_id"), F.lit(self.parts)).cast("int")

    def touched(self, rows: DataFrame, before: int) -> list[int]:
        """The parts that hold the robots of ``rows``."""
        self.index(before)  # an existing table's number of parts counts
        return [r[0] for r in rows.select(self.part()).distinct().collect()]

    def read(self, schema: str, parts: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """The newest rows, of all parts or of some."""
        index = self.index(before)
        wanted = index if parts is None else index.keys() & set(parts)
        folders = [f"{self.path}/rows/batch={index[p]}/part={p}" for p in sorted(wanted)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write(self, rows: DataFrame, parts: Iterable[int], batch_id: int) -> None:
        """Replace ``parts`` by ``rows``, which must hold all their robots."""
        parts, index = list(parts), self.index(batch_id)
        if parts:
            split = rows.withColumn("part", self.part()).repartition("part")
            split.write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/rows/batch={batch_id}")
        index |= dict.fromkeys(parts, batch_id)
        entries = self.spark.createDataFrame([(p, b, self.parts) for p, b in index.items()], "part int, written long, parts int")
        entries.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/index/batch={batch_id}")
        self._forget({"index": f"index/batch={batch_id}"} | {f"part {p}": f"rows/batch={batch_id}/part={p}" for p in parts})

    def _forget(self, written: dict[str, str]) -> None:
        """Remove what this run wrote and has replaced some batches ago."""
        self.replaced.append([self.own[k] for k, folder in written.items() if self.own.get(k, folder) != folder])
        self.own |= written
        if len(self.replaced) > KEPT_BATCHES:
            for name in self.replaced.popleft():
                files, folder = self._folder(name)
                files.delete(folder, True)
