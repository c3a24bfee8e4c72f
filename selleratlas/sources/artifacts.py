"""Versioned artifact store with all-or-nothing publication.

Each build writes its artifacts under ``<root>/runs/<run_id>/<name>`` with
Spark's committed writers, then publishes one commit record under
``<root>/commits/<run_id>``. Readers resolve the latest committed run, so a
build that stops midway is never visible, artifacts are always replaced
whole, and one read never mixes two runs. Run ids sort by creation time.
Nothing is deleted: earlier runs stay readable until a retention job sweeps
them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from selleratlas.session import exists

COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("artifacts", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("format", T.StringType()),
    ]))),
    T.StructField("committed_at", T.StringType()),
])


class ArtifactMissing(FileNotFoundError):
    pass


class ArtifactStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._formats: dict[str, dict[str, str]] = {}

    def new_run(self) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def path(self, run_id: str, name: str) -> str:
        return f"{self.root}/runs/{run_id}/{name}"

    def write(self, run_id: str, name: str, df: DataFrame, fmt: str = "parquet") -> None:
        """Write one artifact of an uncommitted run (fails if it already exists)."""
        df.write.mode("errorifexists").option("ignoreNullFields", "false").format(fmt).save(self.path(run_id, name))
        self._formats.setdefault(run_id, {})[name] = fmt

    def commit(self, run_id: str) -> None:
        """Publish the run: one small record written by a committed Spark job."""
        arts = [(n, f) for n, f in sorted(self._formats.get(run_id, {}).items())]
        stamp = dt.datetime.now(dt.timezone.utc).isoformat()
        rec = self.spark.createDataFrame([(run_id, arts, stamp)], COMMIT_SCHEMA)
        rec.coalesce(1).write.mode("errorifexists").json(f"{self.root}/commits/{run_id}")

    def commits(self) -> DataFrame:
        if not exists(self.spark, f"{self.root}/commits"):
            raise ArtifactMissing(f"no committed run under {self.root}")
        return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits/*")

    def is_published(self) -> bool:
        return exists(self.spark, f"{self.root}/commits")

    def holds(self, name: str) -> bool:
        """Whether any committed run has the artifact."""
        return not self.commits().where(F.exists("artifacts", lambda a: a["name"] == name)).isEmpty()

    def latest_run(self, with_artifact: str | None = None) -> str:
        """The latest committed run, or the latest that holds a given artifact."""
        runs = self.commits()
        if with_artifact is not None:
            runs = runs.where(F.exists("artifacts", lambda a: a["name"] == with_artifact))
        row = runs.agg(F.max("run_id").alias("r")).first()
        if row is None or row["r"] is None:
            raise ArtifactMissing(f"no committed run{f' with {with_artifact!r}' if with_artifact else ''} under {self.root}")
        return row["r"]

    def read(self, name: str, schema: T.StructType | None = None, run_id: str | None = None) -> DataFrame:
        """Read an artifact of the latest committed run (or ``run_id``) with a declared schema."""
        run_id = run_id or self.latest_run()
        rec = self.commits().where(F.col("run_id") == run_id).select(F.explode("artifacts").alias("a")).where(F.col("a.name") == name)
        found = rec.select("a.format").first()
        if found is None:
            raise ArtifactMissing(f"artifact {name!r} missing from run {run_id}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.format(found["format"]).load(self.path(run_id, name))
