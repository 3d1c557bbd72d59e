"""Checkpoint and output storage for jobs. Paths may be on any Hadoop file system."""

import hashlib
import re
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from geocensus.session import run_concurrently

_MAX_CONCURRENT_RENAMES = 8


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _call(self, method: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return getattr(
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()), method
        )(path)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._call("exists")

    def uri(self) -> str:
        """Return the fully qualified path as an unescaped `scheme://host/path`."""
        qualified_uri = self._call("makeQualified").toUri()
        return f"{qualified_uri.getScheme()}://{qualified_uri.getAuthority() or ''}{qualified_uri.getPath()}"

    def is_file(self) -> bool:
        """Return whether this is a single file rather than a directory."""
        return self._call("isFile")

    def is_committed(self) -> bool:
        """Return whether a Spark write to this directory completed successfully."""
        return (self / "_SUCCESS").exists()

    def names(self) -> list[str]:
        """Return the sorted entry names of this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(status.getPath().getName() for status in self._call("listStatus"))

    def n_bytes(self) -> int:
        """Return the size of the file, or the total size of all files in the directory."""
        return self._call("getContentSummary").getLength()

    def version(self) -> str:
        """Return a fingerprint that changes when the file or directory is rewritten."""
        return f"{self.path}:{self.n_bytes()}:{self._call('getFileStatus').getModificationTime()}"

    def rename_parts(
        self, suffix: str, new_suffix: str, depth: int = 0, stem: str | None = None
    ) -> None:
        """Change the suffix of the part files that Spark has just written `depth` levels below this directory.

        Pass `stem` to replace the base name too; this requires a single part file per directory.
        """
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path
        fs = hadoop_path(self.path).getFileSystem(self.spark._jsc.hadoopConfiguration())
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path.rstrip("/"))

        def rename_part(status) -> None:
            part_path = status.getPath()
            new_name = (stem or part_path.getName().removesuffix(suffix)) + new_suffix
            if not fs.rename(part_path, hadoop_path(part_path.getParent(), new_name)):
                raise OSError(f"Could not rename {part_path.toString()}")

        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(
                pool.map(
                    rename_part,
                    fs.globStatus(
                        hadoop_path(f"{escaped_path}/{'*/' * depth}part-*{suffix}")
                    ),
                )
            )

    def touch(self) -> None:
        """Create an empty marker file unless it exists."""
        self._call("createNewFile")


def count_input_files(rows: DataFrame) -> int:
    """Count the input files of a scan. Unlike `inputFiles`, this does not fetch each name from the JVM."""
    return len(rows._jdf.inputFiles())


def list_input_files(rows: DataFrame) -> DataFrame:
    """Return the `uri` of each input file of a scan, using Spark's file listing without a round trip through Python."""
    spark = rows.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        rows._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("uri")


def short_digest(text: str) -> str:
    """Return a hash of `text` that is short enough for a file name."""
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def get_shared_dir(spark: SparkSession) -> Location:
    """The folder that every executor can reach: `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="geocensus-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    spark = frames[0].sparkSession
    get_shared_dir(spark)
    return run_concurrently(spark, [df.checkpoint for df in frames])


def store(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but via Parquet, so the planner gets fresh size statistics. Use for iterative state.

    A checkpoint retains its plan's size estimate, which each iteration's joins multiply until planning itself stalls.
    """
    path = (_get_application_dir(rows.sparkSession) / "steps" / uuid.uuid4().hex).path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_all(*frames: DataFrame) -> list[DataFrame]:
    """Apply `store` to independent DataFrames concurrently."""
    spark = frames[0].sparkSession
    get_shared_dir(spark)
    return run_concurrently(spark, [partial(store, df) for df in frames])


@dataclass(frozen=True)
class OutputFolder:
    """A root directory for job outputs, with one subdirectory per output."""

    root: Location

    @classmethod
    def for_input(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None, job: str
    ) -> "OutputFolder":
        """Use `out_dir` if given, otherwise a path in the shared directory keyed by application, input and job."""
        if out_dir:
            return cls(Location(spark, out_dir))
        return cls(_get_application_dir(spark) / f"{job}-{short_digest(data_dir)}")

    @classmethod
    def for_state(
        cls, spark: SparkSession, out_dir: str | None, job: str
    ) -> "OutputFolder":
        """Use `out_dir` if given, so the job resumes from its stored state, otherwise a new, empty directory."""
        return cls.for_input(spark, uuid.uuid4().hex, out_dir, job)

    def claim(self, name: str) -> Location:
        """Reserve the subdirectory `name` for an output that reruns may overwrite.

        A marker file records ownership, so directories not created by this library are never overwritten.
        """
        output = self.root / name
        marker = self.root / "_outputs" / name
        if not marker.exists():
            if output.exists():
                raise FileExistsError(
                    f"{output.path} exists and is not an output of this library"
                )
            marker.touch()
        return output

    def write_table(self, rows: DataFrame, name: str, *partition_by: str) -> DataFrame:
        """Overwrite the Parquet output `name` with `rows` and read it back."""
        path = self.claim(name).path
        rows.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
        return (
            self.root.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
        )


def _get_application_dir(spark: SparkSession) -> Location:
    return get_shared_dir(spark) / "geocensus" / spark.sparkContext.applicationId
