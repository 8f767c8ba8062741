"""Commit protocol for publishing an output of one or more tables in a single commit.

1. All tables are written to a hidden draft directory next to the output path.
2. The run *commits* by moving a ``_COMMIT`` file, which records the draft id and signature, to the output path.
   On file systems with atomic directory renames, the whole draft moves with it. The run reads the file back,
   and aborts if a concurrent run committed first.
3. Any remaining draft files are moved, and the file count is verified.
4. ``_SUCCESS`` marks the output as complete. There is a single marker, regardless of the number of tables.

A run that fails before step 2 leaves the path unchanged. One that fails later is completed by the next run with the
same signature. A failure therefore never blocks a rerun, and nothing at the path is ever overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pointshoal.functions.geometry import quoted
from pointshoal.sources import filesystem

COMMIT_FILE = "_COMMIT"


def content_digest(df: DataFrame) -> Column:
    """Return an aggregate checksum of the rows, including duplicates, independent of order and partitioning."""
    columns = (
        (quoted(field.name), isinstance(field.dataType, NumericType))
        for field in df.schema
    )
    value_exprs = (
        name if is_numeric else f"string({name})" for name, is_numeric in columns
    )
    hash_args = ", ".join(f"{expr}, isnull({expr})" for expr in value_exprs)
    return F.expr(
        f"concat_ws(':', count(*), sum(cast(xxhash64({hash_args}) AS decimal(20))))"
    )


def compute_signature(*inputs: object) -> str:
    """Hash everything an output depends on: the job, its parameters and digests of its data."""
    return hashlib.sha256(json.dumps(inputs, sort_keys=True).encode()).hexdigest()


def listing_digest(spark: SparkSession, path: str) -> str:
    """Hash the names, sizes and modification times of all files under a path, without reading their contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files_df = files_df.select(
        "path", "length", F.unix_micros("modificationTime").alias("modified")
    )
    return files_df.agg(content_digest(files_df)).first()[0]


def _draft_path(spark: SparkSession, path: str, draft_id: str) -> str:
    return filesystem.sibling_path(spark, path, f"_draft-{uuid.UUID(draft_id).hex}")


class DraftOutput:
    """The uncommitted tables of an output. ``subdir`` is a table's directory within the output."""

    def __init__(self, spark: SparkSession, path: str, measured: bool):
        self.id = uuid.uuid4().hex
        self.folder = _draft_path(spark, path, self.id)
        self._spark = spark
        self._measured = measured
        self._contents = {}

    def add_table(self, df: DataFrame, subdir: str = "") -> None:
        self._writer(df, subdir).parquet(f"{self.folder}/{subdir}")

    def add_csv(
        self,
        df: DataFrame,
        subdir: str = "",
        *,
        header: bool,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._writer(df, subdir).partitionBy(*partition_by).csv(
            f"{self.folder}/{subdir}", header=header
        )

    def _writer(self, df: DataFrame, subdir: str) -> DataFrameWriter:
        if self._measured:
            self._contents[subdir] = Observation()
            df = df.observe(
                self._contents[subdir],
                content_digest(df).alias(df.schema.simpleString()),
            )
        return df.write.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )

    def signature(self) -> str:
        """Return the content signature of the rows that were written."""
        return compute_signature(
            {subdir: observation.get for subdir, observation in self._contents.items()}
        )

    def take_back(self, path: str) -> None:
        """Roll back this draft's move if a concurrent run created ``path`` first, which nests the draft inside it."""
        nested_path = f"{path}/{self.folder.rpartition('/')[2]}"
        if filesystem.exists(self._spark, nested_path):
            filesystem.move(self._spark, nested_path, self.folder)

    def discard(self) -> None:
        fs, hadoop_path = filesystem.resolve_path(self._spark, self.folder)
        fs.delete(hadoop_path, True)


@dataclass(frozen=True)
class _CommitRecord:
    signature: str
    draft_id: str
    n_files: int

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> _CommitRecord | None:
        commit_path = f"{path}/{COMMIT_FILE}"
        return (
            cls(**json.loads(filesystem.read_text(spark, commit_path)))
            if filesystem.exists(spark, commit_path)
            else None
        )


def _require_empty_output(spark: SparkSession, path: str) -> None:
    if filesystem.list_child_names(spark, path):
        content = (
            "a finished result"
            if filesystem.has_success_marker(spark, path)
            else "files"
        )
        raise FileExistsError(f"{path} already holds {content}; choose another path")


def _commit_draft(
    spark: SparkSession, draft: DraftOutput, path: str, signature: str
) -> _CommitRecord:
    commit = _CommitRecord(
        signature, draft.id, filesystem.count_files(spark, draft.folder) + 1
    )
    filesystem.write_text(
        spark, f"{draft.folder}/{COMMIT_FILE}", json.dumps(asdict(commit))
    )
    _require_empty_output(spark, path)
    if filesystem.supports_atomic_rename(spark, path) and not filesystem.exists(
        spark, path
    ):
        filesystem.move(spark, draft.folder, path)
    else:
        filesystem.make_folder(spark, path)
        filesystem.move(spark, f"{draft.folder}/{COMMIT_FILE}", f"{path}/{COMMIT_FILE}")
    if _CommitRecord.at(spark, path) != commit:
        draft.take_back(path)
        raise FileExistsError(f"another run has just taken {path}; choose another path")
    return commit


def _finalize_commit(
    spark: SparkSession, commit: _CommitRecord, path: str, signature: str
) -> None:
    is_complete = filesystem.has_success_marker(spark, path)
    if commit.signature != signature:
        state = "a finished" if is_complete else "an unfinished"
        raise FileExistsError(
            f"{path} already holds {state} result for other input or settings; choose another path"
        )
    if is_complete:
        return
    draft_dir = _draft_path(spark, path, commit.draft_id)
    filesystem.move_contents(spark, draft_dir, path)
    if filesystem.count_files(spark, path) != commit.n_files:
        raise FileExistsError(
            f"{path} holds an unfinished result that {draft_dir} cannot complete; choose another path"
        )
    filesystem.mark_finished(spark, path)


def publish(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[DraftOutput], None],
    *,
    signature: str | None = None,
    reuse: bool = False,
) -> None:
    """Make the tables that ``write`` adds to a draft the finished result at ``path``, a free path or empty folder.

    Anything else at the path raises ``FileExistsError``, except for a result with the same ``signature``: an
    unfinished one is completed, and with ``reuse`` a finished one is kept. Neither calls ``write``. Without a
    signature, the rows are drafted in any case and signed by their content.
    """
    existing_commit = _CommitRecord.at(spark, path)
    if not existing_commit or (
        filesystem.has_success_marker(spark, path) and not reuse
    ):
        _require_empty_output(spark, path)
    if existing_commit and signature:
        _finalize_commit(spark, existing_commit, path, signature)
        return

    draft = DraftOutput(spark, path, measured=signature is None)
    try:
        write_fn(draft)
        signature = signature or draft.signature()
        _finalize_commit(
            spark,
            existing_commit or _commit_draft(spark, draft, path, signature),
            path,
            signature,
        )
    finally:
        commit = _CommitRecord.at(spark, path)
        if (
            not commit
            or commit.draft_id != draft.id
            or filesystem.has_success_marker(spark, path)
        ):
            draft.discard()
