"""Store job outputs as Parquet directories with atomic commits.

Each write goes to a new directory, ``<root>/<table>/commit=<number>-<attempt>``, and is committed
by adding a ``_SUCCESS`` marker. A job can therefore overwrite a table it is reading, and a failed
write leaves the previous version intact. Each table supports one writer at a time. A store only
deletes superseded directories that it wrote itself, never those from an earlier run.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from studwork.sources import files

Check = Callable[[DataFrame], None]

# Fan-in for tiered compaction: each tier merges this many batches from the tier below.
BATCHES_PER_MERGE = 16
# Skip compaction above this combined size, where rewriting the batches is not worth the cost.
MAX_MERGE_BYTES = 8 << 30
# Rewrite the full table after this many patches to limit read amplification.
MAX_PATCHES = 13

_MARKER = "_SUCCESS"


class _Commit(NamedTuple):
    """A completed write. A compacted commit covers batch IDs ``first`` through ``last``."""

    first: int
    last: int
    folder: str


class TableStore:
    """Manage tables under a root directory. Each is either replaced and patched, or append-only."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own_folders: dict[str, str] = {}

    def section(self, name: str) -> "TableStore":
        """Return a store in a subdirectory, with a separate table namespace."""
        return TableStore(self.spark, f"{self.root}/{name}")

    def commits(self, name: str) -> dict[int, str]:
        """Map each active commit ID to one directory. Compacted batches use their last ID."""
        active_commits, min_covered_id = {}, None
        for commit in sorted(self._all_commits(name), key=lambda c: (-c.last, c.first)):
            if min_covered_id is None or commit.last < min_covered_id:
                active_commits[commit.last], min_covered_id = (
                    commit.folder,
                    commit.first,
                )
        return active_commits

    def exists(self, name: str) -> bool:
        """Return whether any commit exists under this name."""
        return bool(self.commits(name))

    def location(self, name: str) -> str:
        """Return the directory of the latest commit."""
        commits = self.commits(name)
        if not commits:
            raise FileNotFoundError(f"{self.root} holds no {name}")
        return commits[max(commits)]

    def version(self, name: str) -> str:
        """Return a version string that changes whenever the table is replaced or patched."""
        patches = self.commits(self._patches_of(name))
        return _folder_name(patches[max(patches)] if patches else self.location(name))

    def replace(
        self, name: str, df: DataFrame, *, check: Check | None = None
    ) -> DataFrame:
        """Overwrite the table's data and schema with ``df``, and return the stored result.

        ``check`` validates the written data before the commit. If it raises, nothing is committed.
        """
        commit_dir = self._write(name, df, self._next_number(name), check=check)
        return self._read([commit_dir], df.schema)

    def patch(self, name: str, key: str, df: DataFrame) -> DataFrame:
        """Upsert ``df``, replacing all rows for each of its keys, and return the updated table.

        Only ``df`` and an index of patched keys are written. Other rows are not rewritten and get
        nulls in any new columns. Every ``MAX_PATCHES``-th patch rewrites the full table.
        """
        patch_table = self._patches_of(name)
        patch_id = self._next_number(patch_table)

        def write_patch(commit_dir: str) -> None:
            df.write.parquet(f"{commit_dir}/rows")
            keys_df = self._read([f"{commit_dir}/rows"]).select(
                key, lit(patch_id).alias("_patch")
            )
            if patch_id:
                keys_df = keys_df.union(
                    self._read([f"{self.location(patch_table)}/keys"])
                )
            keys_df.groupBy(key).agg(F.max("_patch").alias("_patch")).write.parquet(
                f"{commit_dir}/keys"
            )

        self._commit(patch_table, patch_id, write_patch)
        patched_df = self.read(name)
        return (
            self.replace(name, patched_df)
            if patch_id + 1 >= MAX_PATCHES
            else patched_df
        )

    def read(self, name: str, commit_id: int | None = None) -> DataFrame:
        """Read the current table, or the version written by ``commit_id``."""
        if commit_id is not None:
            return self._read([self.commits(name)[commit_id]])
        query = self._patched_query(name)
        return self.spark.sql(query) if query else self._read([self.location(name)])

    def append(
        self,
        name: str,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
        *,
        merge: bool = True,
    ) -> None:
        """Append a batch. Writes are idempotent: a repeated ``batch_id`` is read only once.

        With ``merge``, small batches are periodically compacted into O(log n) directories.
        """
        commit_id = self._next_number(name) if batch_id is None else batch_id
        self._write(name, df, commit_id, partition_by)
        if merge and (commit_id + 1) % BATCHES_PER_MERGE == 0:
            self._merge_up_to(name, commit_id, df.schema, partition_by)

    def read_appended(
        self, name: str, schema: StructType | str | None = None, after: int = -1
    ) -> DataFrame:
        """Read all batches or, for uncompacted tables, those with an ID greater than ``after``.

        If no batches match, return an empty DataFrame when ``schema`` is given; otherwise raise.
        """
        commit_dirs = [
            path for commit_id, path in self.commits(name).items() if commit_id > after
        ]
        if not commit_dirs and schema is None:
            raise FileNotFoundError(f"{self.root} holds no {name}")
        return self._read(commit_dirs, schema)

    def release(self, name: str, below: int) -> None:
        """Delete commits written by this store with an ID less than ``below``.

        Call this only once no reader needs them.
        """
        self._remove_own(
            commit.folder for commit in self._all_commits(name) if commit.last < below
        )

    def save(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Commit a non-table artifact written by ``write_fn``, and return its directory."""
        return self._commit(name, self._next_number(name), write_fn)

    def write_note(self, name: str, text: str) -> None:
        """Atomically overwrite a short text note."""
        self.save(
            name,
            lambda commit_dir: files.write_text(self.spark, f"{commit_dir}/note", text),
        )

    def read_note(self, name: str) -> str | None:
        """Return the latest note stored under this name, or None if there is none."""
        if not self.exists(name):
            return None
        return files.read_text(self.spark, f"{self.location(name)}/note")

    def _all_commits(self, name: str) -> list[_Commit]:
        commits = []
        for marker in files.find(
            self.spark, f"{self.root}/{name}", f"commit=*/{_MARKER}"
        ):
            commit_dir = marker.removesuffix(f"/{_MARKER}")
            id_bounds = _folder_name(commit_dir).removeprefix("commit=").split("-")[:-1]
            commits.append(_Commit(int(id_bounds[0]), int(id_bounds[-1]), commit_dir))
        return commits

    def _next_number(self, name: str) -> int:
        return max(self.commits(name), default=-1) + 1

    def _merge_up_to(
        self, name: str, last_id: int, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        """Compact the longest aligned range of batches ending at ``last_id``.

        Superseded directories are retained until the next compaction so active reads can finish.
        """
        span = BATCHES_PER_MERGE
        while (last_id + 1) % (span * BATCHES_PER_MERGE) == 0:
            span *= BATCHES_PER_MERGE
        active_commits = self.commits(name)
        batch_ids = range(last_id + 1 - span, last_id + 1)
        self._remove_own(
            {commit.folder for commit in self._all_commits(name)}
            - {*active_commits.values()}
        )
        input_dirs = [
            path for commit_id, path in active_commits.items() if commit_id in batch_ids
        ]
        total_bytes = sum(files.size_in_bytes(self.spark, path) for path in input_dirs)
        if len(input_dirs) > 1 and total_bytes <= MAX_MERGE_BYTES:
            self._write(
                name,
                self._read(input_dirs, schema).hint("rebalance", *partition_by),
                batch_ids,
                partition_by,
            )

    def _remove_own(self, commit_dirs: Iterable[str]) -> None:
        for commit_dir in commit_dirs:
            if owned_dir := self._own_folders.pop(_folder_name(commit_dir), None):
                files.remove_own_folder(self.spark, owned_dir)

    def _patches_of(self, name: str) -> str:
        return f"patches/{name}/{_folder_name(self.location(name)).removeprefix('commit=')}"

    def _patched_query(self, name: str) -> str | None:
        """Build the merge-on-read query for a table, or return None if it has no patches.

        The query is plain SQL so that it can also define a view.
        """
        patches = self.commits(self._patches_of(name))
        if not patches:
            return None
        base_dir = self.location(name)
        latest_dir = patches[max(patches)]
        schema = self._read([f"{latest_dir}/rows"]).schema
        base_columns = self._read([base_dir]).columns
        keys_table = _parquet_table_ref(f"{latest_dir}/keys")
        key = quote_identifier(self._read([f"{latest_dir}/keys"]).columns[0])
        columns = [quote_identifier(field.name) for field in schema]
        base_exprs = [
            (
                name
                if field.name in base_columns
                else f"CAST(NULL AS {field.dataType.simpleString()}) {name}"
            )
            for field, name in zip(schema, columns)
        ]
        patches_sql = " UNION ALL ".join(
            f"SELECT *, {patch_id} AS _patch FROM {_parquet_table_ref(f'{patch_dir}/rows')}"
            for patch_id, patch_dir in patches.items()
        )
        return f"""
            SELECT {", ".join(base_exprs)} FROM {_parquet_table_ref(base_dir)} ANTI JOIN {keys_table} USING ({key})
            UNION ALL
            SELECT {", ".join(columns)} FROM ({patches_sql}) SEMI JOIN {keys_table} USING ({key}, _patch)
        """

    def _commit(
        self, name: str, commit_id: int | range, write_fn: Callable[[str], None]
    ) -> str:
        id_bounds = (
            [commit_id[0], commit_id[-1]]
            if isinstance(commit_id, range)
            else [commit_id]
        )
        label = "-".join([*(f"{bound:010d}" for bound in id_bounds), uuid4().hex[:16]])
        commit_dir = f"{self.root}/{name}/commit={label}"
        write_fn(commit_dir)
        files.write_text(self.spark, f"{commit_dir}/{_MARKER}", "")
        self._own_folders[_folder_name(commit_dir)] = commit_dir
        return commit_dir

    def _write(
        self,
        name: str,
        df: DataFrame,
        commit_id: int | range,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
    ) -> str:
        def write_and_validate(commit_dir: str) -> None:
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            )
            writer.parquet(commit_dir, partitionBy=list(partition_by) or None)
            if check:
                check(self._read([commit_dir], df.schema))

        return self._commit(name, commit_id, write_and_validate)

    def _read(
        self, directories: list[str], schema: StructType | str | None = None
    ) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        paths = [files.escape_glob(directory) for directory in directories]
        if len(directories) <= 1:
            return reader.parquet(*paths)
        table_dir = directories[0].rpartition("/")[0]
        return reader.option("basePath", table_dir).parquet(*paths).drop("commit")


def quote_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _parquet_table_ref(path: str) -> str:
    return f"parquet.{quote_identifier(files.escape_glob(path))}"


def _folder_name(path: str) -> str:
    return path.rpartition("/")[2]
