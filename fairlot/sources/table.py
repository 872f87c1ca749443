"""Versioned Parquet tables with atomic commits.

Each write creates a new folder under ``data/``, then commits a numbered manifest under ``_versions/`` that lists
the table's data folders. Readers use the latest manifest, so a job that fails midway leaves the previous version
intact. Files are never modified or deleted.

A table is partitioned into buckets, either by a column such as the crawl or date, or by a hash of its key. Upserts
are copy-on-write, so no merge is needed on read, and a point lookup scans a single bucket.
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import suppress
from functools import cached_property, reduce
from typing import Any, NamedTuple, Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    input_file_name,
    lit,
    pmod,
    regexp_extract,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fairlot.operators.frames import conform_to_schema, create_dataframe
from fairlot.operators.keys import Lookup, fits_broadcast
from fairlot.schemas import INT, TEXT, make_schema
from fairlot.sources import files, views
from fairlot.workspace import materialize_with_metrics, observe_metrics

BUCKET_COLUMN = "key_bucket"
MIN_BUCKETS = 4
ROWS_PER_BUCKET = 1_000_000
# Rebucket the table once its average bucket size exceeds this multiple of the target size.
MAX_BUCKET_GROWTH = 4
# Once a table has this many data folders, compact the smaller half of them.
MAX_FOLDERS = 16


class Change(NamedTuple):
    """The rows that one version added to a table."""

    version: int
    rows: DataFrame


class _DataFolder(NamedTuple):
    """A data folder with its active buckets and their approximate row count. ``buckets`` is None if unbucketed."""

    folder: str
    buckets: list[int | str] | None
    n_rows: int | None

    def within(self, buckets: set[int | str]) -> Self:
        return (
            self if self.buckets is None else self.without(set(self.buckets) - buckets)
        )

    def without(self, buckets: set[int | str]) -> Self:
        remaining = [bucket for bucket in self.buckets if bucket not in buckets]
        return self._replace(
            buckets=remaining, n_rows=self.n_rows * len(remaining) // len(self.buckets)
        )


class Table:
    """A snapshot of a table taken when it is opened, plus any changes committed through this instance.

    Writes use optimistic concurrency control: if another job commits first, the next write raises
    ``FileExistsError`` instead of committing against a stale snapshot. Rerun the job to resolve the conflict.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._versions = f"{self.path}/_versions"
        self.version = files.get_max_sequence_number(spark, self._versions)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one committed version."""
        return self.version > 0

    @property
    def begun(self) -> bool:
        """Whether the path holds a table, even one whose first write was never committed."""
        return self.exists or any(
            files.exists(self.spark, f"{self.path}/{subfolder}")
            for subfolder in ("data", "_versions")
        )

    @property
    def source(self) -> str | None:
        """The data source most recently recorded by ``replace`` or ``append``."""
        return self._state["source"] if self.exists else None

    def create_if_absent(
        self,
        schema: StructType,
        key: Sequence[str] = (),
        initial: str | None = None,
        partition_by: str | None = None,
    ) -> Self:
        """Create the table if missing, either empty or referencing the Parquet data at ``initial`` until an upsert."""
        if key and partition_by and partition_by not in key:
            raise ValueError(
                f"{partition_by} must be part of the key, or a row could change its partition"
            )
        if not self.exists:
            if initial:
                files.require_exists(self.spark, initial)
            external_parts = (
                [_DataFolder(files.qualify_path(self.spark, initial), None, None)]
                if initial
                else []
            )
            self._commit(
                self._new_state(schema, key) | {"partition_by": partition_by},
                external_parts,
            )
        return self

    def expose(self, name: str) -> Self:
        """Register the table as the SQL view ``name``. The view is refreshed after each subsequent commit."""
        self._show_as(name)
        if self._state["view"] != name:
            self._commit(self._state | {"view": name}, self._parts)
        return self

    def read(self, skip: Collection[str] = ()) -> DataFrame:
        """Read the table, excluding folders whose identifiers (see ``folder_marks``) are in ``skip``."""
        return self._scan(
            [part for part in self._parts if not skip or self._mark(part) not in skip]
        )

    def folder_marks(self) -> list[str]:
        """Return identifiers for the current data folders, to pass as ``skip`` in a later incremental read."""
        return list(map(self._mark, self._parts)) if self.exists else []

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the buckets that ``rows`` map to. Other buckets are pruned without listing their files."""
        return self._scan_buckets(
            bucket
            for (bucket,) in rows.select(_build_bucket_expr(self._state))
            .distinct()
            .collect()
        )

    def get(self, *key: Any) -> DataFrame:
        """Look up a row by key, returning an empty DataFrame if there is no match."""
        key_columns = self._state["key"]
        key_values = {
            name: lit(value).cast(self._schema[name].dataType)
            for name, value in zip(key_columns, key, strict=True)
        }
        rows = self._scan(
            self._parts,
            col(BUCKET_COLUMN) == _build_bucket_expr(self._state, key_values.get),
        )
        return reduce(
            DataFrame.where,
            (col(name) == value for name, value in key_values.items()),
            rows,
        )

    def replace(
        self, rows: DataFrame, key: Sequence[str] = (), source: str | None = None
    ) -> int:
        """Overwrite the table with ``rows`` and return the row count."""
        state = self._new_state(rows.schema, key, source)
        new_part = self._write(rows, state)
        self._commit(state, [new_part])
        return new_part.n_rows

    def append(
        self, rows: DataFrame, label: str | None = None, source: str | None = None
    ) -> int:
        """Append ``rows`` and return their count. Their keys must not already exist. See also ``last_append``."""
        self._keep_few_folders()
        new_part = self._write(conform_to_schema(rows, self._schema), self._state)
        if new_part.n_rows:
            labels = self._state["labels"] | (
                {label: [self.version + 1, new_part]} if label else {}
            )
            self._commit(
                self._state | {"labels": labels, "source": source or self.source},
                [*self._parts, new_part],
            )
        return new_part.n_rows

    def last_append(self, label: str) -> Change | None:
        """Return the latest ``append`` tagged with ``label``, if any, for downstream processing."""
        if label not in self._state["labels"]:
            return None
        version, part = self._state["labels"][label]
        return Change(version, self._scan([_DataFolder(*part)]))

    def upsert(self, rows: DataFrame) -> int:
        """Upsert ``rows`` and return their count. Keys must be unique and non-null.

        A column-partitioned table reads and rewrites only the affected partitions. A hash-bucketed table scans its
        keys and rewrites a bucket only in folders where it contains a matching key. Inserts require no rewrite, and
        each updated key rewrites about ``ROWS_PER_BUCKET`` rows in the worst case.
        """
        key = self._state["key"]
        if not key:
            raise ValueError(f"table {self.path} has no key to upsert by")
        rows, affected_buckets = conform_to_schema(rows, self._schema), collect_set(
            _build_bucket_expr(self._state)
        )
        rows, metrics = materialize_with_metrics(
            rows,
            n=count("*"),
            touched=affected_buckets,
            few_keys=fits_broadcast(rows.select(key)),
        )
        if not metrics["n"]:
            return 0
        upsert_keys = Lookup(rows.select(key), metrics["few_keys"]).hinted()

        def merge_into(existing_df: DataFrame) -> DataFrame:
            return rows.unionByName(existing_df.join(upsert_keys, key, "left_anti"))

        if any(part.buckets is None for part in self._parts) or self._outgrown(
            metrics["n"]
        ):
            self._rewrite(merge_into(self.read()), metrics["n"])
        elif self._state["partition_by"]:
            self._replace_buckets(merge_into(self._scan_buckets(metrics["touched"])))
        else:
            self._keep_few_folders()
            stale_buckets = _find_buckets_with_keys(
                self._scan_buckets(metrics["touched"]), upsert_keys
            )
            rows_to_rewrite = self._scan(
                [part.within(stale_buckets[part.folder]) for part in self._parts]
            )
            new_part = self._write(merge_into(rows_to_rewrite), self._state)
            self._commit(
                self._state,
                [
                    *(part.without(stale_buckets[part.folder]) for part in self._parts),
                    new_part,
                ],
            )
        return metrics["n"]

    def replace_partitions(self, rows: DataFrame) -> int:
        """Overwrite only the partitions present in ``rows`` and return the number of rows written."""
        if not self._state["partition_by"]:
            raise ValueError(f"table {self.path} is not partitioned by a column")
        if any(part.buckets is None for part in self._parts):
            self.compact()
        return self._replace_buckets(conform_to_schema(rows, self._schema))

    def compact(self) -> None:
        """Rewrite the table into a single folder without changing its contents."""
        self._rewrite(self.read())

    def folders_in_use(self) -> list[str]:
        """Return the folders referenced by this version. Others under ``data/`` are left to a retention policy."""
        labelled_parts = [
            _DataFolder(*part) for _, part in self._state["labels"].values()
        ]
        return sorted(
            {self._locate(part.folder) for part in self._parts + labelled_parts}
        )

    @cached_property
    def _state(self) -> dict[str, Any]:
        if not self.exists:
            raise FileNotFoundError(f"table not found: {self.path}")
        manifest = json.loads(
            files.read_text(
                self.spark, files.get_sequence_path(self._versions, self.version)
            )
        )
        return {"partition_by": None, "view": None} | manifest

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._state["schema"])

    @property
    def _parts(self) -> list[_DataFolder]:
        return [_DataFolder(*part) for part in self._state["parts"]]

    def _locate(self, folder: str) -> str:
        return f"{self.path}/{folder}" if folder.startswith("data/") else folder

    def _mark(self, part: _DataFolder) -> str:
        """Return a folder identifier. Managed folders are immutable; external ones can grow, so are fingerprinted."""
        return (
            f"{part.folder}: {files.fingerprint_files(self.spark, part.folder)}"
            if part.n_rows is None
            else part.folder
        )

    def _scan(
        self, parts: list[_DataFolder], bucket_filter: Column | str = "true"
    ) -> DataFrame:
        scans = []
        if unbucketed_paths := [
            self._locate(part.folder) for part in parts if part.buckets is None
        ]:
            scans.append(
                self.spark.read.schema(self._schema).parquet(*unbucketed_paths)
            )
        if bucket_paths := [
            f"{self._locate(part.folder)}/{BUCKET_COLUMN}={bucket_id}"
            for part in parts
            for bucket_id in part.buckets or ()
        ]:
            bucket_schema = make_schema(
                **{BUCKET_COLUMN: TEXT if self._state["partition_by"] else INT}
            )
            reader = self.spark.read.schema(StructType([*self._schema, *bucket_schema]))
            rows = reader.option("basePath", f"{self.path}/data").parquet(*bucket_paths)
            scans.append(rows.filter(bucket_filter).select(self._schema.names))
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_dataframe(self.spark, [], self._schema)
        )

    def _scan_buckets(self, buckets: Iterable[int | str]) -> DataFrame:
        selected_buckets = set(buckets)
        return self._scan([part.within(selected_buckets) for part in self._parts])

    def _show_as(self, name: str) -> None:
        def build_part_query(part: _DataFolder) -> str:
            folder = files.qualify_path(self.spark, self._locate(part.folder))
            available_columns = (
                self.spark.read.parquet(folder).columns
                if part.n_rows is None
                else self._schema.names
            )
            bucket_glob = (
                f"/{BUCKET_COLUMN}={{{','.join(map(str, part.buckets))}}}"
                if part.buckets
                else ""
            )
            return views.build_select_sql(
                self._schema, folder + bucket_glob, available_columns
            )

        query = " UNION ALL ".join(
            map(build_part_query, self._parts)
        ) or views.build_select_sql(self._schema)
        views.show(self.spark, name, files.qualify_path(self.spark, self.path), query)

    def _replace_buckets(self, rows: DataFrame) -> int:
        new_part = self._write(rows, self._state)
        if new_part.n_rows:
            self._commit(
                self._state,
                [
                    *(part.without(set(new_part.buckets)) for part in self._parts),
                    new_part,
                ],
            )
        return new_part.n_rows

    def _outgrown(self, n_incoming_rows: int = 0) -> bool:
        if self._state["partition_by"]:
            return False
        n_rows = n_incoming_rows + sum(
            part.n_rows for part in self._parts if part.buckets
        )
        return n_rows > MAX_BUCKET_GROWTH * ROWS_PER_BUCKET * self._state["n_buckets"]

    def _rewrite(self, rows: DataFrame, n_incoming_rows: int = 0) -> None:
        n_buckets = max(
            MIN_BUCKETS,
            math.ceil((self.read().count() + n_incoming_rows) / ROWS_PER_BUCKET),
        )
        state = self._state | {"n_buckets": n_buckets}
        self._commit(state, [self._write(rows, state)])

    def _keep_few_folders(self) -> None:
        if len(self._parts) < MAX_FOLDERS:
            return
        if self._outgrown():
            self.compact()
            return
        managed_parts = sorted(
            (part for part in self._parts if part.n_rows is not None),
            key=lambda part: part.n_rows,
        )
        smallest_parts = managed_parts[: MAX_FOLDERS // 2]
        new_part = self._write(self._scan(smallest_parts), self._state)
        self._commit(
            self._state,
            [*(part for part in self._parts if part not in smallest_parts), new_part],
        )

    def _write(self, rows: DataFrame, state: dict[str, Any]) -> _DataFolder:
        folder = f"data/change=c{uuid.uuid4().hex}"
        if not state["key"] and not state["partition_by"]:
            rows, observation = observe_metrics(rows, n=count("*"))
            rows.write.parquet(self._locate(folder))
            return _DataFolder(folder, None, observation.get["n"])
        bucketed_df = rows.withColumn(BUCKET_COLUMN, _build_bucket_expr(state)).hint(
            "rebalance", BUCKET_COLUMN
        )
        bucketed_df, observation = observe_metrics(
            bucketed_df, n=count("*"), buckets=collect_set(BUCKET_COLUMN)
        )
        bucketed_df.write.partitionBy(BUCKET_COLUMN).parquet(self._locate(folder))
        return _DataFolder(
            folder, sorted(observation.get["buckets"]), observation.get["n"]
        )

    def _new_state(
        self, schema: StructType, key: Sequence[str], source: str | None = None
    ) -> dict[str, Any]:
        """Build the initial table metadata, failing if the table would shadow unrelated data at its path."""
        if (
            files.exists(self.spark, self.path)
            and not self.begun
            and files.find_first_data_file(self.spark, self.path)
        ):
            raise FileExistsError(
                f"{self.path} holds other files; choose a new folder for the table"
            )
        layout = {
            "schema": schema.toNullable().jsonValue(),
            "key": list(key),
            "n_buckets": MIN_BUCKETS,
        }
        return layout | {
            "partition_by": None,
            "source": source,
            "labels": {},
            "view": self._view(),
        }

    def _view(self) -> str | None:
        """Return the view name for ``replace`` to preserve, ignoring errors so it can overwrite a corrupt version."""
        with suppress(FileNotFoundError, TypeError, ValueError, Py4JJavaError):
            return self._state["view"]
        return None

    def _commit(self, state: dict[str, Any], parts: list[_DataFolder]) -> None:
        state = state | {"parts": [part for part in parts if part.buckets != []]}
        files.create_text_file(
            self.spark,
            files.get_sequence_path(self._versions, self.version + 1),
            json.dumps(state),
        )
        self.version += 1
        self._state = state
        if state["view"] and views.get_view_table_path(
            self.spark, state["view"]
        ) == files.qualify_path(self.spark, self.path):
            self._show_as(state["view"])


def _build_bucket_expr(
    state: dict[str, Any], resolve_column: Callable[[str], Column] = col
) -> Column:
    if not state["partition_by"]:
        return pmod(
            xxhash64(*map(resolve_column, state["key"])), state["n_buckets"]
        ).cast("int")
    # Hash unsafe values: Spark's partition paths conflate null and empty strings, and some file systems ignore case.
    value = resolve_column(state["partition_by"]).cast("string")
    digest = concat_ws("", lit("_"), sha2(value, 256))
    return when(value.rlike(r"\A[0-9a-z-]{1,64}\z"), value).otherwise(digest)


def _find_buckets_with_keys(
    existing_df: DataFrame, keys: DataFrame
) -> dict[str, set[int]]:
    """Map each folder to its buckets that contain any of ``keys``. ``existing_df`` must be a direct table scan."""
    pattern = rf"(data/change=\w+)/{BUCKET_COLUMN}=(\d+)/[^/]+\z"
    buckets_by_folder = defaultdict(set)
    location = struct(
        *(regexp_extract(input_file_name(), pattern, group) for group in (1, 2))
    )
    matched_df = existing_df.select(*keys.columns, location.alias("_place")).join(
        keys, keys.columns, "left_semi"
    )
    for folder, bucket in matched_df.select("_place.*").distinct().collect():
        buckets_by_folder[folder].add(int(bucket))
    return buckets_by_folder


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path)
    table.replace(rows)
    return table.read()
