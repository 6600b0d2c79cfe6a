"""The typed warehouse: catalogue tables, validated loads and published models.

Every table is a view in the warehouse's database over Parquet folders under the
warehouse root (see ``versions``).  A load validates its batch, writes the rows that
it adds or changes to a fresh folder and only then records the table's new version.
A failure at any step leaves the old version, so a table is never half-written and a
rerun of the same load converges to the same rows.  Nothing is written into folders
that a table is being read from; replaced ones stay in place for the user to expire
(``Warehouse.retired_folders``).

The models are views too.  Their definitions are stored with the tables, so a session
that opens the warehouse finds both, and each warehouse has its own.

One load reads its extract twice.  The first pass checks the keys and values and finds
the keys that repeat, by their hashes; the second stores the batch reduced to one row per
key.  Only rows whose key repeats are moved between workers for that.  The reference
checks and the upsert read the stored batch, and an empty table takes it over as it is.
(Observed metrics would save the two small counting jobs, but once used
they make the session unserialisable for Spark ML models applied later in
the same session, so plain aggregates are used.)
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .catalog import LOAD_ORDER, TABLES, TableSpec, dependants, spec
from .checkpoints import ensure_checkpoint_dir
from .operators.checks import Check, check_report
from .operators.keyed import any_null, orphan_rows
from .plans import marts, staging
from .plans.model_views import MODEL_VIEWS
from .plans.quality import MART_CHECKS, STAGING_CHECKS
from .plans.raw_staging import raw_staging_models
from .plans.tables import batch_violation, prepare_batch
from .sources.csv import write_csv
from .sources.extracts import read_extract, read_extract_raw
from .versions import TableVersion, latest, record, recorded, view_text


class LoadError(RuntimeError):
    """A batch that the typed table rejects; the table keeps its old rows.

    ``staged_rows`` is the number of rows read before the rejection, if known.
    """

    def __init__(self, message: str, staged_rows: int | None = None):
        super().__init__(message)
        self.staged_rows = staged_rows


@dataclass(frozen=True)
class LoadResult:
    table_name: str
    staged_rows: int | None
    final_rows: int | None
    status: str
    message: str = ""


AUDIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("staged_rows", T.LongType()),
    T.StructField("final_rows", T.LongType()),
    T.StructField("status", T.StringType()),
])

LAYOUT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("is_key", T.BooleanType()),
])

MODEL_COUNTS_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])

MODEL_RECORDS = "model_name string, definition string, recorded_at bigint"

MODEL_STATUS_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("qty_checks", T.IntegerType()),
    T.StructField("qty_failed", T.IntegerType()),
])

RAW_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
])

_ROWS = "__rows"
_BAD = "__bad"
_BEST = "__best"
_HASH = "__hash"
_HELD = "__held"
_NEW = "__new"
_LOAD = "__load"

#: Rows of a batch up to which its keys are sent to all workers to find the stored rows it meets.
SMALL_BATCH = 500_000

#: Of stored rows, ids take up most; this makes them about half as large as Spark's default does.
COMPRESSION = "zstd"

#: Keys up to which their hashes, of 8 bytes each, are sent to all workers.
FEW_HASHES = 4_000_000


def _version_name() -> str:
    return f"v{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text: times as ``YYYY-MM-DD HH:MM:SS``, numbers in plain form.

    Casting keeps zone-less times as they are, whatever the session's time zone.
    """
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


class Warehouse(Mapping[str, DataFrame]):
    """Typed tables under ``root``, registered in catalogue database ``database``.

    As a mapping it gives each published table by name, so the staging
    models and marts run over it exactly as over ``LoadedTables``.

    Every new version of a table is recorded in the warehouse folder once its checks
    have passed.  Opening the folder, in this session or another, finds the last
    recorded version of each table and the published models; files of an interrupted
    load do not count.  One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "feira"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.raw_database = f"{database}_raw"
        self.written: dict[str, list[str]] = {}  # folders that this object wrote, per table
        self.copies: list[str] = []  # folders of raw copies and quarantined rows that it wrote
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_catalog/typed'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.raw_database}` LOCATION '{self.root}/_catalog/raw'")
        self.versions = latest(spark, self._log)
        for version in self.versions.values():
            self._register(version)
        self._open_models()

    # -- catalogue ---------------------------------------------------------

    @property
    def _log(self) -> str:
        return f"{self.root}/_versions"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name if name in MODEL_VIEWS else spec(name).name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{spec(name).name}")

    def __getitem__(self, name: str) -> DataFrame:
        t = spec(name)
        if not self.exists(t.name):
            raise KeyError(f"table {t.name} has not been created")
        return self.spark.table(self.qualified(t.name))

    def __iter__(self):
        return iter(t.name for t in LOAD_ORDER)

    def __len__(self) -> int:
        return len(LOAD_ORDER)

    def new_folder(self, name: str) -> str:
        """A fresh folder for rows of a table."""
        folder = f"{self.root}/{name}/{_version_name()}"
        self.written.setdefault(name, []).append(folder)
        return folder

    def _reading(self, version: TableVersion) -> str:
        """The query that reads the rows of a version.

        A folder written before the table gained a column is read with NULL there.
        """
        columns = T.StructType.fromDDL(version.columns).names
        parts = []
        for folder in version.folders:
            name = f"_{version.table_name}_{folder.rsplit('/', 1)[1].replace('-', '_')}_{len(columns)}"
            part = f"`{self.database}`.`{name}`"
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {part} ({version.columns}) USING parquet LOCATION '{folder}'")
            parts.append(part)
        key = TABLES[version.table_name].key if version.table_name in TABLES else ()
        return view_text(parts, columns, key)

    def _register(self, version: TableVersion) -> None:
        """Let the catalogue read a table from the folders of ``version``."""
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.`{version.table_name}` AS {self._reading(version)}")

    def rows_at(self, version: TableVersion) -> DataFrame:
        """The rows of a table in one of its versions."""
        return self.spark.sql(self._reading(version))

    def commit(self, versions: Sequence[TableVersion]) -> None:
        """Make new versions of some tables current, all or none."""
        for version in record(self.spark, self._log, versions):
            self.versions[version.table_name] = version
            self._register(version)

    def write_base(self, name: str, df: DataFrame, compacted: bool = False) -> TableVersion:
        """Write the complete rows of a table to a fresh folder; ``commit`` makes them current."""
        folder = self.new_folder(name)
        df.write.parquet(folder, compression=COMPRESSION)
        rows = self.spark.read.schema(df.schema).parquet(folder).count()  # from the files' metadata
        return TableVersion(name, _ddl(df.schema), folder, [], rows, compacted)

    def _typed(self, table: TableSpec, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType) for f in table.schema if f.name in df.columns])

    def publish(self, name: str, df: DataFrame) -> int:
        """Replace the whole content of a table by ``df``; returns the number of rows."""
        t = spec(name)
        version = self.write_base(t.name, self._typed(t, df.select(*t.columns)))
        self.commit([version])
        return version.row_count

    def stored_rows(self, name: str, keys: DataFrame, size: int, key: Sequence[str] | None = None,
                    version: TableVersion | None = None) -> DataFrame:
        """Rows of a table whose ``key`` (default: its own key) is in ``keys``, which has ``size`` rows at most.

        ``key`` may also be some columns of the table's key.  All loads of the table are read past
        the keys, and only what is found is moved to take the last row of each key: those of a
        small batch go to all workers, and of a larger one their hashes.
        With ``version`` the rows are those that the table had, or will have, in that version.
        """
        t = spec(name)
        key = list(key or t.key)
        version = version or self.versions[t.name]
        columns = T.StructType.fromDDL(version.columns).names
        loads = [
            self.spark.read.schema(version.columns).parquet(folder).withColumn(_LOAD, F.lit(i))
            for i, folder in enumerate(version.folders)
        ]
        stored, wanted = reduce(DataFrame.unionByName, loads), keys.select(*key)
        if size <= SMALL_BATCH:
            found = stored.join(F.broadcast(wanted), key, "left_semi")
        else:
            if size <= FEW_HASHES:
                hashes = F.broadcast(wanted.select(F.xxhash64(*key).alias(_HASH)))
                stored = stored.withColumn(_HASH, F.xxhash64(*key)).join(hashes, _HASH, "left_semi")
            found = stored.join(wanted, key, "left_semi")
        if len(loads) > 1:
            values = [c for c in columns if c not in t.key]
            last = found.groupBy(*t.key).agg(F.max_by(F.struct(*values), _LOAD).alias(_BEST))
            found = last.select(*t.key, f"{_BEST}.*")
        return found.select(*columns)

    def merge(self, name: str, rows: DataFrame, size: int, only_greater: bool = False, folder: str | None = None) -> int:
        """Store ``rows``, one per key, over the table's: only those that are new or differ are written.

        With ``only_greater`` a stored row gives way only to a greater one, by its
        non-key columns from left to right, NULL lowest.  ``size`` is the number of
        ``rows``, which should be checkpointed.  Returns the number of rows that the
        table then has.  Storing the same rows again changes nothing.  For ``folder`` see ``merged``.
        """
        version = self.merged(name, rows, size, only_greater, folder)
        if version is not self.versions[version.table_name]:
            self.commit([version])
        return version.row_count

    def merged(self, name: str, rows: DataFrame, size: int, only_greater: bool = False,
               folder: str | None = None, keep_replaced: bool = False, stored_rows: DataFrame | None = None) -> TableVersion:
        """The version of a table that ``merge`` would make current; the current one if no row changes.

        Its last folder has the rows that are new or differ.  ``commit`` makes it
        current, together with other tables if need be.

        Columns that only ``rows`` have are added to the table, in file order, with NULL
        in its earlier rows, which are not written again.  Columns that only the table
        has keep their stored values, and are NULL in new rows.

        ``folder`` is a fresh folder of the table in which ``rows`` are stored, if any; an
        empty table then reads them from there.  With ``keep_replaced`` the last folder also
        keeps the rows that were replaced, for ``replaced_rows``.  Who has looked up the stored rows of
        these keys already, others included, gives them as ``stored_rows``.
        """
        t = spec(name)
        current = self.versions[t.name]
        stored = T.StructType.fromDDL(current.columns).names
        gained = set(rows.columns) - set(stored)
        if gained and current.row_count:
            current = replace(current, columns=_ddl(T.StructType([f for f in t.schema if f.name in {*stored, *gained}])))
        if not size:
            return current
        if not current.row_count and folder:
            columns = T.StructType([f for f in t.schema if f.name in {*stored, *rows.columns}])
            return TableVersion(t.name, _ddl(columns), folder, [], size)
        if not current.row_count:
            empty = {f.name: F.lit(None).cast(f.dataType) for f in t.schema if f.name in stored and f.name not in rows.columns}
            return self.write_base(t.name, self._typed(t, rows.withColumns(empty)))
        values = [c for c in t.value_columns if c in rows.columns]
        kept = [c for c in t.value_columns if c in stored and c not in rows.columns]
        if stored_rows is None or gained:
            stored_rows = self.stored_rows(t.name, rows, size, version=current)
        held = stored_rows.select(
            *t.key, F.struct(*values).alias(_HELD), *kept, F.lit(False).alias(_NEW)
        )
        found = rows.join(held, list(t.key), "left").withColumn(_NEW, F.col(_NEW).isNull())
        row = F.struct(*values)
        differs = row > F.col(_HELD) if only_greater else ~row.eqNullSafe(F.col(_HELD))
        folder = self.new_folder(t.name)
        columns = [c for c in t.columns if c in {*rows.columns, *kept}]
        kept_too = [_HELD] if keep_replaced else []
        found.where(F.col(_NEW) | differs).select(*columns, *kept_too, _NEW).hint("rebalance").write.parquet(folder, compression=COMPRESSION)
        written = self.spark.read.schema(f"{_NEW} boolean").parquet(folder)
        changed, new = written.agg(F.count(F.lit(1)), F.count_if(_NEW)).first()
        return current.with_changes(folder, new) if changed else current

    def replaced_rows(self, version: TableVersion) -> DataFrame:
        """The rows that the last folder of a version replaced, which ``merged`` kept there."""
        t = spec(version.table_name)
        values = T.StructType([f for f in t.schema if f.name not in t.key])
        keys = [f for f in t.schema if f.name in t.key]
        schema = T.StructType([*keys, T.StructField(_HELD, values), T.StructField(_NEW, T.BooleanType())])
        rows = self.spark.read.schema(schema).parquet(version.folders[-1]).where(~F.col(_NEW))
        return rows.select(*t.key, f"{_HELD}.*").select(*t.columns)

    def version_before(self, name: str, recorded_at: int) -> TableVersion | None:
        """The version that a table had before the one recorded at a time."""
        return latest(self.spark, self._log, recorded_at).get(spec(name).name)

    def retired_folders(self) -> DataFrame:
        """(table_name, folder): recorded folders that no current version reads any more.

        They serve readers that still hold an earlier version.  The warehouse never
        deletes them: that is for whoever keeps the storage.
        """
        current = {f for v in self.versions.values() for f in v.folders}
        records = recorded(self.spark, self._log)
        if records is None:
            return self.spark.createDataFrame([], "table_name string, folder string")
        folders = records.select("table_name", F.explode(F.concat(F.array("base"), "changes")).alias("folder"))
        return folders.distinct().where(~F.col("folder").isin(*current))

    # -- setup -------------------------------------------------------------

    def drop_models(self) -> None:
        """Drop the models of this warehouse."""
        stored = self.published_models()
        for name in stored:
            self.spark.sql(f"DROP VIEW {self.qualified(name)}")
        if stored:
            self._record_models(dict.fromkeys(stored))

    def create_tables(self, source: str | None = None) -> DataFrame:
        """Drop the models and (re)create the eight typed tables empty.

        With ``source``, column names are taken from the extracts' layout (by
        position); only their schemas are read, no rows.  Returns one row per
        column: table_name, column_name, position, data_type, is_key.
        """
        self.drop_models()
        layout, created = [], []
        for t in LOAD_ORDER:
            names = t.columns
            if source is not None:
                names = read_extract_raw(self.spark, source, t.extract, infer=True).columns
                if len(names) != len(t.columns):
                    raise LoadError(f"{t.extract}: {len(names)} columns, expected {len(t.columns)}")
            schema = T.StructType([T.StructField(n, f.dataType, True) for n, f in zip(names, t.schema.fields)])
            created.append(self.write_base(t.name, self.spark.createDataFrame([], schema)))
            for i, f in enumerate(schema.fields, start=1):
                layout.append((t.name, f.name, i, f.dataType.simpleString(), t.columns[i - 1] in t.key))
        self.commit(created)
        return self.spark.createDataFrame(layout, LAYOUT_SCHEMA)

    def ensure_tables(self) -> None:
        """Create the tables that are missing, empty; the others keep their rows."""
        missing = [t for t in LOAD_ORDER if not self.exists(t.name)]
        if missing:
            self.commit([self.write_base(t.name, self.spark.createDataFrame([], t.schema)) for t in missing])

    # -- loading -----------------------------------------------------------

    def _reduce_and_count(self, table: TableSpec, batch: DataFrame) -> DataFrame:
        """Reduce to one row per key, keeping per key its row count."""
        values = table.value_columns
        reduced = batch.groupBy(*table.key).agg(F.max(F.struct(*values)).alias(_BEST), F.count(F.lit(1)).alias(_ROWS))
        return reduced.select(*table.key, *[F.col(f"{_BEST}.{c}").alias(c) for c in values], _ROWS)

    def reduced_batch(self, table: TableSpec, extract: DataFrame, folder: str | None = None) -> tuple[DataFrame, int, int]:
        """A batch cut to one row per key and stored, with its number of rows and of keys.

        It is stored in ``folder``, if given, or else checkpointed.  Raises ``LoadError`` on
        a NULL key or an over-long fixed-width value.
        """
        batch = self._typed(table, prepare_batch(extract.select(*table.columns), table)).withColumn(_HASH, F.xxhash64(*table.key))
        hashes = batch.groupBy(_HASH).agg(
            F.count(F.lit(1)).alias(_ROWS),
            F.count_if(any_null(table.key)).alias("null_keys"),
            F.max(batch_violation(table)).alias(_BAD),
        )
        noted = hashes.where((F.col(_ROWS) > 1) | (F.col("null_keys") > 0) | F.col(_BAD)).checkpoint(eager=True)
        found = noted.agg(
            F.count(F.lit(1)).alias("repeated"),
            F.coalesce(F.sum("null_keys"), F.lit(0)).alias("null_keys"),
            F.count_if(F.col(_BAD)).alias("bad"),
        ).first()
        if found["null_keys"]:
            raise LoadError(f"{table.name}: {found['null_keys']} rows with a NULL key", extract.count())
        if found["bad"]:
            raise LoadError(f"{table.name}: {found['bad']} keys with an over-long fixed-width value", extract.count())
        if found["repeated"] > FEW_HASHES:
            reduced = self._reduce_and_count(table, batch)
        else:
            repeated = F.broadcast(noted.select(_HASH))
            reduced = batch.join(repeated, _HASH, "left_anti").select(*table.columns, F.lit(1).cast("long").alias(_ROWS))
            if found["repeated"]:
                more = self._reduce_and_count(table, batch.join(repeated, _HASH, "left_semi"))
                reduced = reduced.unionByName(more)
        if folder:
            reduced.write.parquet(folder, compression=COMPRESSION)
            stored = self.spark.read.schema(reduced.schema).parquet(folder)
        else:
            stored = reduced.checkpoint(eager=True)
        rows, keys = stored.agg(F.coalesce(F.sum(_ROWS), F.lit(0)), F.count(F.lit(1))).first()
        return stored.select(*table.columns), rows, keys

    def upsert(self, name: str, extract: DataFrame, columns: Sequence[str] | None = None) -> LoadResult:
        """Validate a batch and upsert it into a typed table, all or nothing.

        Rejects the batch when a key column is NULL, a fixed-width value is
        too long, or (after reduction) a non-NULL enforced reference has no
        parent row.  Otherwise each key keeps its greatest row, which is
        inserted or overwrites every non-key column.  Raises ``LoadError`` on
        rejection; the table is then unchanged.

        ``columns`` names the columns that the extract has, if not all of the table's
        specification.  The others are left as they are; see ``merged`` for columns that
        the stored table lacks.
        """
        t = spec(name) if columns is None else spec(name).with_columns(columns)
        self.ensure_tables()
        folder = None if self.versions[t.name].row_count else self.new_folder(t.name)
        reduced, rows, keys = self.reduced_batch(t, extract, folder)
        for column, parent in t.references.items():
            parent_key = spec(parent).key[0]
            if not orphan_rows(reduced, column, self[parent], parent_key).isEmpty():
                raise LoadError(f"{t.name}.{column}: values without a row in {parent}", rows)
        return LoadResult(t.name, rows, self.merge(t.name, reduced, keys, folder=folder), "loaded")

    def ingest(self, source: str, reader: Callable[[SparkSession, str, TableSpec], DataFrame] = read_extract,
               tables: Iterable[str] | None = None) -> DataFrame:
        """Upsert every extract of ``source`` into its table, parents first.

        A failed table keeps its old rows and the tables that depend on it
        are skipped; the others still load.  Returns one audit row per table:
        table_name, staged_rows, final_rows, status.
        """
        self.ensure_tables()
        wanted = {spec(n).name for n in tables} if tables is not None else set(TABLES)
        blocked: set[str] = set()
        results: list[LoadResult] = []
        for t in LOAD_ORDER:
            if t.name not in wanted:
                continue
            if t.name in blocked:
                results.append(LoadResult(t.name, None, None, "skipped"))
                continue
            try:
                results.append(self.upsert(t.name, reader(self.spark, source, t)))
            except Exception as exc:  # any failure of one table leaves it unchanged
                read = getattr(exc, "staged_rows", None)
                results.append(LoadResult(t.name, read, self.versions[t.name].row_count, "failed", str(exc)[:500]))
                blocked |= dependants(t.name)
        self.last_results = results
        return self.spark.createDataFrame(
            [(r.table_name, r.staged_rows, r.final_rows, r.status) for r in results], AUDIT_SCHEMA
        )

    # -- order updates -----------------------------------------------------

    def write_quarantine(self, name: str, rejected: DataFrame, batch_id: str | None = None) -> str:
        """Write rejected rows with their reasons to a quarantine folder; returns its path.

        With ``batch_id`` the folder name is fixed, so writing the same batch
        again replaces it instead of adding the rows twice.
        """
        directory = f"{self.root}/_quarantine/{name}/{batch_id or _version_name()}"
        rejected.write.mode("overwrite").parquet(directory)
        if directory not in self.copies:
            self.copies.append(directory)
        return directory

    def apply_order_updates(self, updates: DataFrame, strict: bool = False) -> DataFrame:
        """Upsert the all-text order updates into the orders table.

        ``strict``: any row with a blank order_id, a bad time text or an
        unknown customer fails the whole batch (``LoadError``) and the table
        is unchanged.  Otherwise such rows go to the quarantine and the rest
        is upserted.  Returns the rejected rows.
        """
        from .plans.updates import typed_updates, with_reason

        reasoned = with_reason(updates, self["customers"]).checkpoint(eager=True)
        rejected = reasoned.where(F.col("reason").isNotNull())
        if strict and not rejected.isEmpty():
            raise LoadError("order updates: rows break the load rules; nothing was applied")
        if not strict:
            self.write_quarantine("order_updates", rejected)
        self.upsert("orders", typed_updates(reasoned.where(F.col("reason").isNull()).drop("reason")))
        return rejected

    # -- export ------------------------------------------------------------

    def export_csv(self, target: str) -> None:
        """Write every table as CSV to ``target`` in the extracts' own format.

        ``ingest(target, reader=read_csv_extract)`` loads the files into an identical warehouse.
        """
        for t in LOAD_ORDER:
            write_csv(self[t.name], f"{target.rstrip('/')}/{t.csv_file}")

    # -- raw copies --------------------------------------------------------

    def load_raw(self, source: str,
                 reader: Callable[[SparkSession, str, TableSpec], DataFrame] | None = None) -> DataFrame:
        """Replace the raw all-text copy of every extract, keeping every row.

        Raw tables live in their own database, apart from the typed tables.
        ``reader`` reads one extract (default: the Parquet extract file).
        Returns table_name, row_count and column_count per raw table.
        """
        out = []
        for t in LOAD_ORDER:
            extract = (reader(self.spark, source, t) if reader is not None
                       else read_extract_raw(self.spark, source, t.extract))
            text = as_text(extract)
            qualified = f"`{self.raw_database}`.`{t.name}`"
            directory = f"{self.root}/_raw/{t.name}/{_version_name()}"
            text.write.parquet(directory)
            self.copies.append(directory)
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            self.spark.sql(f"CREATE TABLE {qualified} ({_ddl(text.schema)}) USING parquet LOCATION '{directory}'")
            stored = self.spark.table(qualified)
            out.append((t.name, stored.count(), len(stored.columns)))
        return self.spark.createDataFrame(out, RAW_SCHEMA)

    # -- models ------------------------------------------------------------

    def models(self) -> dict[str, DataFrame]:
        out = {name: build(self) for name, build in staging.STAGING_MODELS.items()}
        out.update({name: build(self) for name, build in marts.MARTS.items()})
        return out

    def _record_models(self, definitions: Mapping[str, str | None]) -> None:
        rows = [(name, text, time.time_ns()) for name, text in definitions.items()]
        self.spark.createDataFrame(rows, MODEL_RECORDS).coalesce(1).write.mode("append").parquet(f"{self.root}/_models")

    def _define_model(self, name: str, definition: str) -> None:
        text = definition.format(db=f"`{self.database}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.`{name}` AS {text}")

    def _open_models(self) -> None:
        """Define the stored models, staging models before the marts that read them."""
        records = recorded(self.spark, f"{self.root}/_models", MODEL_RECORDS)
        if records is None:
            return
        last = records.groupBy("model_name").agg(F.max_by("definition", "recorded_at").alias("definition"))
        stored = {r["model_name"]: r["definition"] for r in last.collect()}  # one row per model
        for name in sorted(stored, key=lambda n: (not n.startswith("stg_"), n)):
            if stored[name] is not None:
                self._define_model(name, stored[name])

    def model(self, name: str) -> DataFrame:
        """A published model."""
        return self.spark.table(f"`{self.database}`.`{name}`")

    def published_models(self) -> list[str]:
        """Names of the published models."""
        return [m for m in MODEL_VIEWS if self.spark.catalog.tableExists(f"{self.database}.{m}")]

    def register_models(self, names: Iterable[str] | None = None) -> None:
        """Publish the named models (default: all) as views over the current tables, and store their definitions."""
        chosen = {name: MODEL_VIEWS[name] for name in (MODEL_VIEWS if names is None else names)}
        for name, definition in chosen.items():
            self._define_model(name, definition)
        if chosen:
            self._record_models(chosen)

    def build_models(self) -> DataFrame:
        """Publish the eight staging models and three marts as views; count their rows."""
        self.register_models()
        counts = [(name, self.model(name).count()) for name in MODEL_VIEWS]
        return self.spark.createDataFrame(counts, MODEL_COUNTS_SCHEMA)

    def run_models_with_checks(self) -> DataFrame:
        """Publish and check the staging models, then each mart whose staging models all passed.

        A mart that reads a failed model is skipped: it stays as an earlier run
        published it.  Returns model_name, status (passed, failed or skipped),
        qty_checks and qty_failed (checks, not rows; NULL when skipped).
        """
        models = self.models()
        self.register_models(staging.STAGING_MODELS)
        outcome = self._failed_checks(models, STAGING_CHECKS)
        ready = [m for m, inputs in marts.MART_INPUTS.items() if not any(outcome[i][1] for i in inputs)]
        self.register_models(ready)
        if ready:
            outcome |= self._failed_checks(models, [c for c in MART_CHECKS if c.relation in ready])
        rows = []
        for name in models:
            checks, failed = outcome.get(name, (None, None))
            rows.append((name, "skipped" if checks is None else "failed" if failed else "passed", checks, failed))
        return self.spark.createDataFrame(rows, MODEL_STATUS_SCHEMA)

    def _failed_checks(self, models: Mapping[str, DataFrame], checks: Sequence[Check]) -> dict[str, tuple[int, int]]:
        """Per model, how many checks ran and how many failed; one row per model reaches the driver."""
        counts = check_report(models, checks).groupBy("relation").agg(
            F.count(F.lit(1)).alias("checks"), F.count_if(~F.col("passed")).alias("failed")
        )
        return {r["relation"]: (r["checks"], r["failed"]) for r in counts.collect()}

    def publish_result(self, name: str, df: DataFrame) -> DataFrame:
        """Store a result beside the typed tables under its name, replacing an earlier one whole."""
        if name in TABLES or name in MODEL_VIEWS:
            raise ValueError(f"{name} is a typed table or a model")
        self.commit([self.write_base(name, df)])
        return self.model(name)

    def stage_raw(self) -> dict[str, DataFrame]:
        """Publish the staging models over the raw tables, as views named after the raw database."""
        raw = {t.name: self.spark.table(f"`{self.raw_database}`.`{t.name}`") for t in LOAD_ORDER}
        models = raw_staging_models(raw)
        for name, df in models.items():
            df.createOrReplaceTempView(f"{self.raw_database}_{name}")
        return models


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the session's shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_warehouse(spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
    """An empty warehouse in its own folder and database."""
    root = scratch_root(spark, purpose)
    wh = Warehouse(spark, root, database=f"feira_{uuid.uuid4().hex[:10]}")
    wh.create_tables()
    return wh
