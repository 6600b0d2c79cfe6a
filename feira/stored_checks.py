"""Check results kept with a warehouse and brought up to date from the rows that loads changed.

``run_checks`` runs every declared check and stores the results together with the
table versions they hold for.  ``refresh_checks`` compares these versions with the
current ones and does no more than the loads in between call for:

- Checks of tables that did not change keep their failures.
- NULL and reference checks of tables and staging models count rows, so their failures
  move by the failures among the changed rows as they are now, less those among the
  same rows as they were.  Only these rows are checked.
- A load leaves one row per key, so uniqueness of a key holds without a look.
- All other checks of changed tables run anew, and so do those of the marts on them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .catalog import TABLES
from .operators.checks import Check, check_report
from .plans.marts import MART_INPUTS
from .plans.quality import MART_CHECKS, SOURCE_CHECKS, STAGING_CHECKS
from .plans.staging import STAGING_MODELS
from .versions import TableVersion, latest
from .warehouse import Warehouse

RESULTS = "check_results"
CHECKS = (*SOURCE_CHECKS, *STAGING_CHECKS, *MART_CHECKS)

_ID = ("relation", "column_name", "check_name")

#: The typed table behind each staging model.
STAGED_TABLE = {name: name.removeprefix("stg_") for name in STAGING_MODELS} | {"stg_product_category": "products_category"}


def tables_read(relation: str) -> set[str]:
    """The typed tables that a table, staging model or mart is made from."""
    if relation in MART_INPUTS:
        return {STAGED_TABLE[model] for model in MART_INPUTS[relation]}
    return {STAGED_TABLE.get(relation, relation)}


def _relations(wh: Warehouse) -> dict[str, DataFrame]:
    return {**wh, **wh.models()}


def _store(wh: Warehouse, results: DataFrame) -> DataFrame:
    """Store results with the versions of the tables, which must not have changed since they were counted."""
    versions = F.create_map(*[F.lit(v) for t in TABLES for v in (t, wh.versions[t].recorded_at)])
    return wh.publish_result(RESULTS, results.withColumn("versions", versions)).drop("versions")


def run_checks(wh: Warehouse) -> DataFrame:
    """Run all declared checks and store their results with the warehouse.

    Returns relation, column_name, check_name, failures_before (NULL) and failures_after.
    """
    report = check_report(_relations(wh), CHECKS)
    return _store(wh, report.select(*_ID, F.lit(None).cast("long").alias("failures_before"), F.col("failures").alias("failures_after")))


def _appended(before: TableVersion, now: TableVersion) -> list[str] | None:
    """Folders that later loads added to a table, or None if it was written anew."""
    if before.folders != now.folders[: len(before.folders)]:
        return None
    return now.folders[len(before.folders) :]


def _action(check: Check, failures: int, loads: Mapping[str, list[str] | None], grown: set[str]) -> str:
    """Whether to ``keep`` a result, ``shift`` it by the changed rows or ``run`` the check again.

    ``loads`` has the folders added to each changed table, ``grown`` the tables with new keys.
    """
    own = tables_read(check.relation)
    read = own | (tables_read(check.parent) if check.parent else set())
    changed = read & loads.keys()
    if not changed:
        return "keep"
    if check.relation in MART_INPUTS or any(loads[t] is None for t in changed):
        return "run"
    (table,) = own
    if check.kind == "unique":
        return "keep" if TABLES[table].key == (check.column,) else "run"
    if check.kind == "relationships":
        (parent,) = tables_read(check.parent)
        if failures and parent in grown:  # some rows without a parent may have one now
            return "run"
    elif check.kind != "not_null":
        return "run"
    return "shift" if table in loads else "keep"


def refresh_checks(wh: Warehouse) -> DataFrame:
    """Bring the stored results up to date after loads, checking again only what these can have changed.

    Returns and stores relation, column_name, check_name, failures_before and
    failures_after.  Without stored results all checks run.
    """
    if RESULTS not in wh.versions:
        return run_checks(wh)
    stored = wh.model(RESULTS)
    known = {tuple(r[c] for c in _ID): r for r in stored.collect()}  # one row per declared check
    counted_at = next(iter(known.values()))["versions"]
    loads, grown, earlier = {}, set(), {}
    for name, recorded_at in counted_at.items():
        now = wh.versions[name]
        if now.recorded_at != recorded_at:
            earlier[name] = latest(wh.spark, wh._log, recorded_at + 1)[name]
            loads[name] = _appended(earlier[name], now)
            if now.row_count != earlier[name].row_count:
                grown.add(name)

    relations = _relations(wh)
    actions = {c: _action(c, known[c.relation, c.column, c.kind]["failures_after"], loads, grown) for c in CHECKS}
    counts = []
    again = [c for c, action in actions.items() if action == "run"]
    if again:
        counts.append(check_report(relations, again).withColumn("anew", F.lit(True)))
    for name, folders in loads.items():
        shifted = [c for c, action in actions.items() if action == "shift" and name in tables_read(c.relation)]
        if not shifted:
            continue
        keys = wh.spark.read.schema(TABLES[name].schema).parquet(*folders).select(*TABLES[name].key).distinct().checkpoint()
        size = keys.count()
        for version, sign in ((wh.versions[name], 1), (earlier[name], -1)):
            rows = wh.stored_rows(name, keys, size, version=version).checkpoint()
            changed = {name: rows} | {m: STAGING_MODELS[m]({name: rows}) for m, t in STAGED_TABLE.items() if t == name}
            report = check_report(relations | changed, shifted)
            counts.append(report.withColumns({"failures": sign * F.col("failures"), "anew": F.lit(False)}))
    before = stored.select(*_ID, F.col("failures_after").alias("failures_before"))
    if not counts:
        return _store(wh, before.withColumn("failures_after", F.col("failures_before")))
    found = counts[0]
    for more in counts[1:]:
        found = found.unionByName(more)
    found = found.groupBy(*_ID).agg(F.sum("failures").alias("found"), F.max("anew").alias("anew"))
    start = F.when(F.col("anew"), 0).otherwise(F.col("failures_before"))
    return _store(wh, before.join(found, list(_ID), "left").select(
        *_ID, "failures_before", (start + F.coalesce("found", F.lit(0))).alias("failures_after")
    ))
