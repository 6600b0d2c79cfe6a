"""Reference SQL for the load and key jobs (DuckDB dialect over the extract views)."""

from ..catalog import LOAD_ORDER, ORDER_TIME_COLUMNS, ORDERS
from .reports_sql import QUARANTINE_ORDER_UPDATES_SQL
from .tables import loaded_table_sql

# Audit of a first load of every extract: rows read, distinct keys held, all loaded.
INGEST_DATASET_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, (SELECT count(*) FROM {t.extract}) AS staged_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(t.key)} FROM {t.extract})) AS final_rows, "
    f"'loaded' AS status"
    for t in LOAD_ORDER
)

_KEYS = {t.extract: t.key for t in LOAD_ORDER}
_KEYS["order_updates"] = ("order_id",)


def _null(extract: str, c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')" if extract == "order_updates" else f"{c} IS NULL"


_PARENTS = [(t.extract, c, "purchase_orders" if p == "orders" else p, "order_id" if p == "orders" else "customer_id")
            for t in LOAD_ORDER for c, p in t.references.items()] + [
    ("order_updates", "customer_id", "customers", "customer_id")]

KEY_VIOLATIONS_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{e}' AS table_name, 'null_key' AS rule, '{c}' AS column_name, CAST(NULL AS VARCHAR) AS key_value, "
     f"count(*) AS rows FROM {e} WHERE {_null(e, c)} HAVING count(*) > 0"
     for e, key in _KEYS.items() for c in key]
    + [f"SELECT '{e}', 'missing_parent', '{c}', CAST({c} AS VARCHAR), count(*) FROM {e} "
       f"WHERE NOT {_null(e, c)} AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {c}"
       for e, c, p, pc in _PARENTS]
)

_COLUMNS = {t.extract: t.columns for t in LOAD_ORDER}
_COLUMNS["order_updates"] = ORDERS.columns

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e}' AS table_name, concat_ws('|', {', '.join(f'CAST({k} AS VARCHAR)' for k in key)}) AS key_value, "
    f"count(*) AS row_count, count(DISTINCT ({', '.join(_COLUMNS[e])})) AS version_count FROM {e} "
    f"WHERE {' AND '.join(f'{k} IS NOT NULL' for k in key)} GROUP BY {', '.join(key)} HAVING count(*) >= 2"
    for e, key in _KEYS.items()
)


def _typed_time(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR trim({c}) = '' THEN NULL "
            f"ELSE CAST(strptime(trim({c}), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS {c}")


_VALUES = [c for c in ORDERS.columns if c != "order_id"]

# Orders after upserting the valid order updates: each key keeps the greatest valid update row.
APPLY_VALID_ORDER_UPDATES_SQL = (
    "WITH t_orders AS (" + loaded_table_sql("orders") + "),\n"
    "q AS (" + QUARANTINE_ORDER_UPDATES_SQL + "),\n"
    "v AS (SELECT order_id, customer_id, order_status, "
    + ", ".join(_typed_time(c) for c in ORDER_TIME_COLUMNS)
    + " FROM (SELECT * FROM order_updates EXCEPT ALL SELECT * EXCLUDE (reason) FROM q)),\n"
    "b AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in _VALUES) + ") = 1)\n"
    "SELECT * FROM t_orders WHERE order_id NOT IN (SELECT order_id FROM b)\n"
    "UNION ALL SELECT * FROM b"
)

# Strict application: the whole batch applies when no row breaks a rule, otherwise the orders stay as loaded.
APPLY_ORDER_UPDATES_STRICT_SQL = (
    "SELECT * FROM (" + APPLY_VALID_ORDER_UPDATES_SQL + ") "
    "WHERE (SELECT count(*) FROM (" + QUARANTINE_ORDER_UPDATES_SQL + ")) = 0\n"
    "UNION ALL SELECT * FROM (" + loaded_table_sql("orders") + ") "
    "WHERE (SELECT count(*) FROM (" + QUARANTINE_ORDER_UPDATES_SQL + ")) > 0"
)
