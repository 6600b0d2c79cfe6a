"""CSV extracts: the strict typed scan, the all-text scan and the writer.

The typed scan reads every field as text and then applies ANSI casts, which
reject ``"1,5"`` as a decimal and accept ``" 7 "`` as an integer, unlike
Spark's typed CSV parser.  Unquoted empty fields are NULL while ``""`` stays
the empty string: an unused control character is given as the NULL marker
so that Spark does not merge the two.  Doubled quotes escape a quote, and
quoted line breaks are allowed when a table is read in multi-line mode
(which cannot split a file, so it is a per-table choice).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..catalog import TableSpec

# A NULL marker that never occurs in real text, so only unquoted empty fields become NULL.
_NULL_MARKER = "\u0001"


def _text_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def _field(column: str) -> Column:
    """A value as a CSV field: nothing for NULL; quoted if empty or if it has quotes, commas, line breaks or outer spaces."""
    text = F.col(f"`{column}`").cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when((text == "") | text.rlike(r'[",\r\n]|^\s|\s$'), quoted).otherwise(text)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as a folder of CSV files that ``csv_typed_scan`` reads back identically.

    Every file begins with a header line.  Times are written as ``YYYY-MM-DD HH:MM:SS``,
    text exactly as it is, NULL as an empty field and empty text as two double quotes.
    """
    line = F.concat_ws(",", *[_field(c) for c in df.columns])
    header = ",".join(df.columns)

    def with_header(batches):
        yield pa.RecordBatch.from_pydict({"value": [header]})
        for batch in batches:
            yield pa.RecordBatch.from_arrays(batch.columns, ["value"])

    df.select(line.alias("value")).mapInArrow(with_header, "value string").write.text(path)


def csv_text_scan(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read any CSV file with a header: names from the header, every value text.

    Empty unquoted fields become NULL; nothing is turned into the text
    ``'nan'``, and leading zeros stay.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )


def csv_typed_scan(spark: SparkSession, path: str, table: TableSpec,
                   multiline: bool | None = None) -> DataFrame:
    """Read a CSV extract into ``table``'s schema, binding fields by position.

    The header line is skipped, not matched by name.  A row with too few or
    too many fields, or a value that does not cast to its column type, fails
    the read.  A missing path fails before any data is read.
    """
    ml = table.multiline if multiline is None else multiline
    text = (
        spark.read.schema(_text_schema(table.columns))
        .option("header", True)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("multiLine", ml)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _NULL_MARKER)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("columnPruning", False)
        .csv(path)
    )
    return text.select(*[fitting(f).alias(f.name) for f in table.schema.fields])


def fitting(field: T.StructField) -> Column:
    """The text cast to its type; text that is no such value, or has more decimals than the type holds, fails.

    It fails whether or not the session casts strictly, so bad text never becomes NULL.
    """
    text = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return text
    value = text.try_cast(field.dataType)
    bad = text.isNotNull() & value.isNull()
    if isinstance(field.dataType, T.DecimalType):
        bad = bad | F.coalesce(text.try_cast(T.DecimalType(38, 18)) != value, F.lit(False))
        problem = "no number or too many decimals in "
    else:
        problem = f"no {field.dataType.simpleString()} in "
    message = F.concat(F.lit(f"{field.name}: {problem}"), text)
    return F.when(bad, F.raise_error(message).cast(field.dataType)).otherwise(value)


def read_csv_extract(spark: SparkSession, source: str, table: TableSpec,
                     file_names: dict[str, str] | None = None) -> DataFrame:
    """The CSV extract of a typed table in folder ``source``, read strictly into its schema.

    The file is ``<extract>.csv`` unless ``file_names`` maps the table name
    to another file name.  Pass it (or a ``functools.partial`` with
    ``file_names``) as the ``reader`` of ``Warehouse.ingest`` to load a
    folder of CSV files instead of Parquet extracts.
    """
    name = (file_names or {}).get(table.name, table.csv_file)
    return csv_typed_scan(spark, f"{source.rstrip('/')}/{name}", table)


def read_csv_text_extract(spark: SparkSession, source: str, table: TableSpec,
                          file_names: dict[str, str] | None = None) -> DataFrame:
    """The CSV extract of a typed table as all-text columns named by its header."""
    name = (file_names or {}).get(table.name, table.csv_file)
    return csv_text_scan(spark, f"{source.rstrip('/')}/{name}", multiline=table.multiline)
