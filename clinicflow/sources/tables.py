"""Typed reads of the raw tables.

Every table is read with its declared schema, never inferred. ``load`` reads one table
from a folder holding one Parquet file (or folder) per table; ``Tables`` is a lazy,
memoising view over such a folder, so a job only opens the tables it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.sources.schemas import schema_of


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, root: str, table: str, fill_defaults: bool = False, as_of=None) -> DataFrame:
    """Read ``table`` from ``root`` with its declared schema.

    Column order and types follow the declaration; a file column of another type fails
    the read instead of being coerced (see ``typed_snapshot_load`` for the reporting form).
    With ``fill_defaults``, a column absent from the files takes its declared default (the
    clock ``as_of`` for time stamps); an explicit NULL in the files stays NULL.
    """
    schema = schema_of(table)
    path = table_path(root, table)
    df = spark.read.schema(schema).parquet(path)
    if not fill_defaults:
        return df.select(*[F.col(f.name) for f in schema.fields])
    present = set(spark.read.parquet(path).columns)
    return df.select(*[F.col(f.name) if f.name in present else default_value(table, f.name, as_of)
                       for f in schema.fields])


def default_value(table: str, column: str, as_of=None):
    """The declared default of a column as a typed literal (NULL when it has none)."""
    from clinicflow.functions.slots import as_of_lit
    from clinicflow.sources.schemas import DEFAULTS

    dtype = next(f.dataType for f in schema_of(table).fields if f.name == column)
    value = DEFAULTS.get(table, {}).get(column)
    if value == "now":
        if as_of is None:
            raise ValueError(f"{table}.{column} defaults to the job clock: pass as_of")
        return as_of_lit(as_of).alias(column)
    return F.lit(value).cast(dtype).alias(column)


def append_rows(current: DataFrame, rows: DataFrame, table: str, order_by: list[str], as_of) -> DataFrame:
    """Bulk insert: ``rows`` (any subset of the table's columns, without ``id``) get their declared
    defaults for missing columns and new ids above every id in ``current``, increasing with
    ``order_by`` (a unique key of ``rows``). Returns the table's next state."""
    from clinicflow.sources.ids import assign_dense_ids, max_id

    cols = [f.name for f in schema_of(table).fields]
    filled = rows.select(*[F.col(c) for c in rows.columns if c != "id"],
                         *[default_value(table, c, as_of) for c in cols if c not in rows.columns and c != "id"])
    ided = assign_dense_ids(filled, order_by, max_id(current) + 1)
    return current.select(*cols).unionByName(ided.select(*[F.col(c).cast(f.dataType) for c, f in
                                                            zip(cols, schema_of(table).fields)]))


class Tables:
    """Lazy access to the tables of one folder: ``tables['creneaux']``."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = load(self.spark, self.root, table)
        return self._cache[table]

    def with_table(self, table: str, df: DataFrame) -> "Tables":
        """A view of the same folder where ``table`` is replaced by ``df``."""
        out = Tables(self.spark, self.root, self._cache)
        out._cache[table] = df
        return out


# Keys by which changed rows replace earlier ones; tables absent here only gain rows.
REPLACE_KEYS = {"rendez_vous": ["id"], "creneaux": ["id"], "acces_dossier": ["medecin_id", "patient_id"]}


def with_changes(base: DataFrame, changes: list[DataFrame], keys: list[str] | None) -> DataFrame:
    """``base`` with later changed rows in order: each replaces the row with its keys, or is added."""
    if not changes:
        return base
    numbered = [df.select(*base.columns).withColumn("_run", F.lit(i)) for i, df in enumerate(changes)]
    rows = numbered[0]
    for df in numbered[1:]:
        rows = rows.unionByName(df)
    if not keys:
        return base.unionByName(rows.drop("_run"))
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*base.columns), "_run").alias("_row")).select("_row.*")
    return base.join(latest.select(*keys), keys, "left_anti").select(*base.columns).unionByName(latest)


def published_tables(spark: SparkSession, snapshot_root: str, base_root: str) -> Tables:
    """The current state of every table that any run under ``snapshot_root`` published, as ``Tables``;
    the others are read from ``base_root``. This is how a run reads the output of those before it."""
    from clinicflow.sources.schemas import TABLE_DDL
    from clinicflow.sources.snapshots import read_manifest

    manifest = read_manifest(spark, snapshot_root)
    if manifest is None:
        raise FileNotFoundError(f"no published snapshot under {snapshot_root}")

    def read(name: str, path: str) -> DataFrame:
        if name not in TABLE_DDL:
            return spark.read.parquet(path)
        schema = schema_of(name)
        return spark.read.schema(schema).parquet(path).select(*[F.col(f.name) for f in schema.fields])

    overrides = {}
    for name, at in manifest["current"].items():
        base = read(name, at["path"] or table_path(base_root, name))
        overrides[name] = with_changes(base, [read(name, p) for p in at["changes"]], REPLACE_KEYS.get(name))
    return Tables(spark, base_root, overrides)
