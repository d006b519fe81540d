"""Layered tables on shared storage, and the writes the pipeline makes.

Three namespaces hold the tables: raw (vehicle_responses, route_responses,
append-only, one partition per load), stage (vehicle_positions, insert-only,
one partition per day of readings; route_dimension, replaced) and gold
(route_hours, route_performance and the other derived tables, replaced), plus
a small ledger of loads staged. Tables are external Parquet catalog tables
under one root on shared storage, so each run re-attaches them.

A replaced table is written as a new version in a folder of its own, and the
table is switched to it once it is complete. A stop at any point leaves the old
version or the new one, and a running reader keeps the version it began with.
Earlier versions are never deleted here; a lifecycle rule of the storage may
remove them. Appends are atomic per job commit, and the insert-only merge
assumes a single writer per table.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions import day_of
from fleetpulse.schemas import ENVELOPE, ENVELOPE_COLUMNS, POSITION, POSITION_COLUMNS

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Storage-only partition columns: the load of a raw envelope, the day of a reading.
LOAD_COLUMN = "load_id"
DAY_COLUMN = "reading_day"
# The folder beside a replaced table's versions that lists the finished ones.
VERSIONS = "versions"


def shared_scratch(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (spark.checkpoint.dir, or the context's checkpoint
    directory). Only when neither is set, as in a local session, a fresh
    local folder is made and registered as the checkpoint directory.
    """
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not configured:
        if not context.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="fleetpulse-")
        spark.conf.set(CHECKPOINT_DIR_KEY, configured)
    if not context.getCheckpointDir():
        # DataFrame.checkpoint() writes to the context's directory: the same folder.
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system the path names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


@dataclass(frozen=True)
class Warehouse:
    """Where the layered tables live: a storage root and three namespaces."""

    root: str
    raw: str = "transit_raw"
    stage: str = "transit_stage"
    gold: str = "transit_gold"

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> Warehouse:
        """A new, empty warehouse under the shared scratch folder."""
        tag = uuid.uuid4().hex[:10]
        return cls(
            root=f"{shared_scratch(spark)}/fleetpulse-{label}-{tag}",
            raw=f"transit_raw_{tag}",
            stage=f"transit_stage_{tag}",
            gold=f"transit_gold_{tag}",
        )

    @property
    def vehicle_responses(self) -> str:
        return f"{self.raw}.vehicle_responses"

    @property
    def route_responses(self) -> str:
        return f"{self.raw}.route_responses"

    @property
    def vehicle_positions(self) -> str:
        return f"{self.stage}.vehicle_positions"

    @property
    def route_dimension(self) -> str:
        return f"{self.stage}.route_dimension"

    @property
    def route_performance(self) -> str:
        return f"{self.gold}.route_performance"

    @property
    def route_hours(self) -> str:
        """Hourly route KPIs before route names are attached; kept so that a refresh renews single days."""
        return f"{self.gold}.route_hours"

    @property
    def current_positions(self) -> str:
        """The newest position of every vehicle."""
        return f"{self.gold}.current_positions"

    @property
    def trip_runs(self) -> str:
        return f"{self.gold}.trip_runs"

    @property
    def route_history(self) -> str:
        return f"{self.stage}.route_history"

    @property
    def feed_faults(self) -> str:
        """Quarantine of envelopes and fields that staging cannot read."""
        return f"{self.stage}.feed_faults"

    @property
    def staged_loads(self) -> str:
        """Ledger of raw vehicle loads already merged into the positions table."""
        return f"{self.stage}.staged_loads"

    def location(self, namespace: str) -> str:
        return f"{self.root}/{namespace}"

    def location_of(self, table: str) -> str:
        """Storage folder of a table: root/namespace/name.

        Every table is external at this folder, so a later session (or a
        catalog that forgot the table) re-attaches the same data.
        """
        namespace, name = table.split(".", 1)
        return f"{self.root}/{namespace}/{name}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])


def ensure_namespace(spark: SparkSession, warehouse: Warehouse, namespace: str) -> None:
    """Create a layer's namespace at its storage location if absent."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{warehouse.location(namespace)}'")


def create_if_absent(spark: SparkSession, table: str, schema: T.StructType, location: str) -> bool:
    """Register a Parquet table with the declared schema at location.

    Files already at location are attached, not replaced. True if the table
    was not registered before.
    """
    if spark.catalog.tableExists(table):
        return False
    spark.catalog.createTable(table, path=location, source="parquet", schema=schema)
    return True


def _write_counted(df: DataFrame, write) -> int:
    """Run write(df) and return the rows it wrote, counted in the same job."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return int(seen.get.get("rows", 0))


def _fitted(df: DataFrame, table: str) -> DataFrame:
    """df with the columns of table, load partition aside, after adding df's new ones to table.

    The day of a reading is derived from its time.
    """
    session = df.sparkSession
    fields = lambda schema: {f.name: f for f in schema.fields if f.name != LOAD_COLUMN}
    given, known = fields(df.schema), fields(session.table(table).schema)
    new = [f for name, f in given.items() if name not in known]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        session.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        known = fields(session.table(table).schema)

    def column(name: str, field: T.StructField) -> Column:
        if name in given:
            return F.col(f"`{name}`")
        return day_of(F.col("vehicle_timestamp")).alias(name) if name == DAY_COLUMN else F.lit(None).cast(field.dataType).alias(name)

    return df.select(*[column(name, f) for name, f in known.items()])


def append(spark: SparkSession, df: DataFrame, table: str) -> int:
    """Append df to table by column name, adding any new columns first.

    Rows for a table stored by day are gathered by day, in files of a sensible size.
    """
    rows = _fitted(df, table)
    if DAY_COLUMN in rows.columns:
        rows = rows.hint("rebalance", DAY_COLUMN)
    return _write_counted(rows, lambda d: d.write.insertInto(table))


def replace(df: DataFrame, table: str, location: str) -> int:
    """Replace table's data and schema with df, as a new version under location; rows written.

    df may read the table itself. The table is switched once the version is
    complete, so it is whole at any time, whatever stops the run.
    """
    spark = df.sparkSession
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows = _write_counted(df, lambda d: d.write.parquet(f"{location}/{version}"))
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(f"{location}/{VERSIONS}")
    _switch(spark, table, f"{location}/{version}", df.schema)
    return rows


def _switch(spark: SparkSession, table: str, folder: str, schema: T.StructType) -> None:
    """Make table read folder: in one catalog change if its columns stay, else by registering it anew."""
    columns = lambda s: [(f.name, f.dataType.simpleString()) for f in s.fields]
    if spark.catalog.tableExists(table):
        if columns(spark.table(table).schema) == columns(schema):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")  # the entry only: tables here are external
    spark.catalog.createTable(table, path=folder, source="parquet", schema=schema)


def current_version(spark: SparkSession, location: str) -> str | None:
    """The folder of a replaced table's newest finished version; None if there is none."""
    if not path_exists(spark, f"{location}/{VERSIONS}"):
        return None
    newest = spark.read.schema("version string").parquet(f"{location}/{VERSIONS}").agg(F.max("version")).first()[0]
    return newest and f"{location}/{newest}"


def refresh_tables(spark: SparkSession, warehouse: Warehouse) -> None:
    """Drop this session's cached file listings of the warehouse tables.

    Another session, such as a stream's micro-batches, may have written
    them; a reader in a long-running session refreshes before it reads.
    """
    for table in (warehouse.vehicle_responses, warehouse.route_responses,
                  warehouse.vehicle_positions, warehouse.staged_loads, warehouse.route_dimension,
                  warehouse.route_hours, warehouse.route_performance, warehouse.current_positions):
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)


def open_table(spark: SparkSession, table: str, location: str) -> DataFrame:
    """A replaced table by name, or its newest version when the catalog does not know it."""
    if spark.catalog.tableExists(table):
        return spark.table(table)
    return spark.read.parquet(current_version(spark, location) or location)


def attach_if_stored(spark: SparkSession, table: str, location: str) -> bool:
    """Whether a replaced table exists, after registering its newest version if the catalog had lost it."""
    if not spark.catalog.tableExists(table):
        folder = current_version(spark, location)
        if folder is None:
            return False
        spark.catalog.createTable(table, path=folder, source="parquet")
    return True


def create_partitioned_if_absent(spark: SparkSession, table: str, schema: T.StructType, partition: str,
                                 location: str) -> bool:
    """Create a table with one storage-only partition column ("name type"), if absent.

    Raw tables are partitioned by load: every load (a batch landing or one
    micro-batch of a stream) writes its own partition, so re-running a load
    overwrites its own rows instead of adding copies. Positions are
    partitioned by day, so a merge reads only the days it touches. Readers
    select the declared columns.
    """
    if spark.catalog.tableExists(table):
        return False
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {table} ({cols}, {partition}) USING parquet "
              f"PARTITIONED BY ({partition.split()[0]}) LOCATION '{location}'")
    # What is already stored at the location becomes partitions of the new entry;
    # a new table has no folder yet, and nothing to recover.
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    except Exception as err:
        if "FileNotFoundException" not in str(err) and "does not exist" not in str(err):
            raise
    return True


def write_load(spark: SparkSession, envelopes: DataFrame, table: str, load_id: str) -> int:
    """Write envelopes as the table's load_id partition; rows written.

    The partition is overwritten, never appended to, so a replayed load is
    idempotent. Columns that the table lacks are added to it first; earlier
    loads hold NULL there. The count reads back just that partition.
    """
    view = f"_fleetpulse_load_{uuid.uuid4().hex}"
    session = envelopes.sparkSession
    _fitted(envelopes, table).createOrReplaceTempView(view)
    try:
        session.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION ({LOAD_COLUMN} = '{load_id}') "
            f"SELECT * FROM {view}"
        )
    finally:
        session.catalog.dropTempView(view)
    return session.table(table).filter(F.col(LOAD_COLUMN) == load_id).count()


LEDGER = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField(LOAD_COLUMN, T.StringType()),
    T.StructField("rows", T.LongType()),
])


def landed_loads(spark: SparkSession, table: str) -> DataFrame:
    """The load ids stored in a raw table, from its partitions, so that no finished load is missed."""
    spark.catalog.refreshTable(table)
    return spark.sql(f"SHOW PARTITIONS {table}").select(F.substring_index("partition", "=", -1).alias(LOAD_COLUMN))


def record_loads(spark: SparkSession, ledger: str, table: str, loads: list[tuple[str, int]]) -> None:
    """Note loads (load id, rows) of table in a ledger.

    A ledger holds one small row per load. A load noted twice, as after a
    replay, is read back once.
    """
    spark.createDataFrame([(table, load_id, int(rows)) for load_id, rows in loads], LEDGER).write.insertInto(ledger)


def loads_of(spark: SparkSession, ledger: str, table: str) -> DataFrame:
    """Distinct load ids of table noted in a ledger; empty if there is none."""
    if not spark.catalog.tableExists(ledger):
        return spark.createDataFrame([], T.StructType([T.StructField(LOAD_COLUMN, T.StringType())]))
    return spark.table(ledger).filter(F.col("table_name") == table).select(LOAD_COLUMN).distinct()


def read_envelopes(spark: SparkSession, table: str, load_id: str | None = None) -> DataFrame:
    """The envelopes of a raw table, or of one of its loads."""
    df = spark.table(table)
    if load_id is not None:
        df = df.filter(F.col(LOAD_COLUMN) == load_id)
    return df.select(*ENVELOPE_COLUMNS)


def read_positions(spark: SparkSession, table: str) -> DataFrame:
    """The positions of a positions table, without its storage-only day."""
    return spark.table(table).select(*POSITION_COLUMNS)


def new_load_id(kind: str) -> str:
    """A unique load id for one landing run."""
    return f"{kind}-{uuid.uuid4().hex[:12]}"


def ensure_layers(spark: SparkSession, warehouse: Warehouse) -> None:
    """Create the three namespaces, and register the appended tables and
    ledgers (attaching data already stored at their folders)."""
    for namespace in (warehouse.raw, warehouse.stage, warehouse.gold):
        ensure_namespace(spark, warehouse, namespace)
    for table in (warehouse.vehicle_responses, warehouse.route_responses):
        create_partitioned_if_absent(spark, table, ENVELOPE, f"{LOAD_COLUMN} string", warehouse.location_of(table))
    create_partitioned_if_absent(spark, warehouse.vehicle_positions, POSITION, f"{DAY_COLUMN} date",
                                 warehouse.location_of(warehouse.vehicle_positions))
    create_if_absent(spark, warehouse.staged_loads, LEDGER, warehouse.location_of(warehouse.staged_loads))
