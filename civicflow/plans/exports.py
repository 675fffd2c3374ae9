"""Jobs over a landing folder of CSV export files."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.operators.ordinals import rank_in_group
from civicflow.operators.requests import with_created_day
from civicflow.plans.warehouse import Warehouse
from civicflow.schemas import RAW_COLUMNS
from civicflow.sources import csv_export

log = logging.getLogger(__name__)


def historical_csv_load(
    spark: SparkSession,
    folder: str,
    wh: Warehouse | None = None,
    loaded_at: dt.datetime | None = None,
    compressed: bool = False,
) -> DataFrame:
    """Bulk-loads the folder's CSV files into the raw landing table
    (``raw_requests``), replacing it, with each row's file as ``load_file``
    and one load time; malformed records are skipped. ``compressed`` reads
    ``.csv.gz`` files as well. Logs the loaded row count and returns the fifteen
    raw columns."""
    wh = wh or Warehouse.fresh(spark, "csv-load")
    stamp = loaded_at or dt.datetime.now().replace(microsecond=0)
    recs = csv_export.read_records(spark, folder, compressed)
    rows = csv_export.positional_fields(recs, keep=[F.col("file_name").alias("load_file")])
    wh.overwrite(with_created_day(rows.withColumn("loaded_at", F.lit(stamp).cast("timestamp_ntz"))), "raw_requests")
    loaded = wh.read("raw_requests")
    log.info("loaded %d rows from %s", loaded.count(), folder)
    return loaded.select(*RAW_COLUMNS)


def csv_malformed_quarantine(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Writes the records the bulk load skips to a quarantine folder and logs
    the loaded and skipped counts."""
    wh = wh or Warehouse.fresh(spark, "csv-quarantine")
    recs = csv_export.read_records(spark, folder).where(F.col("record_text") != "").checkpoint(eager=True)
    bad = recs.where(F.col("field_count") != csv_export.EXPORT_WIDTH).select(
        "file_name", "record_no", "field_count", "record_text"
    )
    bad.write.mode("overwrite").parquet(wh.path("csv_quarantine"))
    counts = recs.agg(
        F.count_if(F.col("field_count") == csv_export.EXPORT_WIDTH).alias("loaded"),
        F.count_if(F.col("field_count") != csv_export.EXPORT_WIDTH).alias("skipped"),
    ).first()
    log.info("records loaded: %d, skipped: %d", counts["loaded"], counts["skipped"])
    return spark.read.parquet(wh.path("csv_quarantine"))


def csv_directory_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per CSV file of the folder, its non-empty data records."""
    return csv_export.directory_scan(spark, folder)


def csv_payload_landing(
    spark: SparkSession, folder: str, load_date: dt.date | None = None, wh: Warehouse | None = None
) -> DataFrame:
    """Appends every record of the folder's CSV files as a JSON document to
    the raw payload table."""
    wh = wh or Warehouse.fresh(spark, "csv-payload")
    csv_export.payload_documents(spark, folder, load_date).write.mode("append").parquet(wh.path("raw_payload"))
    return spark.read.parquet(wh.path("raw_payload"))


def row_number_in_file(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-empty data record's 1-based position in its file."""
    return csv_export.row_numbers(spark, folder)


def chunk_assignment(export_lines: DataFrame, n: int = 40) -> DataFrame:
    """Per file, numbers data records by record_no (0-based ordinal i) and
    assigns chunk i div ceil(R / n) + 1, chunks filled in order."""
    data = export_lines.where(F.col("record_no") > 0).select("file_name", "record_no")
    ranked = rank_in_group(data, "file_name", "record_no", "_i")
    sizes = data.groupBy("file_name").agg(F.ceil(F.count(F.lit(1)) / F.lit(n)).alias("_size"))
    return ranked.join(sizes, "file_name").select(
        "file_name", "record_no", (F.floor(F.col("_i") / F.col("_size")) + 1).cast("int").alias("chunk")
    )


def chunk_export_lines(spark: SparkSession, tables_dir: str, n: int = 40) -> DataFrame:
    """Chunk assignment of the stored export records."""
    return chunk_assignment(spark.read.parquet(f"{tables_dir.rstrip('/')}/export_lines.parquet"), n)


def csv_reshard(spark: SparkSession, source: str, target: str, n: int = 40) -> DataFrame:
    """Splits the CSV file(s) at ``source`` into at most ``n`` contiguous
    chunks of ceil(R / n) records (empty ones count), written to the folder
    ``target`` as ``part_01.csv`` and so on, each starting with the header. A file
    that is already there raises; nothing is written for a header-only input. Returns (chunk, chunk_file, ordinal_in_chunk,
    record_text)."""
    recs = csv_export.assemble_records(csv_export.read_lines(spark, source))
    header = recs.where(F.col("record_no") == 0).orderBy("file_name").limit(1).select(F.col("record_text").alias("_h"))
    data = recs.where(F.col("record_no") > 0).withColumn("_local", F.col("record_no") - 1)
    files = data.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    total = files.agg(F.sum("_n").alias("_r"))
    ordered = data.join(files.select("file_name", "_offset"), "file_name").crossJoin(F.broadcast(total))
    ordered = ordered.withColumn("_i", F.col("_offset") + F.col("_local"))
    size = F.ceil(F.col("_r") / F.lit(n))
    chunks = ordered.select(
        (F.floor(F.col("_i") / size) + 1).cast("int").alias("chunk"),
        (F.col("_i") % size + 1).cast("long").alias("ordinal_in_chunk"),
        "record_text",
    ).withColumn("chunk_file", F.format_string("part_%02d.csv", F.col("chunk")))
    chunks = chunks.select("chunk", "chunk_file", "ordinal_in_chunk", "record_text").checkpoint(eager=True)
    if chunks.isEmpty():
        return chunks
    heads = chunks.select("chunk_file").distinct().crossJoin(F.broadcast(header))
    lines = heads.select("chunk_file", F.lit(0).cast("long").alias("_o"), F.col("_h").alias("value")).unionByName(
        chunks.select("chunk_file", F.col("ordinal_in_chunk").alias("_o"), F.col("record_text").alias("value"))
    )
    _write_named_files(lines.repartition("chunk_file").sortWithinPartitions("chunk_file", "_o").drop("_o"), target)
    return chunks


def _write_named_files(lines: DataFrame, target: str) -> None:
    """Writes (chunk_file, value) lines, each file's in one task and in order,
    to the files they name: to folders inside ``target`` first, then moved."""
    spark = lines.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    written = f"{target.rstrip('/')}/_written-{uuid.uuid4().hex[:12]}"
    lines.write.partitionBy("chunk_file").text(written)
    fs = path(written).getFileSystem(conf)
    for part in fs.globStatus(path(written, "chunk_file=*/part-*")):
        name = part.getPath().getParent().getName().partition("=")[2]
        if not fs.rename(part.getPath(), path(target, name)):
            raise FileExistsError(f"{target}/{name}")
    fs.delete(path(written), True)


def chunked_export_landing(
    spark: SparkSession, source: str, folder: str, n: int = 40, load_date: dt.date | None = None, wh: Warehouse | None = None
) -> DataFrame:
    """Splits an oversized CSV export into chunk files in ``folder`` and lands
    those files record by record as JSON documents. An export without data
    records lands nothing."""
    if csv_reshard(spark, source, folder, n).isEmpty():
        columns = ["CAST(NULL AS DATE) AS load_date", "'' AS file_name", "id AS row_number_in_file"]
        return spark.range(0).selectExpr(*columns, "parse_json('null') AS raw_payload")
    return csv_payload_landing(spark, folder, load_date, wh)


def union_sources(csv_raw: DataFrame, api_raw: DataFrame) -> DataFrame:
    """Raw rows of the CSV export and of the feed in one table, duplicates
    kept, with their source ('csv' or 'api')."""
    return csv_raw.select(*RAW_COLUMNS, F.lit("csv").alias("source")).unionByName(
        api_raw.select(*RAW_COLUMNS, F.lit("api").alias("source"))
    )


# DuckDB statement of the chunk assignment over the stored export records.
CHUNK_ASSIGNMENT_SQL = """
    WITH d AS (SELECT file_name, record_no FROM export_lines WHERE record_no > 0),
    r AS (SELECT file_name, record_no,
                 row_number() OVER (PARTITION BY file_name ORDER BY record_no) - 1 AS i,
                 count(*) OVER (PARTITION BY file_name) AS n
          FROM d)
    SELECT file_name, record_no, CAST(floor(i / ceil(n / 40.0)) + 1 AS INTEGER) AS chunk FROM r"""
