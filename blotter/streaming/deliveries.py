"""Streaming ingest of delivered complaint lines, in two queries.

The first parses and judges each arriving line exactly as the cleaning job judges a complaint record, with the
code dictionaries learned from the complaints table. It remembers nothing. Spark's file sink appends the
outcome to ``lines/``, in one folder each for ``clean`` records, ``rejected`` ones (with the gates they fail and
the line as delivered) and ``malformed`` lines, and a restart neither loses nor repeats any.

A line delivered again counts once, under the smallest line number among its copies, in whatever order they
arrive. Copies are all in ``lines/``; readers take the smallest number per file and line hash.

The second query follows the clean records and keeps up what must be known at every moment. Its state holds
the hash and five short values of each line, never its text, and no line is dropped for lateness. Each
micro-batch counts the lines that are new to the state and writes, to folders named by its batch id (so a
replayed batch overwrites its own output and nothing else):

* ``counts/``      the running complaints per borough and report year, one full version per batch,
                   merged from the previous version and the batch's own counts;
* ``alerts/``      if wanted, precincts with a sudden rise (see ``alerts``).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import parse_date
from blotter.operators.checks import Lookups
from blotter.operators.cleaning import cleaned_values, gate_checks, with_gate_inputs
from blotter.operators.lookup import stored, work_folder
from blotter.schema import COLUMNS
from blotter.sources.lines import with_fields, with_line_kind
from blotter.streaming.alerts import raise_alerts

LINE_SCHEMA = "line_no bigint, received_at timestamp, file_name string, line string"
COUNT_SCHEMA = "borough string, year int, n bigint"
JUDGED_SCHEMA = ("line_no bigint, file_name string, received_at timestamp, line_key binary, "
                 + "".join(f"{c} string, " for c in COLUMNS) + "failed array<string>, line string, outcome string")


def line_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines arriving as Parquet files in ``folder`` (names matching ``file_glob``)."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_lookups(records: DataFrame, precincts: DataFrame) -> Lookups:
    """The lookups each batch is judged against, learned once from the complaints table."""
    from blotter.operators.dictionary import detail_code_dictionary, offense_code_dictionary
    return Lookups(precincts=stored(precincts),
                   offense_dictionary=stored(offense_code_dictionary(records)),
                   detail_dictionary=stored(detail_code_dictionary(records)))


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers at the end of the subfolders of ``folder`` named ``name=number``.

    A folder that doesn't exist yet has none. Any other failure to list it is an error.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    names = (status.getPath().getName().partition("=") for status in files.listStatus(path))
    return sorted(int(number) for _, _, number in names if number.isdigit())


def latest_version(spark: SparkSession, counts_dir: str, schema: str = COUNT_SCHEMA, before: int | None = None) -> DataFrame:
    """The latest counts version, or that of the latest batch before ``before``; empty if there is
    none."""
    older = [v for v in _versions(spark, counts_dir) if before is None or v < before]
    if not older:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{counts_dir}/v={older[-1]}")


def judged_lines(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Every record and malformed line with its ``outcome`` and what that outcome needs.

    ``line_key`` names the line within its file. Clean records carry the 24 cleaned columns; the others
    carry the line, and rejected ones their key and failed gates.
    """
    known = (with_line_kind(lines).where(F.col("kind").isin("record", "malformed"))
             .withColumn("line_key", F.unhex(F.sha2("line", 256))))
    judged = with_gate_inputs(with_fields(known, "line_key", "kind", "line"), lookups, exact_dictionaries=True)
    failed = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in gate_checks()]))
    judged = judged.withColumn("failed", failed).withColumn(
        "outcome", F.when(F.col("kind") == "malformed", "malformed").when(F.size("failed") == 0, "clean")
        .otherwise("rejected"))
    clean = F.col("outcome") == "clean"
    values = [F.when(clean | (F.lit(c == "cmplnt_num") & (F.col("outcome") == "rejected")), value).alias(c)
              for c, value in zip(COLUMNS, cleaned_values())]
    return judged.select("line_no", "file_name", "received_at", "line_key", *values,
                         F.when(F.col("outcome") == "rejected", F.col("failed")).alias("failed"),
                         F.when(~clean, F.col("line")).alias("line"), "outcome")


def start_judging(lines: DataFrame, lookups: Lookups, out: str, trigger: dict | None = None):
    """Start the query that judges arriving lines into ``out``; returns the StreamingQuery."""
    return (judged_lines(lines, lookups).writeStream.partitionBy("outcome").format("parquet")
            .option("checkpointLocation", f"{out}/_checkpoint/lines").trigger(**(trigger or {"availableNow": True}))
            .start(f"{out}/lines"))


def new_clean_lines(clean: DataFrame) -> DataFrame:
    """The stream of clean records that bring a line for the first time, each under its smallest number.

    Every batch has a time of its own, which a replay keeps; a line with two times is a copy.
    """
    return (clean.withColumn("batch_time", F.current_timestamp()).groupBy("file_name", "line_key")
            .agg(F.min(F.struct("line_no", "received_at", "boro_nm", "addr_pct_cd", "rpt_dt")).alias("first"),
                 (F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .where("is_new").select("first.*"))


def count_batch(batch: DataFrame, batch_id: int, out: str, with_alerts: bool = False) -> None:
    """Add one micro-batch of new lines to the counts and raise its alerts (idempotent per batch id)."""
    spark = batch.sparkSession
    # Both outputs would otherwise run the stateful step again.
    batch = batch.persist()
    batch_counts = (batch.groupBy(F.col("boro_nm").alias("borough"), F.year(parse_date(F.col("rpt_dt"))).alias("year"))
                    .agg(F.count(F.lit(1)).alias("n")))
    merged = (latest_version(spark, f"{out}/counts", before=batch_id).unionByName(batch_counts)
              .groupBy("borough", "year").agg(F.sum("n").cast("bigint").alias("n")))
    merged.write.mode("overwrite").parquet(f"{out}/counts/v={batch_id}")
    if with_alerts:
        raise_alerts(batch, batch_id, out, latest_version)
    batch.unpersist()


def start_counting(spark: SparkSession, out: str, trigger: dict | None = None, with_alerts: bool = False):
    """Start the query that follows the clean records in ``out``; returns the StreamingQuery.

    A batch takes in whole batches of judged lines, so alerts see lines in the order of their arrival.
    """
    clean = spark.readStream.schema(JUDGED_SCHEMA).parquet(f"{out}/lines").where("outcome = 'clean'")
    return (new_clean_lines(clean).writeStream.outputMode("update")
            .foreachBatch(partial(count_batch, out=out, with_alerts=with_alerts))
            .option("checkpointLocation", f"{out}/_checkpoint/counts").trigger(**(trigger or {"availableNow": True}))
            .start())


def run_to_completion(spark: SparkSession, lines_folder: str, file_glob: str, records: DataFrame,
                      precincts: DataFrame, out: str | None = None, max_files_per_trigger: int | None = None,
                      with_counts: bool = True, with_alerts: bool = False) -> str:
    """Process every line available now and stop; returns the output folder."""
    if out is None:
        out = work_folder(spark, "deliveries")
    lines = line_stream(spark, lines_folder, file_glob, max_files_per_trigger)
    start_judging(lines, stream_lookups(records, precincts), out).awaitTermination()
    if with_counts or with_alerts:
        start_counting(spark, out, with_alerts=with_alerts).awaitTermination()
    return out


def _by_line(spark: SparkSession, out: str, outcome: str, columns: list[str]) -> DataFrame:
    """The lines with one outcome, each once under its smallest number."""
    rest = [c for c in columns if c != "file_name"]
    return (spark.read.schema(JUDGED_SCHEMA).parquet(f"{out}/lines").where(F.col("outcome") == outcome)
            .groupBy("file_name", "line_key").agg(F.min_by(F.struct(*rest), "line_no").alias("first"))
            .select("file_name", "first.*").select(*columns))


def cleaned_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """The kept delivered records written so far."""
    return _by_line(spark, out, "clean", ["line_no", "file_name", "received_at", *COLUMNS])


def rejected_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """The delivered records dropped so far, with the gates each fails."""
    return _by_line(spark, out, "rejected", ["line_no", "file_name", "received_at", "cmplnt_num", "failed", "line"])


def malformed_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """The delivered lines so far that are not valid CSV."""
    return _by_line(spark, out, "malformed", ["line_no", "file_name", "received_at", "line"])


def borough_year_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest version of the running per-borough, per-year counts."""
    return latest_version(spark, f"{out}/counts")
