"""Streaming census collection: live A2 counts, merged submissions, progress
and a return kept current as submissions arrive.

Submissions are read as an unbounded Parquet file stream. Every job keeps
its progress in a checkpoint folder, so a restart resumes after the last
committed micro-batch and counts no row twice, and every batch write is
keyed by the batch id, so a batch replayed after a failure overwrites its
own earlier attempt instead of adding to it.
"""

from __future__ import annotations

from dataclasses import replace
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.operators.merge import read_merged as merge_read
from edustats.operators.merge import upsert
from edustats.plans.cells import counts_from_profiles, place_cells, stored_profiles
from edustats.plans.facts import enrolment_facts, enrolment_profile
from edustats.plans.sheets import A2
from edustats.sources import schemas
from edustats.sources.census import read_census, table_path
from edustats.sources.sinks import write_cells


def read_submissions(spark: SparkSession, folder: str, pattern: str = "enrolments*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Enrolment submissions as a stream of the Parquet files in ``folder``
    whose names match ``pattern``, with the declared schema."""
    reader = spark.readStream.schema(schemas.ENROLMENTS).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_census_stream(spark: SparkSession, census_dir: str) -> DataFrame:
    """The enrolments of a census folder as a stream: a single file, or a
    dataset of part files, by year or not."""
    path = table_path(census_dir, "enrolments")
    files = spark.read.schema(schemas.ENROLMENTS).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith("/enrolments.parquet"):
        return read_submissions(spark, census_dir, "enrolments.parquet")
    return read_submissions(spark, path, "*")


def stored_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream has stored so far; nothing before its first batch."""
    try:
        return spark.read.schema(f"{schema}, batch long").parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, batch long")


def run_stream(query_builder, checkpoint: str, available_now: bool):
    """Start a stream writer that keeps its progress in ``checkpoint``."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ------------------------------------------------------------ A2 counts
def a2_counts_stream(submissions: DataFrame) -> DataFrame:
    """Running A2 counts per (year, level, sector, sex) over a submission stream.

    The state holds one count per group (years x 6 levels x 2 sectors x 2
    sexes), so it stays small; late rows of any year update that year.
    """
    f = enrolment_facts(submissions, ("level",)).where(A2.keep())
    return f.groupBy("year", "level", "sector", "sex").agg(F.count(F.lit(1)).alias("n"))


def start_a2_counts(submissions: DataFrame, table: str, checkpoint: str,
                    available_now: bool = False):
    """Store the current A2 counts after each batch, under its id;
    :func:`read_a2_counts` returns the newest complete ones."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # A shuffle to one file; coalesce would restore the state of all partitions in one task.
        batch.repartition(1).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
    q = a2_counts_stream(submissions).writeStream.outputMode("complete").foreachBatch(write)
    return run_stream(q, checkpoint, available_now)


def read_a2_counts(spark: SparkSession, table: str) -> DataFrame:
    """The newest A2 counts: ``year, level, sector, sex, n``."""
    stored = stored_batches(spark, table, "year int, level string, sector string, sex string, n long")
    last = stored.agg(F.max("batch")).first()[0]
    return stored.where(F.col("batch") == F.lit(last)).drop("batch")


# ---------------------------------------------------- merged submissions
def start_merge_submissions(submissions: DataFrame, table: str, checkpoint: str,
                            available_now: bool = False):
    """Upsert each micro-batch into ``table`` by (student_id, year, class).

    Each batch is merged to its latest versions and stored under its batch
    id and a name made from ``checkpoint``, so that streams and loads that
    share the table leave each other's rows alone; :func:`read_merged` merges across batches, where a newer version
    replaces the stored one and an older one changes nothing. Because the
    merge is order- and batch-independent the final table does not depend on
    batch boundaries, and :func:`edustats.operators.merge.compact` can fold the batches into
    one snapshot at any time.
    """
    stream = sha256(checkpoint.encode()).hexdigest()[:16]

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, table, f"{stream}-{batch_id}")
    q = submissions.writeStream.foreachBatch(write)
    return run_stream(q, checkpoint, available_now)


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The merged enrolment table: latest version per (student_id, year, class)."""
    return merge_read(spark, table)


# ---------------------------------------------------- collection progress
def progress_stream(submissions: DataFrame) -> DataFrame:
    """Running rows, first and last arrival per (school_id, year)."""
    return submissions.groupBy("school_id", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"))


def start_progress(submissions: DataFrame, table: str, checkpoint: str,
                   available_now: bool = False):
    """Record, after each batch, the updated progress rows under the batch id;
    :func:`read_progress` keeps the newest row per (school_id, year)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
    q = progress_stream(submissions).writeStream.outputMode("update").foreachBatch(write)
    return run_stream(q, checkpoint, available_now)


def read_progress(spark: SparkSession, table: str) -> DataFrame:
    """Current progress: the row of the latest batch for each (school_id, year)."""
    stored = stored_batches(spark, table, "school_id long, year int, n_rows long, "
                                   "first_submitted_at timestamp_ntz, last_submitted_at timestamp_ntz")
    latest = stored.groupBy("school_id", "year").agg(
        F.max_by(F.struct("n_rows", "first_submitted_at", "last_submitted_at"), "batch").alias("r"))
    return latest.select("school_id", "year", "r.n_rows", "r.first_submitted_at",
                         "r.last_submitted_at")


# ---------------------------------------------------- live return refresh
def start_return_refresh(spark: SparkSession, submissions: DataFrame, census_dir: str, store: str,
                         checkpoint: str, available_now: bool = False):
    """Keep a stored return current while enrolment submissions arrive.

    A batch reads only its own rows: their profile, which is as small as the
    code domains, is stored under the batch id, and the cells of the census
    years in the batch are placed anew from the sum of all profiles. The
    teacher sheets come from the assignments in ``census_dir`` when the stream
    starts. Years not in a batch keep their cells; a replayed batch replaces
    its own profile.
    """
    census = read_census(spark, census_dir)
    _, teachers = stored_profiles(replace(census, enrolments=census.enrolments.where("false")))
    path = f"{store}/profiles"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        profile = enrolment_profile(batch)
        profile.repartition(1).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        stored = spark.read.schema(profile.schema).parquet(path)
        own = spark.read.schema(profile.schema).parquet(f"{path}/batch={batch_id}")
        years = sorted(r.year for r in own.select("year").distinct().collect())  # a handful
        keys = [name for name in profile.columns if name != "rows"]
        total = stored.where(F.col("year").isin(years)).groupBy(*keys).agg(F.sum("rows").alias("rows"))
        counts = counts_from_profiles(total, teachers.where(F.col("year").isin(years)))
        write_cells(place_cells(counts, census.layout), f"{store}/cells", years)

    return run_stream(submissions.writeStream.foreachBatch(refresh), checkpoint, available_now)
