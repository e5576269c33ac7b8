"""Latest-version merge laws and the streaming jobs (batches and restarts)."""

from __future__ import annotations

import pyarrow.parquet as pq
from oracle_check import normalize

from edustats.operators.merge import as_of, merge_latest
from edustats.plans.sheets import A2
from edustats.plans.facts import enrolment_profile
from edustats.sources.census import read_table
from edustats.streaming import submissions as stream


def _set(df):
    return sorted(normalize(df.collect()), key=repr)


def test_merge_is_order_and_batch_independent(spark, data_dir):
    e = read_table(spark, f"{data_dir}/odd", "enrolments")
    whole = _set(merge_latest(e))
    halves = e.randomSplit([0.5, 0.5], seed=7)
    merged_halves = merge_latest(merge_latest(halves[1]).unionByName(merge_latest(halves[0])))
    assert _set(merged_halves) == whole
    assert _set(merge_latest(merge_latest(e))) == whole


def test_as_of_after_everything_equals_merge(spark, data_dir):
    e = read_table(spark, f"{data_dir}/odd", "enrolments")
    assert _set(as_of(e, "2100-01-01 00:00:00")) == _set(merge_latest(e))
    assert as_of(e, "1999-01-01 00:00:00").count() == 0


def _split_input(data_dir, folder, parts):
    table = pq.read_table(f"{data_dir}/sf0.001/enrolments.parquet")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/enrolments-{i:02d}.parquet")


def test_a2_counts_keep_their_state_in_separate_tasks(spark, data_dir, tmp_path):
    src = stream.read_submissions(spark, f"{data_dir}/sf0.001")
    q = stream.start_a2_counts(src, str(tmp_path / "table"), str(tmp_path / "ckpt"), available_now=True)
    q.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(q.runId)) for s in tracker.getJobInfo(job).stageIds]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert parts > 1 and parts in [s.numTasks for s in stages if s]
    assert len(list(tmp_path.glob("table/batch=0/*.parquet"))) == 1


def test_streams_survive_restart(spark, data_dir, tmp_path):
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    _split_input(data_dir, incoming, 4)
    first = [p for p in sorted(incoming.iterdir())][:2]
    later = tmp_path / "later"
    later.mkdir()
    # Hold back the last two files so that the first run sees only half the input.
    for p in sorted(incoming.iterdir())[2:]:
        (later / p.name).write_bytes(p.read_bytes())
        p.unlink()
    assert len(list(incoming.iterdir())) == len(first)

    out = tmp_path / "out"
    runs = [("merge", stream.start_merge_submissions), ("a2", stream.start_a2_counts),
            ("progress", stream.start_progress)]

    def run_all():
        for name, start in runs:
            src = stream.read_submissions(spark, str(incoming), max_files_per_trigger=1)
            q = start(src, str(out / name / "table"), str(out / name / "ckpt"), available_now=True)
            q.awaitTermination()

    run_all()
    for p in sorted(later.iterdir()):
        (incoming / p.name).write_bytes(p.read_bytes())
    run_all()  # resumes from the checkpoints: only the new files are read

    e = read_table(spark, f"{data_dir}/sf0.001", "enrolments")
    assert _set(stream.read_merged(spark, str(out / "merge" / "table"))) == _set(merge_latest(e))

    expected_a2 = A2.counts(enrolment_profile(e)).select("year", "level", "sector", "sex", "n")
    got_a2 = stream.read_a2_counts(spark, str(out / "a2" / "table"))
    assert _set(got_a2) == _set(expected_a2)

    got_progress = stream.read_progress(spark, str(out / "progress" / "table"))
    expected_progress = stream.progress_stream(e)
    assert _set(got_progress) == _set(expected_progress.select(*got_progress.columns))


def test_batch_upserts(spark, data_dir, tmp_path):
    from edustats.operators.merge import read_merged, upsert
    e = read_table(spark, f"{data_dir}/odd", "enrolments")
    table = str(tmp_path / "merged")
    late, early = e.randomSplit([0.4, 0.6], seed=3)
    upsert(late, table, 1)      # newer load first: order must not matter
    upsert(early, table, 2)
    upsert(early, table, 2)     # a rerun of the same batch changes nothing
    assert _set(read_merged(spark, table)) == _set(merge_latest(e))


def _python_latest(rows):
    """Latest version per key by plain sorting: newest first, then the
    tie-break columns ascending with nulls last."""
    def order(r):
        parts = [(-r[9].timestamp(),)]
        for i in (4, 6, 5, 7, 8, 3):  # gender, status, dob, school_type, school_id, class_name
            parts.append((r[i] is None, r[i] if r[i] is not None else 0))
        return tuple(parts)
    best = {}
    for r in rows:
        key = (r[0], r[1], r[2])
        if key not in best or order(r) < order(best[key]):
            best[key] = r
    return best


def test_merge_tie_breaks_match_brute_force(spark):
    import datetime as dt
    import random
    from decimal import Decimal

    from edustats.sources import schemas
    # Made-up submissions: few students, codes and instants, so keys repeat
    # and many rows tie on submitted_at.
    rng = random.Random(5)
    t0 = dt.datetime(2014, 3, 1, 8, 0, 0)
    rows = []
    for _ in range(4000):
        rows.append((
            rng.randrange(1, 40), rng.choice([2014, 2015]),
            rng.choice([Decimal("1.00"), Decimal("7.00"), None]),
            rng.choice(["Class 1", " Class 1", None]),
            rng.choice(["M", "F", "f", None]),
            rng.choice([dt.datetime(2008, 1, 1), dt.datetime(2008, 1, 1, 6), None]),
            rng.choice(["N", "R", None]),
            rng.choice([1, 2, None]),
            rng.choice([10000017, 10000024, None]),
            # Few distinct instants, so many rows tie on submitted_at.
            t0 + dt.timedelta(microseconds=rng.choice([0, 1, 999_999]), days=rng.choice([0, 1])),
        ))
    df = spark.createDataFrame(rows, schemas.ENROLMENTS)
    got = {(r[0], r[1], r[2]): tuple(r) for r in merge_latest(df).collect()}
    expected = _python_latest(rows)
    assert set(got) == set(expected)
    for key, row in expected.items():
        assert got[key] == row, key


def test_stream_return_refresh(spark, data_dir, tmp_path):
    from edustats.plans.cells import all_years_return
    from edustats.sources.census import read_census
    from edustats.sources.sinks import read_cells

    incoming = tmp_path / "incoming"
    incoming.mkdir()
    _split_input(data_dir, incoming, 3)
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    submissions = stream.read_submissions(spark, str(incoming), max_files_per_trigger=1)
    q = stream.start_return_refresh(spark, submissions, f"{data_dir}/sf0.001", store, ckpt, available_now=True)
    q.awaitTermination()
    expected = all_years_return(read_census(spark, f"{data_dir}/sf0.001"))
    assert _set(read_cells(spark, f"{store}/cells")) == _set(expected)


def test_loads_streams_and_compaction_share_a_table(spark, data_dir, tmp_path):
    from edustats import jobs
    from edustats.operators.merge import compact, read_merged, upsert
    e = read_table(spark, f"{data_dir}/sf0.001", "enrolments")
    table, incoming = str(tmp_path / "merged"), tmp_path / "incoming"
    upsert(e.where("year < 2013"), table)
    upsert(e.where("year = 2013"), table)
    upsert(e.where("year = 2013"), table)  # a repeated load changes nothing
    assert _set(read_merged(spark, table)) == _set(merge_latest(e.where("year <= 2013")))
    e.where("year > 2013").write.parquet(str(incoming))
    later = stream.read_submissions(spark, str(incoming), "*")
    stream.start_merge_submissions(later, table, str(tmp_path / "ckpt"), available_now=True).awaitTermination()
    whole = _set(merge_latest(e))
    assert _set(read_merged(spark, table)) == whole
    compact(spark, table)
    assert _set(read_merged(spark, table)) == whole
    plan = read_merged(spark, table).inputFiles()
    assert len({f.split("batch=")[1].split("/")[0] for f in plan if "batch=" in f}) >= 1
    upsert(e.limit(5), table)
    assert _set(read_merged(spark, table)) == whole
    assert jobs.merge_enrolment_submissions(spark, f"{data_dir}/sf0.001", table).count() == len(whole)


def test_streams_read_every_layout(spark, data_dir, tmp_path):
    from edustats import jobs
    source = f"{data_dir}/sf0.001"
    loaded, parts = str(tmp_path / "loaded"), str(tmp_path / "parts")
    jobs.load_census(spark, source, loaded)
    for name in ("assignments", "staff", "schools", "class_levels", "layout"):
        read_table(spark, source, name).write.parquet(f"{parts}/{name}.parquet")
    read_table(spark, source, "enrolments").repartition(3).write.parquet(f"{parts}/enrolments.parquet")
    for job in (jobs.stream_a2_counts, jobs.stream_submission_progress, jobs.stream_return_refresh):
        expected = _set(job(spark, source))
        assert expected
        for layout in (parts, loaded):
            assert _set(job(spark, layout)) == expected
    assert _set(jobs.stream_merge_submissions(spark, parts)) == _set(jobs.stream_merge_submissions(spark, source))


def test_reruns_leave_nothing_behind(spark, data_dir, tmp_path):
    from dataclasses import replace

    from edustats.plans import cells
    from edustats.sources import sinks
    from edustats.sources.census import read_census
    census = read_census(spark, f"{data_dir}/sf0.01")
    # Corrected data: no repeaters, and nothing left to reject or to place.
    clean = replace(census, assignments=census.assignments.where("false"),
                    enrolments=census.enrolments.where("class = 1 and upper(trim(gender)) = 'M' and dob is not null "
                                                       "and upper(trim(status)) = 'C'"))
    out = str(tmp_path / "return")
    cells.write_return(census, None, out)
    before = {name: spark.read.parquet(f"{out}/{name}").where("year <> 2014").count() for name in ("cells", "rejected", "unplaced")}
    cells.write_return(clean, 2014, out)
    assert _set(sinks.read_cells(spark, f"{out}/cells").where("year = 2014")) == _set(cells.full_return(clean, 2014))
    for name, count in before.items():
        assert spark.read.parquet(f"{out}/{name}").where("year <> 2014").count() == count
    assert spark.read.parquet(f"{out}/rejected").where("year = 2014").count() == 0
    csv = str(tmp_path / "csv")
    for source in (census, clean):
        sinks.export_csv(cells.full_return(source, 2014), csv, 2014)
    assert _set(sinks.read_exported_csv(spark, csv)) == _set(cells.full_return(clean, 2014))


def test_empty_results(spark, data_dir, tmp_path):
    from edustats import jobs
    from edustats.sources import sinks
    assert jobs.write_full_return(spark, f"{data_dir}/sf0.001", str(tmp_path / "none"), year=2030).count() == 0
    e = read_table(spark, f"{data_dir}/sf0.001", "enrolments")
    from pyspark.sql import functions as F
    for reason, failing in ((None, 0), ("null_class", 10)):
        path = str(tmp_path / f"checked-{failing}")
        sinks.write_checked(e.limit(10).withColumn("reason", F.lit(reason).cast("string")), path)
        assert sinks.read_quarantine(spark, path).count() == failing
        assert sinks.read_clean(spark, path).count() == 10 - failing
    sinks.write_checked(e.limit(0).withColumn("reason", F.lit("x")), str(tmp_path / "empty"))
    assert sinks.read_quarantine(spark, str(tmp_path / "empty")).count() == 0


def test_codes_lose_all_white_space(spark):
    from edustats.functions.codes import normalize_code
    rows = spark.createDataFrame([("\tM\n",), (" f\r",), ("\n",), (None,)], "g string")
    assert [r[0] for r in rows.select(normalize_code("g")).collect()] == ["M", "F", None, None]
