"""Compaction of an archive that several batches left in small files."""

import glob

import pytest

from spokestream.sources import archive


def contents(spark, root, compacted, topics):
    return {t: sorted(((r.date, r.raw_payload) for r in spark.read.schema(archive.SCHEMA).parquet(
        archive.current_folder(spark, root, compacted, t)).collect()), key=repr) for t in topics}


@pytest.fixture()
def archived(spark, workdir):
    """Two topics, one with a topic-wide null, repeated messages and three dates."""
    root = f"{workdir}/archive"
    for batch in range(4):
        rows = [("same", "2026-03-02"), (None, "2026-03-02"), (f"m{batch}\n", "2026-03-03"), (f"é{batch}", f"2026-03-0{4 + batch % 2}")]
        spark.createDataFrame(rows, archive.SCHEMA).repartition(3).write.mode("append").partitionBy("date").parquet(f"{root}/a")
    spark.createDataFrame([("x", "2026-03-02")], archive.SCHEMA).write.partitionBy("date").parquet(f"{root}/7")
    return root


def test_compaction_keeps_every_row(spark, workdir, archived):
    new, topics = f"{workdir}/compacted", ["a", "7"]
    before, old_files = contents(spark, archived, new, topics), sorted(glob.glob(f"{archived}/**/*.parquet", recursive=True))
    found = {r.topic: tuple(r)[1:] for r in archive.compact_archive(spark, archived, new, topics).collect()}
    assert found == {"a": (16, 4, 9, len(old_files) - 1, 4), "7": (1, 0, 1, 1, 1)}
    assert contents(spark, archived, new, topics) == before
    assert sorted(glob.glob(f"{archived}/**/*.parquet", recursive=True)) == old_files
    again = {r.topic: tuple(r)[1:] for r in archive.compact_archive(spark, archived, new, topics).collect()}
    assert again == {"a": (16, 4, 9, 4, 4), "7": (1, 0, 1, 1, 1)}
    assert contents(spark, archived, new, topics) == before


def test_large_folders_keep_several_files(spark, workdir, archived, monkeypatch):
    monkeypatch.setattr(archive, "FILE_BYTES", 1000)
    before = contents(spark, archived, f"{workdir}/compacted", ["a"])
    row = archive.compact_archive(spark, archived, f"{workdir}/compacted", ["a"]).first()
    assert 4 < row.files_after <= row.files_before
    assert contents(spark, archived, f"{workdir}/compacted", ["a"]) == before


def test_old_files_stay_if_rows_are_missing(spark, workdir, archived, monkeypatch):
    whole = archive._grouped_files
    monkeypatch.setattr(archive, "_grouped_files", lambda folder: whole(folder).where("raw_payload is not null"))
    new = f"{workdir}/compacted"
    row = archive.compact_archive(spark, archived, new, ["a"]).first()
    assert row.messages == 16 and row.files_before == row.files_after
    assert archive.current_folder(spark, archived, new, "a") == f"{archived}/a"
    assert not glob.glob(f"{new}/a/*")
