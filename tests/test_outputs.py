"""Files and tables the jobs write: split files, score exports and the rating ingest."""

import glob
import json
import os
import tempfile

from factorlab.plans import ingest, splits


def _read_lines(folder):
    rows = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            rows += [line.rstrip("\n") for line in f if line.strip("\n")]
    return rows


def test_kfold_files_are_sorted_and_complete(spark, sf0001):
    out = tempfile.mkdtemp(prefix="factorlab-kfold-")
    counts = {(r["fold"], r["subset"]): r["row_count"] for r in splits.kfold_split_files(spark, sf0001, out_dir=out).collect()}
    n = splits.kfold_assign(spark, sf0001).count()
    test_rows = []
    for i in range(1, 6):
        for subset in ("base", "test"):
            lines = _read_lines(os.path.join(out, "files", f"set_name=u{i}.{subset}"))
            assert len(lines) == counts[(i, subset)]
            keys = [(int(x.split("\t")[0]), int(x.split("\t")[1])) for x in lines]
            assert keys == sorted(keys)
            assert all(len(x.split("\t")) == 4 for x in lines)
            if subset == "test":
                test_rows += lines
        assert counts[(i, "base")] + counts[(i, "test")] == n
    assert len(test_rows) == n


def test_holdout_files(spark, sf0001):
    out = tempfile.mkdtemp(prefix="factorlab-holdout-")
    counts = {(r["split"], r["subset"]): r["row_count"] for r in splits.holdout_split_files(spark, sf0001, out_dir=out).collect()}
    n = splits.holdout_assign(spark, sf0001).count()
    for split in ("ua", "ub"):
        assert counts[(split, "base")] + counts[(split, "test")] == n
        lines = _read_lines(os.path.join(out, "files", f"set_name={split}.test"))
        assert len(lines) == counts[(split, "test")]


def test_rating_ingest_rerun_adds_nothing(spark, sf0001):
    state = tempfile.mkdtemp(prefix="factorlab-ingest-")
    first = sorted(map(tuple, ingest.rating_file_ingest(spark, sf0001, state_dir=state).collect()))
    typed = spark.read.parquet(os.path.join(state, "ratings")).count()
    quarantined = spark.read.parquet(os.path.join(state, "quarantine")).count()
    again = sorted(map(tuple, ingest.rating_file_ingest(spark, sf0001, state_dir=state).collect()))
    assert first == again
    assert spark.read.parquet(os.path.join(state, "ratings")).count() == typed
    assert spark.read.parquet(os.path.join(state, "quarantine")).count() == quarantined
    assert typed + quarantined == sum(r[1] for r in first)
