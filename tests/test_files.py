"""Loading text files, in batch and as a stream. All file contents are made up for these tests."""

import os

import pytest

from sparkmine.plans.transactions import load_txn_files
from sparkmine.streaming.sinks import read_appended
from sparkmine.streaming.transactions import start_txn_files


def put(folder, name, content):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(content)


def by_name(rows):
    return {r["source_file"].rsplit("/", 1)[1]: tuple(r)[1:] for r in rows}


def test_load_transaction_files(spark, scratch_dir):
    files = f"{scratch_dir}/files"
    put(files, "a.csv", "txn_id,kind,user,amount\r\n1,d,u1,10\r\n\r\n2,d,u2,2.5\r3,w,u1,N/A\n2,d,u2,2.5\n")
    put(files, "b.csv", "txn_id,kind,user,amount\n")
    report = load_txn_files(spark, files, f"{scratch_dir}/out").collect()
    assert by_name(report) == {"a.csv": (6, 3, 15.0), "b.csv": (1, 0, None)}
    rejected = spark.read.parquet(f"{scratch_dir}/out/status=quarantine")
    assert sorted(r["line"] for r in rejected.collect()) == ["", "3,w,u1,N/A"] + 2 * ["txn_id,kind,user,amount"]


def test_stream_of_files_restarts_without_loss_or_repeats(spark, scratch_dir):
    files = f"{scratch_dir}/files"
    for name, content in (("a.csv", "1,d,u1,1\nbad\n"), ("b.csv", "2,d,u2,2\n2,d,u2,2\n"), ("c.csv", "bad\n")):
        put(files, name, content)
        start_txn_files(spark, files, f"{scratch_dir}/typed", f"{scratch_dir}/bad", f"{scratch_dir}/ckpt").awaitTermination()
    typed = read_appended(spark, f"{scratch_dir}/typed").collect()
    assert sorted((r["source_file"][-5:], r["key"], r["value"]) for r in typed) == [("a.csv", "u1", 1.0)] + 2 * [("b.csv", "u2", 2.0)]
    assert sorted(r["source_file"][-5:] for r in read_appended(spark, f"{scratch_dir}/bad").collect()) == ["a.csv", "c.csv"]
