"""Tailing growing files: only appended bytes are read, a half-written line
waits for the next poll, a reset file is read again, and a restart resumes
from the saved cursors."""

import os
import uuid

from meteoloom.streaming import tail


def _lines(spark, sink):
    return sorted((r.uri.rsplit("/", 1)[1], r.line_offset, r.line, r.full_read)
                  for r in spark.read.parquet(sink).collect())


def test_tail_reads_only_new_complete_lines(spark, scratch):
    run = f"{scratch}/{uuid.uuid4().hex}"
    os.makedirs(f"{run}/files")
    a, b = f"{run}/files/a.dat", f"{run}/files/b.dat"
    with open(a, "wb") as fh:
        fh.write(b"h1\r\nr1\r\nr2 part")          # the last line is still being written
    with open(b, "wb") as fh:
        fh.write(b"x1\n")
    urls = [f"file://{a}", f"file://{b}"]
    sink, ck = f"{run}/sink", f"{run}/ck"
    tail.run_until_caught_up(tail.tail_stream(spark, urls), sink, ck)
    assert _lines(spark, sink) == [("a.dat", 0, "h1", True), ("a.dat", 4, "r1", True), ("b.dat", 0, "x1", True)]
    with open(a, "ab") as fh:
        fh.write(b"ial\r\nr3\r\n")
    with open(b, "wb") as fh:                    # b is reset to a shorter file
        fh.write(b"y\n")
    tail.run_until_caught_up(tail.tail_stream(spark, urls), sink, ck)   # a restart from the checkpoint
    assert _lines(spark, sink) == [
        ("a.dat", 0, "h1", True), ("a.dat", 4, "r1", True), ("a.dat", 8, "r2 partial", False),
        ("a.dat", 20, "r3", False), ("b.dat", 0, "x1", True), ("b.dat", 0, "y", True)]


def test_saved_cursors_skip_what_was_read(spark, scratch):
    run = f"{scratch}/{uuid.uuid4().hex}"
    os.makedirs(run)
    path = f"{run}/c.dat"
    with open(path, "wb") as fh:
        fh.write(b"old1\nold2\nnew1\n")
    sink = f"{run}/sink"
    tail.run_until_caught_up(tail.tail_stream(spark, [f"file://{path}"], {f"file://{path}": 10}), sink, f"{run}/ck")
    assert _lines(spark, sink) == [("c.dat", 10, "new1", False)]
