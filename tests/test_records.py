"""Record assembly and field splitting on small hand-made files."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from brute_force import assemble, split_record
from feedkit.functions.text import split_fields
from feedkit.sources import records as R
from feedkit.spec import Feed


def _lines(spark, files: dict[int, list[bytes]]):
    rows = [(fid, i + 1, bytearray(b)) for fid, ls in files.items() for i, b in enumerate(ls)]
    return spark.createDataFrame(rows, "file_id bigint, line_no int, raw binary")


def test_split_and_unquote(spark):
    cases = ['1,,""', '"a""b"', 'x,"y,z",', '', '"",b', 'ab"c,d"e,f', '"""",x']
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(split_fields(F.col("t"), ",")).collect()]
    assert got == [split_record(c, ",") for c in cases]
    assert got[0] == ["1", None, ""]
    assert got[1] == ['a"b']


@pytest.mark.parametrize("by_line", [False, True])
@pytest.mark.parametrize("chunk", [1, 2, 3, 1000])
def test_multiline_records_across_chunks(spark, chunk, by_line):
    rng = random.Random(7)
    files = {}
    for fid in range(1, 6):
        ls = []
        for _ in range(rng.randint(1, 25)):
            kind = rng.random() if fid % 2 else 1.0
            if kind < 0.25:
                ls += [b'a|"note', b"more", b'end"|z']
            elif kind < 0.35:
                ls += [b'"q""x', b'y"|2|3']
            else:
                ls.append(b"p|q|r")
        files[fid] = ls
    df = _lines(spark, files).withColumn("text", F.col("raw").cast("string")).drop("raw")
    opts = R.RecordOptions(quoted=True, numbered_by_line=by_line, chunk_lines=chunk)
    got = R.assemble_records(df, opts).collect()
    got = sorted((r["file_id"], r["rec_idx"], r["first_line_no"], r["text"], r["open_end"]) for r in got)
    exp = []
    for fid, ls in files.items():
        recs, _ = assemble([(i + 1, b.decode()) for i, b in enumerate(ls)])
        exp += [(fid, k + 1, first, text, False) for k, (first, text) in enumerate(recs)]
    assert got == sorted(exp)


def test_unterminated_quote_marks_open_end(spark):
    df = _lines(spark, {1: [b"a|b", b'c|"d', b"e"]}).withColumn("text", F.col("raw").cast("string")).drop("raw")
    rows = R.assemble_records(df, R.RecordOptions(quoted=True, chunk_lines=1)).orderBy("rec_idx").collect()
    assert [r["open_end"] for r in rows] == [False, True]
    assert rows[1]["text"] == 'c|"d'


def test_unterminated_quote_gathers_no_text(spark):
    # Made-up file: a stray quote in its second line, then many plain lines.
    df = _lines(spark, {1: [b"a|b", b'c|"d'] + [b"e|f"] * 5000, 2: [b'a|"b', b'c"|d']})
    df = df.withColumn("text", F.col("raw").cast("string")).drop("raw")
    for chunk in (7, 1 << 20):
        rows = R.assemble_records(df, R.RecordOptions(numbered_by_line=True, chunk_lines=chunk)).orderBy("file_id", "rec_idx").collect()
        assert [(r["file_id"], r["text"], r["open_end"]) for r in rows] == [(1, "a|b", False), (1, 'c|"d', True), (2, 'a|"b\nc"|d', False)]


def test_decoded_lines_crlf_bom_and_drops(spark):
    feed = Feed("m", pre_import_steps="grep -v '^#' raw_import > t && mv t raw_import")
    # Made-up lines: a BOM, a comment, a CRLF line and a line with two CRs.
    df = _lines(spark, {1: ["﻿x".encode(), b"# c", b"y\r", b"z\r\r", b"a#b"]})
    got = [(r["line_no"], r["text"]) for r in R.decoded_lines(df, feed).orderBy("line_no").collect()]
    assert got == [(1, "x"), (3, "y"), (4, "z\r"), (5, "a#b")]


def test_running_count_after_drops(spark):
    feed = Feed("m", pre_import_steps="grep -v '^#' f")
    df = _lines(spark, {1: [b"#", b"a", b"#", b"b", b"c"], 2: [b"#x", b"d"]})
    recs = R.feed_records(df, feed).collect()
    got = sorted((r["file_id"], r["rec_idx"], r["text"]) for r in recs)
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (2, 1, "d")]


def test_latin1_decoding_keeps_every_byte(spark):
    feed = Feed("t", delimiter=";", source_encoding="LATIN1")
    df = _lines(spark, {1: [b"M\xfchle;5,5\r", b"\xc3\xa4;x\r"]})
    got = [r["text"] for r in R.decoded_lines(df, feed).orderBy("line_no").collect()]
    assert got == ["Mühle;5,5", "Ã¤;x"]
