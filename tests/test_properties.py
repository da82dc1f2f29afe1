"""Properties: splitting and record assembly agree with the plain-Python model on random text."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brute_force import assemble, split_record
from feedkit.functions.text import split_fields
from feedkit.sources import records as R

# Made-up lines over a small alphabet rich in quotes, delimiters and spaces.
LINE = st.text(alphabet=['a', 'b', '|', '"', ' ', 'ü'], max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(LINE, min_size=1, max_size=30))
def test_split_matches_model(spark, lines):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string")
    got = {r["i"]: r["f"] for r in df.select("i", split_fields(F.col("t"), "|").alias("f")).collect()}
    for i, t in enumerate(lines):
        if t.count('"') % 2 == 0:
            assert got[i] == split_record(t, "|"), t


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(LINE, min_size=1, max_size=40), st.integers(min_value=1, max_value=7))
def test_assembly_matches_model(spark, lines, chunk):
    rows = [(1, i + 1, t) for i, t in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_id bigint, line_no int, text string")
    got = R.assemble_records(df, R.RecordOptions(quoted=True, chunk_lines=chunk)).collect()
    got = sorted((r["rec_idx"], r["first_line_no"], r["text"]) for r in got)
    recs, _ = assemble([(i + 1, t) for i, t in enumerate(lines)])
    assert got == [(k + 1, first, text) for k, (first, text) in enumerate(recs)]
