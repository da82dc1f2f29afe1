"""From landed lines to records.

Input is one row per physical line: ``file_id, line_no, raw`` (bytes without
the LF).  A delimited record ends at a line end outside double quotes, so a
quoted field may span lines.  Whether a line starts a record depends on the
quote parity of every earlier line of its file, which is a running sum.

Files may be huge, and one file may hold a large share of all lines, so a
window over whole files would put such a file into one task.  Running sums are
therefore computed in two levels: lines are windowed within chunks of
``CHUNK_LINES`` consecutive lines of a file, chunk totals (one small row per
chunk) are summed per file, and the chunk offsets are joined back.  Only lines
of multi-line records are grouped, by record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkit.functions import text as T
from feedkit.spec import Feed

CHUNK_LINES = 1 << 20


def decoded_lines(lines: DataFrame, feed: Feed, *, strip_bom: bool = True, pre_import: bool = True) -> DataFrame:
    """Decode one feed's lines: charset, one trailing CR, BOM, pre-import drops.

    Returns ``file_id, line_no, text`` (plus any extra columns of ``lines``).
    """
    text = T.strip_trailing_cr(T.decode_bytes(F.col("raw"), feed.charset))
    if strip_bom:
        text = F.when(F.col("line_no") == 1, T.strip_bom(text)).otherwise(text)
    out = lines.withColumn("text", text).drop("raw")
    pattern = feed.drop_line_pattern if pre_import else None
    if pattern:
        out = out.filter(~F.col("text").rlike(pattern))
    return out


def _chunk_of(chunk_lines: int) -> Column:
    """Chunk of consecutive lines a line belongs to.  Never NULL, so joins on it
    add no null filter and both sides of a chunk join share one shuffle."""
    return F.coalesce(F.floor((F.col("line_no") - 1) / F.lit(chunk_lines)).cast("long"), F.lit(0).cast("long"))


def _chunked_running(lines: DataFrame, odd: Column, chunk_lines: int) -> DataFrame:
    """Record positions of lines from their quote parity, by two-level running sums.

    Adds ``rec_idx`` (1-based record of the line, counting every record of the
    file), ``is_start``, ``open_after`` (the line ends inside quotes) and
    ``unclosed`` (the line's record is still inside quotes at the file's end).
    """
    df = lines.withColumn("_odd", odd.cast("long")).withColumn("_chunk", _chunk_of(chunk_lines))
    w = Window.partitionBy("file_id", "_chunk").orderBy("line_no")
    wr = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = (
        df.withColumn("_odd_incl", F.sum("_odd").over(wr))
        .withColumn("_k", F.row_number().over(w))
        .withColumn("_par0", (F.col("_odd_incl") - F.col("_odd")) % 2)
        .withColumn("_even_incl", F.sum(F.when(F.col("_par0") == 0, 1).otherwise(0)).over(wr))
    )
    chunks = df.groupBy("file_id", "_chunk").agg(
        F.sum("_odd").alias("_c_odd"),
        F.count(F.lit(1)).alias("_c_n"),
        F.sum(F.when(F.col("_par0") == 0, 1).otherwise(0)).alias("_c_even"),
    )
    wc = Window.partitionBy("file_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_P", F.coalesce(F.sum("_c_odd").over(wc), F.lit(0)) % 2)
    chunks = chunks.withColumn(
        "_cnt", F.when(F.col("_P") == 0, F.col("_c_even")).otherwise(F.col("_c_n") - F.col("_c_even"))
    ).withColumn("_R", F.coalesce(F.sum("_cnt").over(wc), F.lit(0)))
    whole = Window.partitionBy("file_id")
    chunks = chunks.withColumn("_last", F.when(F.sum("_c_odd").over(whole) % 2 == 1, F.sum("_cnt").over(whole)).otherwise(0))
    df = df.join(chunks.select("file_id", "_chunk", "_P", "_R", "_last"), ["file_id", "_chunk"])
    par_before = (F.col("_P") + F.col("_par0")) % 2
    rec_idx = F.col("_R") + F.when(F.col("_P") == 0, F.col("_even_incl")).otherwise(
        F.col("_k") - F.col("_even_incl")
    )
    return (
        df.withColumn("is_start", par_before == 0)
        .withColumn("open_after", ((par_before + F.col("_odd")) % 2) == 1)
        .withColumn("rec_idx", rec_idx.cast("int"))
        .withColumn("unclosed", F.col("rec_idx") == F.col("_last"))
        .drop("_odd", "_chunk", "_odd_incl", "_k", "_par0", "_even_incl", "_P", "_R", "_last")
    )


def _running_count(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Ordinal of each kept line within its file (1-based), by two-level counts."""
    df = lines.withColumn("_chunk", _chunk_of(chunk_lines))
    w = Window.partitionBy("file_id", "_chunk").orderBy("line_no")
    df = df.withColumn("_k", F.row_number().over(w))
    chunks = df.groupBy("file_id", "_chunk").agg(F.count(F.lit(1)).alias("_c_n"))
    wc = Window.partitionBy("file_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_R", F.coalesce(F.sum("_c_n").over(wc), F.lit(0)))
    df = df.join(chunks.select("file_id", "_chunk", "_R"), ["file_id", "_chunk"])
    return df.withColumn("rec_idx", (F.col("_R") + F.col("_k")).cast("int")).drop("_chunk", "_k", "_R")


@dataclass(frozen=True)
class RecordOptions:
    """How lines group into records."""

    quoted: bool = True
    numbered_by_line: bool = False  # no lines were dropped, so line numbers count records
    chunk_lines: int = CHUNK_LINES


def assemble_records(lines: DataFrame, options: RecordOptions) -> DataFrame:
    """Group decoded lines into records.

    Returns ``file_id, rec_idx, first_line_no, n_lines, text, open_end``;
    ``open_end`` marks a record left inside quotes at the end of its file.  Such
    a record may span the rest of a large file, so it stands for its first line
    alone; its file fails anyway.
    """
    if not options.quoted:
        if options.numbered_by_line:
            df = lines.withColumn("rec_idx", F.col("line_no").cast("int"))
        else:
            df = _running_count(lines, options.chunk_lines)
        return df.select(
            "file_id",
            "rec_idx",
            F.col("line_no").alias("first_line_no"),
            F.lit(1).alias("n_lines"),
            "text",
            F.lit(False).alias("open_end"),
        )
    q = lines.withColumn("_q", T.quote_count(F.col("text")))
    plain = None
    if options.numbered_by_line:
        # Files without a line of odd quote count have one record per line:
        # they skip the shuffle and sort that record positions need.
        quoted_files = q.filter(F.col("_q") % 2 == 1).select("file_id").distinct()
        plain = q.join(quoted_files, "file_id", "left_anti").select(
            "file_id",
            F.col("line_no").cast("int").alias("rec_idx"),
            F.col("line_no").alias("first_line_no"),
            F.lit(1).alias("n_lines"),
            "text",
            F.lit(False).alias("open_end"),
        )
        q = q.join(quoted_files, "file_id", "left_semi")
    pos = _chunked_running(q, F.col("_q") % 2, options.chunk_lines)
    single = pos.filter(F.col("is_start") & (~F.col("open_after") | F.col("unclosed"))).select(
        "file_id",
        "rec_idx",
        F.col("line_no").alias("first_line_no"),
        F.lit(1).alias("n_lines"),
        "text",
        F.col("unclosed").alias("open_end"),
    )
    multi = (
        pos.filter((~F.col("is_start") | F.col("open_after")) & ~F.col("unclosed"))
        .groupBy("file_id", "rec_idx")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.count(F.lit(1)).alias("n_lines"),
            F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_parts"),
        )
        .select(
            "file_id",
            "rec_idx",
            "first_line_no",
            F.col("n_lines").cast("int").alias("n_lines"),
            F.array_join(F.transform("_parts", lambda p: p["text"]), "\n").alias("text"),
            F.lit(False).alias("open_end"),
        )
    )
    out = single.unionByName(multi)
    return out if plain is None else plain.unionByName(out)


def parse_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Split record text into field values; adds ``fields`` and ``n_fields``."""
    if feed.whole_line:
        return records.withColumn("fields", F.array(F.col("text"))).withColumn("n_fields", F.lit(1))
    raw = T.split_raw_fields(F.col("text"), feed.delimiter)
    return records.withColumn("_raw", raw).select(
        "*",
        F.transform("_raw", T.unquote_field).alias("fields"),
        F.size("_raw").alias("n_fields"),
    ).drop("_raw")


def feed_records(lines: DataFrame, feed: Feed, *, strip_bom: bool = True, pre_import: bool = True) -> DataFrame:
    """Decoded, grouped and split records of one feed's lines."""
    decoded = decoded_lines(lines, feed, strip_bom=strip_bom, pre_import=pre_import)
    options = RecordOptions(
        quoted=not feed.whole_line,
        numbered_by_line=not (pre_import and feed.drop_line_pattern),
    )
    return parse_records(assemble_records(decoded, options), feed)


def header_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Line 1 of each file, split like a record: ``file_id, header, width``.

    Line 1 names the fields of a headed file and sets the width every record
    of the file must have.
    """
    first = decoded_lines(lines.filter(F.col("line_no") == 1), feed, pre_import=False)
    if feed.whole_line:
        return first.select("file_id", F.array(F.col("text")).alias("header"), F.lit(1).alias("width"))
    raw = T.split_raw_fields(F.col("text"), feed.delimiter)
    return first.select(
        "file_id",
        F.transform(raw, T.unquote_field).alias("header"),
        F.size(raw).alias("width"),
    )


def header_rejected(header: Column) -> Column:
    """A header with a blank name, or the same name twice ignoring case."""
    blank = F.exists(header, lambda n: n.isNull() | (F.trim(n) == ""))
    lowered = F.transform(header, lambda n: F.lower(n))
    dup = F.size(F.array_distinct(lowered)) < F.size(lowered)
    return blank | dup


def checked_records(lines: DataFrame, feed: Feed, *, strip_bom: bool = True, pre_import: bool = True) -> tuple[DataFrame, DataFrame]:
    """Records of the files that parse, and a status row per file.

    A file parses when every record (header included) has line 1's field count
    and no quoted field is left open at its end.  Returns ``(records, status)``:
    records carry ``file_id, record_no`` (data records from 1, the header
    excluded), ``first_line_no``, ``fields``, ``n_fields`` and the file's
    ``header``; status has ``file_id, width, ok, problem``.
    """
    recs = feed_records(lines, feed, strip_bom=strip_bom, pre_import=pre_import)
    heads = header_lines(lines, feed)
    stats = recs.groupBy("file_id").agg(
        F.min("n_fields").alias("_min"), F.max("n_fields").alias("_max"), F.max("open_end").alias("_open")
    )
    problem = F.when(F.col("_open"), F.lit("unterminated quoted field")).when(
        (F.col("_min") != F.col("width")) | (F.col("_max") != F.col("width")), F.lit("ragged record")
    )
    status = heads.join(stats, "file_id").select("file_id", "header", "width", problem.alias("problem")).withColumn(
        "ok", F.col("problem").isNull()
    )
    good = recs.join(status.filter("ok").select("file_id", "header"), "file_id")
    offset = 1 if feed.has_headers else 0
    good = good.withColumn("record_no", (F.col("rec_idx") - offset).cast("int")).filter(F.col("record_no") >= 1)
    return good.drop("rec_idx"), status.drop("header")
