"""A plain-Python model of the import, used to check the Spark jobs.

It reads every landed file line by line in one process, parses delimited
records with a character state machine, and evaluates the column maps that
the test configuration uses (field names, positions, JSON paths).  It is slow
and simple on purpose: it shares no code with the library.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

LATIN1 = {"LATIN1": "iso-8859-1", "UTF8": "utf-8", "WIN1252": "cp1252"}
BEL = "\x07"


def decode(raw: bytes, encoding: str) -> str:
    charset = LATIN1.get(encoding.upper(), "utf-8")
    return raw.decode(charset, errors="replace")


def split_record(text: str, delim: str) -> list[str | None]:
    """Fields of one record: quotes toggle quoting anywhere, doubled quotes inside escape."""
    fields, cur, quoted_any, in_q, i = [], [], False, False, 0
    while i < len(text):
        ch = text[i]
        if in_q:
            if ch == '"':
                if i + 1 < len(text) and text[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    in_q = False
            else:
                cur.append(ch)
        elif ch == '"':
            in_q = True
            quoted_any = True
        elif ch == delim:
            fields.append("".join(cur) if (cur or quoted_any) else None)
            cur, quoted_any = [], False
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur) if (cur or quoted_any) else None)
    return fields


def assemble(lines: list[tuple[int, str]]) -> tuple[list[tuple[int, str]], bool]:
    """Group (line_no, text) into records; also whether a quote is left open at the end, where only the record's first line counts."""
    out, buf, first, open_q = [], [], None, False
    for ln, text in lines:
        if not buf:
            first = ln
        buf.append(text)
        open_q ^= text.count('"') % 2 == 1
        if not open_q:
            out.append((first, "\n".join(buf)))
            buf = []
    if buf:
        out.append((first, buf[0]))
    return out, open_q


def json_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        if math.isfinite(v) and v == int(v) and abs(v) < 1e16:
            return f"{int(v)}.0"
        return repr(v)
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def json_path(text: str, path: str) -> str | None:
    try:
        obj, _ = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return None
    cur = obj
    for part in path.lstrip("$").strip(".").split("."):
        if not isinstance(cur, dict) or part not in cur:
            return None
        cur = cur[part]
    return json_text(cur)


_JSON = re.compile(r"^get_json_object\(c0,\s*'([^']+)'\)$")


def evaluate(path: str, row: dict[str, str | None]) -> str | None:
    m = _JSON.match(path)
    if m:
        c0 = row.get("c0")
        return None if c0 is None else json_path(c0, m.group(1))
    name = path.strip("`")
    return row.get(name)


def slice_text(v: str | None, start: int, length: int | None) -> str | None:
    if v is None:
        return None
    s = (start or 1) - 1
    return v[s:] if length is None else v[s : s + length]


def clean(v: str | None, token: str | None) -> str | None:
    if v is None:
        return None
    v = v.strip(" ")
    return None if token is not None and v == token else v


def row_filter_ok(expr: str, row: dict[str, str | None]) -> bool:
    m = re.match(r"^(\w+)\s*<>\s*'([^']*)'$", expr.strip())
    if not m:
        raise NotImplementedError(expr)
    v = row.get(m.group(1))
    return v is not None and v != m.group(2)


def import_rows(raw_lines, landed_files, feeds, routes, columns):
    """Staged values as tuples (task_id, file_id, record_no, target_table, target_column, value)."""
    task_of = {f["file_id"]: f["task_id"] for f in landed_files}
    by_file = defaultdict(list)
    for r in raw_lines:
        by_file[(r["import_name"], r["file_id"])].append((r["line_no"], bytes(r["raw"])))
    feed_by = {f["import_name"]: f for f in feeds}
    routes_by = defaultdict(list)
    for r in routes:
        routes_by[r["import_name"]].append(r)
    cols_by = defaultdict(list)
    for c in columns:
        cols_by[c["target_table"]].append(c)
    out = []
    for (imp, file_id), lines in by_file.items():
        if file_id not in task_of or imp not in feed_by or imp not in routes_by:
            continue
        feed = feed_by[imp]
        lines.sort()
        text_lines = []
        for ln, raw in lines:
            t = decode(raw, feed["source_encoding"])
            if t.endswith("\r"):
                t = t[:-1]
            if ln == 1 and t.startswith("﻿"):
                t = t[1:]
            if feed["pre_import_steps"] and "grep -v '^#'" in feed["pre_import_steps"] and t.startswith("#"):
                continue
            text_lines.append((ln, t))
        delim = feed["csv_delimiter"]
        if delim == BEL:
            recs = [{"c0": t} for _, t in text_lines]
        else:
            if not text_lines or text_lines[0][0] != 1:
                continue
            width = len(split_record(text_lines[0][1], delim))
            records, open_q = assemble(text_lines)
            parsed = [split_record(t, delim) for _, t in records]
            if open_q or any(len(p) != width for p in parsed):
                continue
            if feed["has_headers"]:
                header = parsed[0]
                if any(h is None or h.strip() == "" for h in header) or len({h.lower() for h in header}) < len(header):
                    continue
                needed = {c["value_path"].strip("`") for r in routes_by[imp] for c in cols_by[r["target_table"]]}
                if not needed <= set(header):
                    continue
                recs = [{header[i]: p[i] for i in range(width)} for p in parsed[1:]]
            else:
                recs = [{f"c{i}": p[i] for i in range(width)} for p in parsed]
        for rec_no, row in enumerate(recs, start=1):
            for route in routes_by[imp]:
                if route["routing_key"] is not None and route["routing_key_path"] is not None:
                    k = slice_text(evaluate(route["routing_key_path"], row), route["routing_key_from"], route["routing_key_length"])
                    if k is None or k.strip(" ") != route["routing_key"]:
                        continue
                staged = {}
                for c in cols_by[route["target_table"]]:
                    v = slice_text(evaluate(c["value_path"], row), c["value_from"], c["value_length"])
                    token = c["null_value"] if c["null_value"] is not None else feed["null_value"]
                    staged[c["target_column"]] = clean(v, token)
                if not all(row_filter_ok(c["row_filter"], staged) for c in cols_by[route["target_table"]] if c["row_filter"]):
                    continue
                for col, v in staged.items():
                    out.append((task_of[file_id], file_id, rec_no, route["target_table"], col, v))
    return out
