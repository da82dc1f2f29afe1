"""Secrets in texts, and the parts of credentials that only give something away together.

Assignments to words such as ``password``, access key ids and long hexadecimal
strings are always reported.  A login name, an opaque string or an address
means little by itself.  An interval join brings these together with the parts
that complete them: in one paragraph, at most a few lines apart.  An identifier
and a secret make a credential if one of them is certain; two weak ones need an
address too.
"""

from __future__ import annotations

import re
from bisect import bisect
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.llm.frames import documents, map_texts, saved

#: Characters between parts of one credential at most.
REACH = 200


@dataclass(frozen=True)
class Kind:
    name: str
    role: str
    pattern: re.Pattern
    #: Characters that the pattern's last group, or all of it, must have.
    least: int
    weak: bool = False

    def spans(self, text: str) -> list[tuple[int, int]]:
        group = self.pattern.groups
        return [m.span() for m in self.pattern.finditer(text) if m.end(group) - m.start(group) >= self.least]


ANY_CASE = re.IGNORECASE | re.ASCII
#: In the order in which spans with the same start are listed.
KINDS = [
    Kind("assign", "secret", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", ANY_CASE), 6),
    Kind("access", "identifier", re.compile(r"AKIA[A-Z0-9]+"), 20),
    Kind("hex", "secret", re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 24),
    Kind("endpoint", "address", re.compile(r"""[a-z]{2,12}://[^\s"'<>]+"""), 8, weak=True),
    Kind("login", "identifier", re.compile(r"""\b(?:user(?:_?name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", ANY_CASE), 3, weak=True),
    Kind("key", "secret", re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"), 20, weak=True),
]
BASE = [k.name for k in KINDS if not k.weak]
_OPAQUE = [re.compile(c) for c in ("[0-9]", "[A-Z]", "[a-z]")]
_BLANK_LINE = re.compile(r"\n[\x20\t\r]*\n")
PARTS = "parts array<struct<kind:string,role:string,weak:boolean,start:long,end:long,scope:long>>"


def credential_parts(text: str | None) -> list[dict]:
    """Certain and possible parts of credentials in a text, by start; a possible part never overlaps a part found before it."""
    text, found = text or "", []
    for kind in KINDS:
        taken = sorted((p["start"], p["end"]) for p in found) if kind.weak else []
        for start, end in kind.spans(text):
            if kind.name == "key" and not all(c.search(text, start, end) for c in _OPAQUE):
                continue
            before = bisect(taken, (end,)) - 1
            if before >= 0 and taken[before][1] > start:
                continue
            found.append({"kind": kind.name, "role": kind.role, "weak": kind.weak, "start": start, "end": end, "scope": 0})
    if any(p["weak"] for p in found):
        breaks = [m.start() for m in _BLANK_LINE.finditer(text)]
        for p in found:
            p["scope"] = bisect(breaks, p["start"])
    return sorted(found, key=lambda p: p["start"])


def near(a: DataFrame, b: DataFrame, reach: int) -> DataFrame:
    """Join the intervals [start, end) of two tables that lie in the same doc and scope and at most ``reach`` apart.

    Both sides are dealt into cells as wide as the reach, so a document full of
    intervals compares neighbours only.  Returns the columns of both sides, with
    start and end of the stretch that holds both intervals.
    """
    a = a.withColumn("first_a", F.floor((F.col("start") - reach) / reach))
    a = a.withColumn("cell", F.explode(F.sequence("first_a", F.floor((F.col("end") + reach) / reach))))
    b = b.withColumnsRenamed({"start": "start_b", "end": "end_b"}).withColumn("first_b", F.floor(F.col("start_b") / reach))
    b = b.withColumn("cell", F.explode(F.sequence("first_b", F.floor(F.col("end_b") / reach))))
    met = a.join(b, ["doc", "scope", "cell"]).where(
        (F.col("cell") == F.greatest("first_a", "first_b")) & (F.col("start_b") - F.col("end") <= reach) & (F.col("start") - F.col("end_b") <= reach)
    )
    met = met.withColumn("start", F.least("start", "start_b")).withColumn("end", F.greatest("end", "end_b"))
    return met.drop("cell", "first_a", "first_b", "start_b", "end_b")


def linked_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """Certain secrets of each document and the weak candidates that complement each other: doc_id, parts.

    Parts are listed by start and counted in code points.  Null and empty texts
    have none.  Every row gives one row, whether its doc_id is null, repeated or
    not; other columns are ignored.
    """
    found = saved(map_texts(documents(docs), PARTS, lambda texts: (None, (list(map(credential_parts, texts)),))).withColumn("doc", F.monotonically_increasing_id()))
    part = found.where(F.exists("parts", lambda p: p["weak"])).select("doc", F.posexplode("parts").alias("place", "part"))

    def role(name: str, prefix: str) -> DataFrame:
        columns = ["doc", "part.scope", "part.start", "part.end", F.col("place").alias(f"{prefix}_place"), F.col("part.weak").alias(f"{prefix}_weak")]
        return part.where(F.col("part.role") == name).select(*columns)

    pairs = near(role("identifier", "login"), role("secret", "secret"), reach)
    complete = near(pairs, role("address", "address"), reach)
    places = lambda df, *names: df.select("doc", F.explode(F.array(*names)).alias("place"))
    linked = places(pairs.where("not (login_weak and secret_weak)"), "login_place", "secret_place").unionByName(places(complete, "login_place", "secret_place", "address_place"))
    linked = linked.groupBy("doc").agg(F.collect_set("place").alias("linked"))
    reported = F.filter("parts", lambda p, i: ~p["weak"] | F.coalesce(F.array_contains("linked", i), F.lit(False)))
    return found.join(linked, "doc", "left").select("doc_id", reported.alias("parts"))


def _listed(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["kind"], p["start"].cast("string"), p["end"].cast("string"))), ",")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each certain kind, a digest of these, and all spans."""
    found = linked_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    of = lambda *kinds: F.filter("parts", lambda p: p["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(_listed(of(*BASE)), 256).alias("base_sha256"), _listed(F.col("parts")).alias("spans"))
