"""Scan every version of every file for secrets, each content once.

Versions are known by the SHA-256 of their text.  A ledger, a folder of Parquet
files, records which rules, by name and version, have seen which content and what
they found.  A scan reads only contents that some present rule hasn't seen yet,
applies only those rules, appends to the ledger, and joins the findings back to
every path and version with that content.  A changed rule gets a new version
number, and the next scan applies that rule alone to the old contents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import scratch_path


@dataclass(frozen=True)
class Rule:
    """A pattern of one kind of secret; group ``part`` of a match has ``length`` characters or more."""

    name: str
    version: int
    pattern: str
    part: int = 0
    length: int = 0
    flags: int = re.ASCII

    @property
    def key(self) -> str:
        return f"{self.name}:{self.version}"


RULES = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
         2, 8, re.ASCII | re.IGNORECASE),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("github", 1, r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

LEDGER = "blob string, rules array<string>, findings array<struct<rule:string,start:int,end:int>>"


def scan_text(text: str, rules: list[Rule]) -> list[dict]:
    """What the rules find in a text: code points from ``start`` up to ``end``, by start, then rule."""
    found = []
    for place, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text, rule.flags):
            if len(m[rule.part]) >= rule.length:
                found.append((m.start(), place, {"rule": rule.key, "start": m.start(), "end": m.end()}))
    return [x for _, _, x in sorted(found, key=lambda x: x[:2])]


def scan_versions(
    versions: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES, keep: tuple[str, ...] = ("path",)
) -> DataFrame:
    """The columns ``keep`` of every version, with its ``blob`` and ``findings``.

    ``versions`` needs ``text`` and the columns ``keep``.  A null text counts as
    empty.  Findings are ordered by start, then rule.  ``ledger`` is the folder of
    an earlier scan's ledger, or of a new one; without it, a new one is made in the
    checkpoint folder.  Every row gives a row, repeated ones too.
    """
    spark = versions.sparkSession
    ledger = ledger or scratch_path(spark, "secret-ledger")
    by_key = {rule.key: rule for rule in rules}
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    seen = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(
        F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen")
    )
    whole = F.coalesce("text", F.lit(""))
    hashed = versions.select(F.struct(*keep).alias("row"), F.sha2(whole, 256).alias("blob"), whole.alias("text"))
    listed = hashed.drop("text").checkpoint()
    unseen = F.array_except(F.lit(list(by_key)), F.coalesce("seen", F.array().cast("array<string>")))
    todo = (
        listed.groupBy("blob").agg(F.min(F.xxhash64("row")).alias("copy")).join(seen, "blob", "left")
        .select("blob", "copy", unseen.alias("rules")).where(F.size("rules") > 0)
    )
    # One copy of each content goes to its task; the small side of the join is the one held in memory.
    copies = hashed.select("blob", F.xxhash64("row").alias("copy"), "text")
    new = copies.join(todo.hint("shuffle_hash"), ["blob", "copy"]).select("blob", "rules", "text")

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [
                scan_text(text.as_py(), [by_key[k] for k in keys.as_py()])
                for keys, text in zip(batch.column("rules"), batch.column("text"), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob"), batch.column("rules"), pa.array(found, kind)], ["blob", "rules", "findings"]
            )

    new.mapInArrow(scanned, LEDGER).dropDuplicates(["blob"]).write.mode("append").parquet(ledger)
    present = F.array(*[F.lit(key) for key in by_key])
    ordered = F.struct("x.start", F.array_position(present, F.col("x.rule")).alias("place"), "x.end", "x.rule")
    known = (
        spark.read.schema(LEDGER).parquet(ledger)
        .select("blob", F.explode("findings").alias("x"))
        .where(F.col("x.rule").isin(list(by_key)))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set(ordered)).alias("found"))
    )
    name = lambda x: F.substring_index(x["rule"], ":", 1).alias("rule")
    findings = F.transform("found", lambda x: F.struct(name(x), x["start"].alias("start"), x["end"].alias("end")))
    none = F.array().cast("array<struct<rule:string,start:int,end:int>>")
    return listed.join(known, "blob", "left").select("row.*", "blob", F.coalesce(findings, none).alias("findings"))
