"""Personal data: fixed formats, and identifiers found through the company they keep.

E-mail, IPv4, payment card and phone numbers have formats that can be checked.
Other identifiers (keys, passwords, account numbers) do not, but they stand in
similar places.  So the entities with a checked format serve as seeds:

1. every string with enough digits is a candidate; its *patterns* are the word
   before it, the word after it, the name it is assigned to and its shape;
2. patterns and candidates form a graph, in which a pattern is as reliable as
   the strings it stands with, and a string as its most reliable pattern;
3. when no more patterns become reliable, those tell which candidates are kept.

The rounds are joins and aggregates over the graph, which has a few rows for
each string with digits, not for each word.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import slices
from strata.llm.store import schema as schema_of
from strata.llm.store import settled

KINDS = ("email", "ip", "card", "phone")
FOUND = "id"
MIN_DIGITS = 4
MIN_SUPPORT = 3.0
MIN_CONFIDENCE = 0.1

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number never starts inside a run of digits: a match that could would have started at the head of the run.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
CANDIDATE = re.compile(r"[A-Za-z0-9_-]+")
BEFORE = re.compile(r"([^\W\d_]+)[^\w\n]*\Z")
AFTER = re.compile(r"[^\w\n]*([^\W\d_]+)")
ASSIGNED = re.compile(r"([A-Za-z_]+) ?[=:] ?[\"']?\Z")

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def formatted(text: str) -> list[Span]:
    """Kind, start and end of all entities with a checked format: leftmost matches, which do not overlap within a kind."""
    spans: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            spans.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    if DIGITS.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split("."))]
        spans += [("card", *m.span()) for m in CARD.finditer(text)
                  if 13 <= len(digits := re.sub("[ -]", "", m.group())) <= 19 and _luhn(digits)]
        spans += [("phone", *m.span()) for m in PHONE.finditer(text)
                  if 9 <= sum(map(str.isdecimal, m.group())) <= 15]
    return spans


def _patterns(text: str, start: int, end: int) -> list[str]:
    near = text[max(0, start - 60):start]
    found = [f"{name}:{m[1].lower()}" for name, m in (("before", BEFORE.search(near)), ("after", AFTER.match(text, end, end + 60)),
                                                      ("assigned", ASSIGNED.search(near))) if m]
    value = text[start:end]
    kinds = "".join(k for k, part in (("A", "[A-Z]"), ("a", "[a-z]"), ("9", "[0-9]"), ("-", "[^A-Za-z0-9]")) if re.search(part, value))
    return [*found, f"shape:{kinds}{len(value)}"]


def _candidates(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Strings of letters, digits, _ and - with enough digits, outside all formatted entities."""
    taken = sorted((a, b) for _, a, b in spans)
    end = k = 0
    digit = DIGITS.search(text)
    while digit:
        start = digit.start()
        while start > end and CANDIDATE.match(text[start - 1]):
            start -= 1
        end = CANDIDATE.match(text, start).end()
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        free = k == len(taken) or taken[k][0] >= end
        if free and sum(map(str.isdecimal, text[start:end])) >= MIN_DIGITS:
            yield start, end
        digit = DIGITS.search(text, end)


def scanned(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document, its formatted ``spans`` and ``mentions``: seeds and candidates with their patterns."""
    schema = schema_of(docs, [F.col(id_col).alias("doc")], "spans array<struct<kind: string, start: int, end: int>>, "
                       "mentions array<struct<seed: boolean, start: int, end: int, value: string, patterns: array<string>>>")

    def mention(text, seed, start, end):
        value = hashlib.sha256(text[start:end].encode()).hexdigest()  # no need to spread the data itself
        return {"seed": seed, "start": start, "end": end, "value": value, "patterns": _patterns(text, start, end)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {n: schema[n].dataType for n in ("spans", "mentions")}
        from pyspark.sql.pandas.types import to_arrow_type

        types = {n: to_arrow_type(k) for n, k in kinds.items()}
        for batch in slices(batches, text):
            spans, mentions = [], []
            for value in batch[text].to_pylist():
                own = formatted(value or "")
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in own])
                mentions.append([mention(value, True, a, b) for _, a, b in own]
                                + [mention(value, False, a, b) for a, b in _candidates(value or "", own)])
            yield pa.RecordBatch.from_arrays(
                [batch[id_col], pa.array(spans, types["spans"]), pa.array(mentions, types["mentions"])], schema.names)

    return docs.select(id_col, text).mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id())


def reliable_patterns(mentions: DataFrame, min_support: float = MIN_SUPPORT,
                      min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``pattern`` and ``confidence`` of the patterns that stand with identifiers often enough.

    ``mentions`` has ``value``, ``seed`` and ``patterns``.  Seeds count 1,
    other strings as much as their most reliable pattern.  The confidence of a
    pattern is the mean over its distinct strings; one with less than
    ``min_support`` in sum counts nothing.  The rounds end when no pattern is added.
    """
    edges = settled(mentions.select("value", "seed", F.explode("patterns").alias("pattern"))
                    .groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "pattern-edges")
    scores, count = None, -1
    while scores is None or scores.count() > count:  # scores only rise, so patterns only come
        count = -1 if scores is None else scores.count()
        known = edges.withColumn("score", F.col("seed").cast("double"))
        if scores is not None:
            best = settled(edges.join(scores, "pattern").groupBy("value").agg(F.max("confidence").alias("best")), "strings")
            known = edges.join(best, "value", "left").withColumn(
                "score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0))))
        scores = settled(known.groupBy("pattern").agg(F.sum("score").alias("support"), F.avg("score").alias("confidence"))
                         .filter((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence)), "patterns")
    return scores.select("pattern", "confidence")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """Per document, ``base`` (formatted entities) and ``found`` (further identifiers), as arrays of (kind, start, end).

    Offsets count code points, the end is exclusive, both arrays are sorted by
    kind as in ``KINDS``, then start.  A null text has no entities.
    """
    scan = settled(scanned(docs, id_col, text), "entities")
    mentions = scan.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    patterns = reliable_patterns(mentions, **settings)
    new = (mentions.filter(~F.col("seed")).select("row", "start", "end", F.explode("patterns").alias("pattern"))
           .join(patterns, "pattern").groupBy("row")
           .agg(F.sort_array(F.collect_set(F.struct(F.lit(FOUND).alias("kind"), "start", "end"))).alias("found")))
    return scan.join(new, "row", "left").select(
        F.col("doc").alias(id_col), F.col("spans").alias("base"),
        F.coalesce("found", F.array().cast(scan.schema["spans"].dataType)).alias("found"))


def span_digest(entities: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per kind, a digest of the formatted entities, and all spans as ``kind:start:end``, joined by commas."""

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return entities.select(id_col, *map(count, KINDS), F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                           written(F.concat("base", "found")).alias("spans"), F.size("found").cast("long").alias("n_found"))
