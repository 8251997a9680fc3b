"""Find secrets in text, linking the parts of multipart credentials.

Assignments to secret-like names, access key ids and long hexadecimal runs
are reported wherever they occur. Other parts are weak evidence: a bare
40-character key, a login name or a service address is ordinary text unless
it stands next to its counterpart. Those are reported only when an interval
join finds a complementary part, at least one of the two a secret, within
``REACH`` code points.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.staging import stage

REACH = 200
STRONG = ("assign", "access", "hex")
WEAK = ("key", "login", "endpoint")
ROLE = {"assign": "secret", "hex": "secret", "key": "secret", "access": "identity", "login": "identity",
        "endpoint": "endpoint"}

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KEY = re.compile(r"(?<![A-Za-z0-9/+=])(?=[^A-Z]{0,39}[A-Z])(?=[^a-z]{0,39}[a-z])(?=[^0-9]{0,39}[0-9])"
                 r"[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])")
LOGIN = re.compile(r"""\b(?:user(?:_?name)?|login|client_id|account_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
                   re.IGNORECASE | re.ASCII)
ENDPOINT = re.compile(r"""\b(?:https?|ftp|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|redis|amqps?|s3)://[^\s"'<>,;]+""",
                      re.ASCII)


def find_parts(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every part; weak ones that overlap a strong one are left out."""
    strong = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    strong += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    strong += [("hex", *m.span()) for m in HEX.finditer(text)]
    weak = [(kind, *m.span()) for kind, pattern in zip(WEAK, (KEY, LOGIN, ENDPOINT)) for m in pattern.finditer(text)]
    if weak and strong:
        covered = sorted((a, b) for _, a, b in strong)
        starts, ends = [a for a, _ in covered], list(accumulate((b for _, b in covered), max))
        weak = [p for p in weak if not _overlaps(starts, ends, p[1], p[2])]
    return strong + weak


def _overlaps(starts: list[int], ends: list[int], start: int, end: int) -> bool:
    """Whether any span overlaps start to end; ``ends`` holds the largest end so far for each start."""
    at = bisect_left(starts, end)
    return at > 0 and ends[at - 1] > start


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        found = [[{"kind": k, "start": a, "end": b} for k, a, b in find_parts(t.as_py() or "")]
                 for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "parts"])


def _role(kind: Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in ROLE.items() for x in pair])[kind]


def _cell(position: Column) -> Column:
    return F.floor(position / REACH)


def _linked(found: DataFrame) -> DataFrame:
    """Weak parts with a complementary part within reach, as one array per row."""
    parts = found.select("row", F.explode("parts").alias("p")).select("row", "p", _role(F.col("p.kind")).alias("role"))
    weak = parts.where(F.col("p.kind").isin(*WEAK)).select(
        "row", "p", "role", F.explode(F.sequence(_cell(F.col("p.start") - REACH), _cell(F.col("p.end") + REACH))).alias("cell"))
    other = parts.select(F.col("row").alias("other_row"), F.col("p").alias("q"), F.col("role").alias("other_role"),
                         F.explode(F.array_distinct(F.array(_cell(F.col("p.start")), _cell(F.col("p.end"))))).alias("at"))
    near = (F.col("q.start") <= F.col("p.end") + REACH) & (F.col("q.end") >= F.col("p.start") - REACH)
    fits = (F.col("role") != F.col("other_role")) & ((F.col("role") == "secret") | (F.col("other_role") == "secret"))
    return (weak.join(other, (F.col("row") == F.col("other_row")) & (F.col("cell") == F.col("at")) & near & fits,
                      "left_semi").groupBy("row").agg(F.collect_set("p").alias("linked")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The spans of secrets in every text.

    Returns one row per input row: id_col and spans, an array of (kind, start,
    end) in code points, end exclusive, sorted by start and then by kind in
    the order strong, weak. Null and empty texts have no spans. Rows with
    equal or null ids are searched one by one.
    """
    numbered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = numbered.schema["id"].dataType.simpleString()
    found = stage(numbered.mapInArrow(_parts, f"id {id_type}, parts array<struct<kind:string,start:long,end:long>>")
                  .withColumn("row", F.monotonically_increasing_id()), "secret-parts")
    order = F.create_map(*[F.lit(x) for k, kind in enumerate(STRONG + WEAK) for x in (kind, k)])
    strong = F.filter("parts", lambda p: p["kind"].isin(*STRONG))
    every = F.concat(strong, F.coalesce("linked", F.array().cast("array<struct<kind:string,start:long,end:long>>")))
    keyed = F.array_sort(F.transform(every, lambda p: F.struct(p["start"].alias("start"), order[p["kind"]].alias("o"),
                                                               p["end"].alias("end"), p["kind"].alias("kind"))))
    spans = F.transform(keyed, lambda p: F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    return found.join(_linked(found), "row", "left").select(F.col("id").alias(id_col), spans.alias("spans"))
