"""Finding secrets in every version of every text, scanning each content once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minutebars.llm.common import stored
from minutebars.session import work_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  A match counts if its group ``group`` (0: all of it)
    has at least ``least`` characters.  Raise ``version`` with every change."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# A private key runs from its BEGIN line to its END line, whatever breaks its lines.
# A sentence or another BEGIN line in between means that END is missing (or
# belongs to another key); then the header fields and the base64 runs are the key.
KEY_LINE = r"[A-Z ]{0,20}PRIVATE KEY-----"
KEY_TO_END = rf"(?:(?!-----|(?: \p{{L}}{{1,15}}){{3}} )[\s\S])*+-{{5,}}+END {KEY_LINE}"
KEY_BREAK = r"""(?:\\++[nrt]?+|[\s"'+,>#*|])*+"""
KEY_BODY = (rf"(?:(?:\s++[A-Za-z-]++:[^\r\n]*+)++(?={KEY_BREAK}[A-Za-z0-9+/]{{20}}))?+"
            rf"(?:{KEY_BREAK}(?:(?:Proc-Type|DEK-Info): ?[A-Za-z0-9,-]++|[A-Za-z0-9+/]{{20,}}+={{0,2}}+))*+"
            rf"(?:{KEY_BREAK}(?![A-Z]?[a-z]*+(?![A-Za-z0-9+/=]))[A-Za-z0-9+/]++={{0,2}}+)?+")  # a short last line, not a plain word

# Minimum lengths stand inside the patterns of runs that nothing can shorten.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", rf"-----BEGIN {KEY_LINE}(?:{KEY_TO_END}|{KEY_BODY})", version=2),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
PIECE = 4096  # characters of a text that are redacted at a time
SPAN = "struct<rule:string,start:bigint,end:bigint>"


def match_lengths(text: Column, rule: Rule, number: int) -> Column:
    """Per match of the rule, left to right: the lengths of the text before it (since
    the last match) and of the match, and whether it counts.  A last entry may hold
    the rest of the text."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, 0).alias("hit"),
                         F.regexp_extract_all(text, pattern, rule.group).alias("value"))
    lengths = F.transform(parts, lambda p: F.struct(
        F.lit(number).alias("rule"), F.length(p["gap"]).cast("long").alias("gap"), F.coalesce(F.length(p["hit"]), F.lit(0)).cast("long").alias("hit"),
        F.coalesce(F.length(p["value"]) >= rule.least, F.lit(False)).alias("counts")))
    return F.when(text.rlike(rule.pattern), lengths)


def scanned_texts(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``blob``, ``scanned`` and ``findings`` of texts with the rules ``todo``.

    Matches become rows, and running sums of their lengths give the positions, so
    the work grows with the number of matches.
    """
    found = [F.coalesce(F.when(F.array_contains("todo", r.key), match_lengths(F.col("text"), r, i)), F.array()) for i, r in enumerate(rules)]
    matches = texts.select("blob", "todo", F.posexplode_outer(F.concat(*found)).alias("at", "m")).repartition("blob")
    so_far = Window.partitionBy("blob", "m.rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = matches.withColumn("end", F.sum(F.col("m.gap") + F.col("m.hit")).over(so_far))
    key = F.element_at(F.array(*[F.lit(r.key) for r in rules]), F.col("m.rule") + 1)
    span = F.when(F.col("m.counts"), F.struct(key.alias("rule"), (F.col("end") - F.col("m.hit")).alias("start"), F.col("end").alias("end")))
    return placed.groupBy("blob").agg(F.first("todo").alias("scanned"), F.collect_list(span).cast(f"array<{SPAN}>").alias("findings"))


def scan_versions(versions: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES,
                  path_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every row of ``versions``: a path (any type) and its text.

    ``ledger`` names a folder that remembers which contents were scanned with
    which rule versions, and what was found.  Only pairs that it lacks are
    scanned, each content once however many paths hold it; then the findings
    are joined back to all rows.  Without a ledger a fresh one is used.  A run
    that stops before its end leaves the ledger as it was.

    Returns the path column, ``blob`` (SHA-256 of the text) and ``findings``:
    an array of kind, start and end, by start and then by the order of
    ``rules``.  Null texts count as empty; repeated rows each get a result.
    """
    spark = versions.sparkSession
    ledger = ledger or work_dir(spark, "ledger") + "/blobs"
    keys = F.array(*[F.lit(r.key) for r in rules])
    schema = T._parse_datatype_string(f"blob string, scanned array<string>, findings array<{SPAN}>")
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger)

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = versions.select(F.col(path_col).alias("path"), F.sha2(text, 256).alias("blob"), text.alias("text"))
    rows = stored(texts.select("path", "blob"), "versions")
    known = spark.read.schema(schema).parquet(ledger)
    done = known.groupBy("blob").agg(F.flatten(F.collect_list("scanned")).alias("done"))
    holders = rows.groupBy("blob").agg(F.min(F.struct("path")).alias("holder")).join(done, "blob", "left")
    todo = F.array_except(keys, F.coalesce("done", F.array().cast("array<string>")))
    unseen = holders.select("blob", "holder", todo.alias("todo")).where(F.size("todo") > 0)

    # One holder's text stands for the content; a struct also matches a null path.
    held = texts.select(F.struct("path").alias("holder"), "blob", "text")
    scan = held.join(unseen.hint("shuffle_hash"), ["blob", "holder"])
    scanned_texts(scan, rules).write.mode("append").parquet(ledger)

    # Rows that repeat a path and its text are scanned together: count spans once.
    order = F.array_position(keys, F.col("f.rule"))
    hits = spark.read.schema(schema).parquet(ledger).select("blob", F.explode("findings").alias("f"))
    hits = hits.where(order > 0).groupBy("blob").agg(F.array_sort(F.collect_set(F.struct(
        F.col("f.start").alias("start"), order.alias("order"), F.col("f.end").alias("end"),
        F.substring_index("f.rule", "@", 1).alias("kind")))).alias("findings"))
    findings = F.transform("findings", lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return rows.join(hits, "blob", "left").select(
        F.col("path").alias(path_col), "blob", F.coalesce(findings, none).alias("findings"))


def redacted(rows: DataFrame, text_col: str, findings_col: str, mark: str = "[SECRET]") -> DataFrame:
    """``rows`` with ``mark`` in place of every finding, or run of overlapping ones.

    Texts with findings are cut into short pieces, each with its own findings, and
    put together again; so a text may hold any number of them.  Rows without
    findings stay as they are.
    """
    rows = stored(rows.withColumn("row number", F.monotonically_increasing_id()), "texts-to-redact")
    some = F.coalesce(F.size(findings_col) > 0, F.lit(False))
    hit = rows.where(some)
    pieces = hit.select("row number", F.posexplode(F.regexp_extract_all(text_col, F.lit(rf"(?s).{{1,{PIECE}}}"), F.lit(0))).alias("piece", "text of piece"))

    span = hit.select("row number", F.explode(findings_col).alias("f")).select(
        "row number", "f.start", "f.end", F.explode(F.sequence(F.expr(f"f.start div {PIECE}"), F.expr(f"(f.end - 1) div {PIECE}"))).alias("piece"))
    first = F.col("piece") * PIECE
    # At equal starts, findings that go on from the piece before come first: their mark stands there.
    inside = F.struct(F.greatest(F.col("start") - first, F.lit(0)).alias("start"), (F.col("start") >= first).alias("opens"), (F.col("end") - first).alias("end"))
    spans = span.groupBy("row number", F.col("piece").cast("int").alias("piece")).agg(F.array_sort(F.collect_list(inside)).alias("spans"))

    text = F.col("text of piece")
    cut = lambda start, length: F.substring(text, (start + 1).cast("int"), length.cast("int"))

    def step(acc: Column, f: Column) -> Column:
        new = F.concat(acc["out"], cut(acc["at"], F.greatest(f["start"] - acc["at"], F.lit(0))),
                       F.when(f["opens"] & (f["start"] >= acc["at"]), F.lit(mark)).otherwise(F.lit("")))
        return F.struct(F.greatest(acc["at"], f["end"]).alias("at"), new.alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("spans", start, step, lambda acc: F.concat(acc["out"], cut(acc["at"], F.lit(PIECE))))
    parts = pieces.join(spans, ["row number", "piece"], "left").select(
        "row number", F.struct("piece", F.when(F.col("spans").isNull(), text).otherwise(clean).alias("text")).alias("p"))
    whole = parts.groupBy("row number").agg(F.array_join(F.transform(F.array_sort(F.collect_list("p")), lambda p: p["text"]), "").alias("redacted text"))
    done = hit.join(whole, "row number").withColumn(text_col, F.col("redacted text")).drop("redacted text")
    return rows.where(~some).unionByName(done).drop("row number")
