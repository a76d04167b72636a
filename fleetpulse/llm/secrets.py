"""Secret scans over every version of every document, each distinct text scanned once.

Texts are addressed by their SHA-256. A ledger records which of these blobs have been
scanned with which version of the rules, and what was found. A run scans only blobs that
the ledger lacks for the current rules, adds them to it, and joins the findings back to all
rows that hold the blob. Copies, unchanged versions and earlier runs cost no second scan.
Only built-in Spark expressions are used.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.session import new_work_folder


@dataclass(frozen=True)
class Kind:
    """A kind of secret: a pattern, and how long a match, or one of its groups, must be."""

    name: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Kind("access", r"AKIA[A-Z0-9]+", 20),
    # Shorter runs can't pass, so looking for long ones finds the same spans.
    Kind("hex", r"[0-9a-f]{24,}"),
)
#: The first line of a private key; its last one has END for BEGIN.
KEY_LINE = r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
#: What may stand between the lines of a key, also in source code, where line breaks are written as escapes.
KEY_GAP = r"""(?:[\s"'+,>#*|]|\\+[nrt])"""
#: A key runs to its last line or, if that is missing, as far as there are headers and base64 lines; only the last may be short.
PRIVATE_KEY = (
    KEY_LINE + r"(?:[^-]*+(?:-(?!----)[^-]*+)*+" + KEY_LINE.replace("BEGIN", "END")
    + rf"|(?:{KEY_GAP}*+(?:(?:Proc-Type|DEK-Info|Version|Comment):[^\r\n\\]*+|[A-Za-z0-9+/=]{{16,}}+))++"
    + rf"(?:{KEY_GAP}++[A-Za-z0-9+/]{{1,15}}+={{0,2}}+(?=[\x20\t]*+(?:[\r\n\\\"']|\Z)))?+|)")
#: Credentials with a fixed shape, as their issuers document them.
KINDS = BASE_KINDS + (
    Kind("private_key", PRIVATE_KEY),
    Kind("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_-]{20,}"),
    Kind("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Kind("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Kind("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Kind("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Kind("url_password", r"://[^\x00-\x20/:@]{1,100}:[^\x00-\x20/:@]{1,100}@"),
)

SCANS = "blob string, rules string"
FINDINGS = "blob string, rules string, kind int, start long, end long"


def rules_version(kinds: tuple[Kind, ...]) -> str:
    """Changes whenever a rule does, so that old scans no longer count."""
    return hashlib.sha256(repr(kinds).encode()).hexdigest()[:16]


def blob_address(text: Column) -> Column:
    """A text's SHA-256; null counts as the empty text."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def _matches(kind: Kind, number: int) -> Column:
    """Per match of a kind: the characters since the match before, its length and its tested length.

    Splitting at the pattern gives the texts between the matches, so places follow from lengths.
    """
    text, pattern = F.col("text"), F.lit(kind.pattern)
    lengths = lambda found: F.transform(found, F.char_length)
    columns = [F.split(text, kind.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
               F.regexp_extract_all(text, pattern, F.lit(kind.group))]
    zipped = F.arrays_zip(*(lengths(column).alias(name) for column, name in zip(columns, ("gap", "size", "tested"))))
    each = F.transform(zipped, lambda m, at: F.struct(
        F.lit(number).alias("kind"), at.alias("at"), m.gap.alias("gap"), m.size.alias("size"), m.tested.alias("tested")))
    return F.when(text.rlike(kind.pattern), each)


def scan(blobs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Finds the secrets in ``blob, text`` rows: blob, kind (index into ``kinds``), start, end.

    Matches of a kind are leftmost and don't overlap. Places are code points, the end exclusive.
    """
    found = blobs.select("blob", F.explode(F.array(*(_matches(kind, n) for n, kind in enumerate(kinds)))).alias("of_kind"))
    each = found.where("of_kind is not null").select("blob", F.inline("of_kind")).where("size is not null")
    least = F.element_at(F.array(*(F.lit(kind.least) for kind in kinds)), F.col("kind") + 1)
    end = "sum(gap + size) over (partition by blob, kind order by at)"
    return (each.withColumn("end", F.expr(end)).where(F.col("tested") >= least)
            .select("blob", "kind", (F.col("end") - F.col("size")).alias("start"), "end"))


class BlobLedger:
    """What has been scanned and found, in two append-only tables under ``folder``.

    Findings are written before the scans that vouch for them: a run that stops between
    the two scans its blobs again, and repeated findings are read once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        for name, schema in (("findings", FINDINGS), ("scans", SCANS)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.folder}/{name}")

    def _read(self, name: str, schema: str, version: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}").where(F.col("rules") == version)

    def findings(self, kinds: tuple[Kind, ...]) -> DataFrame:
        return self._read("findings", FINDINGS, rules_version(kinds)).drop("rules").distinct()

    def update(self, texts: DataFrame, kinds: tuple[Kind, ...]) -> None:
        """Scans the distinct texts of ``blob, text`` rows that have no scan with these rules yet."""
        version = rules_version(kinds)
        seen = self._read("scans", SCANS, version).select("blob").distinct()
        # One copy of each text leaves every task, however often it occurs.
        unseen = texts.groupBy("blob").agg(F.first("text").alias("text")).join(seen, "blob", "left_anti")
        (scan(unseen, kinds).withColumn("rules", F.lit(version)).select("blob", "rules", "kind", "start", "end")
         .write.mode("append").parquet(f"{self.folder}/findings"))
        (texts.select("blob").distinct().join(seen, "blob", "left_anti").withColumn("rules", F.lit(version))
         .write.mode("append").parquet(f"{self.folder}/scans"))


def _span_list(spans: Column, kinds: tuple[Kind, ...]) -> Column:
    name = lambda number: F.element_at(F.array(*(F.lit(kind.name) for kind in kinds)), number + 1)
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", name(s.kind), s.start.cast("string"), s.end.cast("string"))))


def find_secrets(docs: DataFrame, ledger_folder: str | None = None, kinds: tuple[Kind, ...] = KINDS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lists the secrets of every row of ``docs``, which may hold many versions of a document.

    Returns ``doc_id``, ``blob`` (the text's address) and ``spans``, an array of structs
    (start, kind, end) sorted by place and kind, empty if there are none. ``kind`` is an index
    into ``kinds``. Null texts count as empty. Without ``ledger_folder`` the run starts a new ledger.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("blob", blob_address(F.col("text")))
    ledger = BlobLedger(spark, ledger_folder or new_work_folder(spark, "secret-ledger"))
    ledger.update(texts.select("blob", "text"), kinds)
    spans = ledger.findings(kinds).groupBy("blob").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return texts.select("doc_id", "blob").join(spans, "blob", "left").select("doc_id", "blob", F.coalesce("spans", none).alias("spans"))


def secret_report(docs: DataFrame, ledger_folder: str | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per base kind, a digest of the base spans and the list of all spans, per row of ``docs``.

    Spans are written ``kind:start:end``, by start and then kind, joined with commas.
    """
    found = find_secrets(docs, ledger_folder, KINDS, id_col, text_col)
    base = F.filter("spans", lambda s: s.kind < len(BASE_KINDS))
    counts = [F.size(F.expr(f"filter(spans, s -> s.kind = {n})")).cast("long").alias(f"n_{kind.name}")
              for n, kind in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(_span_list(base, KINDS), 256).alias("base_sha256"),
                        _span_list(F.col("spans"), KINDS).alias("spans"))


def redact_secrets(docs: DataFrame, ledger_folder: str | None = None, text_col: str = "text",
                   mark: str = "[secret]") -> DataFrame:
    """Replaces every secret in ``docs`` by ``mark``; texts without secrets and all other columns stay.

    All spans that a scan reports are blanked whole; those that overlap or touch get one mark. The
    ledger tells which texts hold secrets, so only those are rewritten.
    """
    spark = docs.sparkSession
    texts = docs.select(blob_address(F.col(text_col)).alias("blob"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ledger = BlobLedger(spark, ledger_folder or new_work_folder(spark, "secret-ledger"))
    ledger.update(texts, KINDS)
    rows = docs.select(F.struct("*").alias("row"), blob_address(F.col(text_col)).alias("blob"))
    joined = rows.join(_kept_parts(ledger.findings(KINDS)), "blob", "left")
    text = F.col("row").getField(text_col)
    part = lambda place: F.substr(text, (place.start + 1).cast("int"), (F.coalesce(place.end, F.char_length(text)) - place.start).cast("int"))
    rewritten = F.when(F.col("kept").isNull(), text).otherwise(F.array_join(F.transform("kept", part), mark)).alias(text_col)
    return joined.select(*(rewritten if name == text_col else F.col("row").getField(name).alias(name) for name in docs.columns))


def _kept_parts(findings: DataFrame) -> DataFrame:
    """Per blob with a secret, what lies before, between and after its secrets; the last part has no end."""
    in_order = Window.partitionBy("blob").orderBy("start", "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # A part ends where a span starts beyond all spans before it, and the next starts where those reach.
    gaps = (findings.select("blob", "start", "end", reach.alias("reach")).where("reach is null or start > reach")
            .select("blob", F.coalesce("reach", F.lit(0)).alias("start"), F.col("start").alias("end")))
    rest = findings.groupBy("blob").agg(F.max("end").alias("start")).withColumn("end", F.lit(None).cast("long"))
    return gaps.unionByName(rest).groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("kept"))
