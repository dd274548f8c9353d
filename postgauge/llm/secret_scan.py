"""Finding credentials in documents, and telling live ones from examples by who holds them.

Candidate values are counted over the whole corpus: a value found with many owners is an example that
people copy, one found with few looks like a live credential. Everything is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postgauge.llm.frames import broadcast_small
from postgauge.session import cut_lineage
from postgauge.tables import read_table

#: Kinds that always count, with their pattern, the group that holds the value, and its least length.
BASE = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}+", 0, 24),
}
#: A long mixed string without a name beside it; it counts only if few owners hold it.
BARE = {"bare": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+", 0, 24)}
KINDS = {**BASE, **BARE}
#: Where lower case, upper case and digits follow each other as they seldom do in words: a random string
#: has such a place at nearly every second character, names, titles and link paths at few.
SWITCH = "[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])"
#: A cheap test for texts that may hold any candidate.
MAY_HOLD = r"(?i:pass|secret|token|api_?key)|AKIA|[A-Za-z0-9+/_-]{24}"
MASK = "[secret]"


def _running_sum(values: Column) -> Column:
    """Sums of an array up to and including each place, by doubling steps."""
    steps = F.sequence(F.lit(0), F.greatest(F.ceil(F.log2(F.size(values) + 1)).cast("int"), F.lit(0)))
    return F.aggregate(
        steps,
        values.cast("array<long>"),
        lambda sums, k: F.zip_with(
            sums,
            F.slice(F.concat(F.array_repeat(F.lit(0).cast("long"), F.pow(F.lit(2), k).cast("int")), sums), F.lit(1), F.size(sums)),
            lambda a, b: a + b,
        ),
    )


def _spans(text: Column, kind: str) -> Column:
    """Array of the kind's spans in a text: leftmost matches that do not overlap, as code points."""
    pattern, group, least = KINDS[kind]
    found, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    gaps = F.split(text, pattern, -1)
    lengths = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, m: (F.length(gap) + F.length(m)).cast("long"))
    spans = F.zip_with(
        F.arrays_zip(_running_sum(lengths).alias("end"), found.alias("found")),
        values,
        lambda x, value: F.struct(
            F.lit(list(KINDS).index(kind)).alias("kind"),
            (x["end"] - F.length(x["found"])).alias("start"),
            x["end"].alias("end"),
            value.alias("value"),
        ),
    )
    long_enough = F.filter(spans, lambda s: F.length(s["value"]) >= least)
    if kind in BASE:
        return long_enough
    mixed = F.filter(long_enough, lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]"))
    return F.filter(mixed, lambda s: 4 * F.regexp_count(s["value"], F.lit(SWITCH)) >= F.length(s["value"]))


def find_candidates(docs: DataFrame) -> DataFrame:
    """A stored row per candidate span: the document's ``doc_id``, ``source`` and text hash, ``kind``,
    ``start``, ``end``, and the value's hash and length; the value itself is not stored."""
    rows = docs.where(F.col("text").rlike(MAY_HOLD)).select("doc_id", "source", "text", F.xxhash64("text").alias("text_hash"))
    each = rows.select("doc_id", "source", "text_hash", F.explode(F.concat(*[_spans(F.col("text"), k) for k in KINDS])).alias("span"))
    return cut_lineage(
        each.select(
            "doc_id",
            "source",
            "text_hash",
            "span.kind",
            "span.start",
            "span.end",
            F.sha2(F.col("span.value").cast("binary"), 256).alias("value_hash"),
            F.length("span.value").alias("value_length"),
        )
    )


def ownership(candidates: DataFrame) -> DataFrame:
    """``value_hash, owners, repositories``: in how many sources and documents each value occurs.
    Counted in steps, so that a value found everywhere is first summed up per document and source."""
    documents = candidates.groupBy("value_hash", "source", "doc_id").agg(F.lit(1).alias("one"))
    owners = documents.groupBy("value_hash", "source").agg(F.count("*").alias("documents"))
    return owners.groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("documents").alias("repositories"))


def judged_spans(docs: DataFrame, copied_from: int = 3) -> DataFrame:
    """Candidates of ``docs`` with ``live``: whether fewer than ``copied_from`` owners hold the value.
    Spans of repeated rows appear once. A null source is an owner of its own."""
    candidates = find_candidates(docs)
    held = broadcast_small(cut_lineage(ownership(candidates).select(F.col("value_hash").alias("known"), "owners")))
    judged = candidates.join(held, F.col("value_hash") == F.col("known"))
    return judged.dropDuplicates(["doc_id", "text_hash", "kind", "start"]).withColumn("live", F.col("owners") < copied_from)


def _attach(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of ``docs`` (``row``, the struct of all its columns) with what was ``found`` in them."""
    found = broadcast_small(cut_lineage(found.withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})))
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("row.text") == F.col("found_hash")), "left")


def scan_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id, source, text``) the number of spans of each base kind, a digest of
    the base spans, and all spans as ``kind:start:end``, by start. Null texts hold nothing."""
    names = F.array(*map(F.lit, KINDS))
    label = F.concat_ws(":", F.get(names, F.col("kind")), "start", "end")
    spans = judged_spans(docs).where(F.col("live") | (F.col("kind") < len(BASE)))
    listed = F.sort_array(F.collect_list(F.struct("start", "kind", label.alias("label"))))
    counts = [F.count_if(F.col("kind") == k).alias(f"n_{name}") for k, name in enumerate(BASE)]
    found = spans.groupBy("doc_id", "text_hash").agg(listed.alias("spans"), *counts, F.count_if("live").alias("n_live"))
    rows = _attach(docs.select("doc_id", "text"), found)
    base = F.filter("spans", lambda s: s["kind"] < len(BASE))
    return rows.select(
        "row.doc_id",
        *[F.coalesce(f"n_{name}", F.lit(0)).alias(f"n_{name}") for name in BASE],
        F.sha2(F.coalesce(F.array_join(base["label"], ","), F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce(F.array_join(F.col("spans.label"), ","), F.lit("")).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
    )


def _masked(text: Column, places: Column) -> Column:
    """``text`` with a mask for each of the ``places`` (``start, end``, sorted); one for those that overlap."""
    begin = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("done"))

    def step(acc: Column, place: Column) -> Column:
        before = F.substring(text, (acc["done"] + 1).cast("int"), (place["start"] - acc["done"]).cast("int"))
        apart = place["start"] >= acc["done"]
        return F.struct(
            F.when(apart, F.concat(acc["text"], before, F.lit(MASK))).otherwise(acc["text"]).alias("text"),
            F.greatest(acc["done"], place["end"]).alias("done"),
        )

    return F.aggregate(places, begin, step, lambda acc: F.concat(acc["text"], F.substring(text, (acc["done"] + 1).cast("int"), F.length(text))))


def mask_live_secrets(docs: DataFrame) -> DataFrame:
    """``docs``, all columns and rows kept, with live-looking credentials masked where they were found in
    the text. Widely copied examples and all other text stay as they are."""
    spans = judged_spans(docs).where("live")
    places = F.sort_array(F.collect_set(F.struct((F.col("end") - F.col("value_length")).alias("start"), "end")))
    rows = _attach(docs, spans.groupBy("doc_id", "text_hash").agg(places.alias("places")))
    text = F.col("row.text")
    return rows.select(F.col("row").withField("text", F.coalesce(_masked(text, F.col("places")), text)).alias("row")).select("row.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document."""
    return scan_documents(read_table(spark, data_dir, "documents"))
