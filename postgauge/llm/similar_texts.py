"""Groups of texts that share most of their word shingles: an exact Jaccard self-join.

Texts with equal shingle sets form a class, and classes are compared instead of texts. The range of
shingle hashes is cut into parts, and each part opens one global order of the shingles: it comes first,
the parts after it follow in a circle. There are more parts than shingles in which linked sets can
differ, so under one of these orders at least both sets begin with the same whole part. Candidates
must share such a beginning, and their sketches must not differ in more bits than linked sets can; whole
sets are compared last. A class is first compared with the one class it seems to be closest to, which
connects most groups at once, and then only with candidates that it is not yet connected with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postgauge.llm.frames import broadcast_small
from postgauge.llm.shingles import mix, shingle_sets
from postgauge.session import cut_lineage
from postgauge.tables import read_table

#: Parts beyond those that linked sets need, as a share of the shingles they may differ in. More of them let
#: each set leave out more of its most frequent parts: passages that many texts quote.
SPARE = 0.1


def _needed(n, percent: int):
    """The least overlap of a set of ``n`` with any linked set."""
    return (n * percent + 99) // 100


def _class_of(shingles: np.ndarray) -> int:
    """A 64-bit name of a shingle set, the same for equal sets."""
    folded = np.append(mix(shingles, 9).sum(dtype=np.uint64), np.uint64(len(shingles)))
    return int(mix(mix(folded, 4).sum(keepdims=True, dtype=np.uint64)).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """About as many bits as there are shingles, up to 4096, as 64-bit numbers; a bit is set if an odd number of
    shingles fall on it. Two sketches of one length differ in no more bits than the sets do in shingles."""
    bits = 64 << min(6, max(1, (len(shingles) // 64).bit_length()))
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def _measured(text: Column, width: int) -> Column:
    """A struct of ``n_shingles``, ``class`` and ``sketch`` for each text; texts without words have 0 shingles."""

    @F.pandas_udf("n_shingles long, class long, sketch array<long>")
    def measure(texts: pd.Series) -> pd.DataFrame:
        found = [(len(s), _class_of(s), _sketch(s)) for s in shingle_sets(list(texts), width)]
        return pd.DataFrame(found, columns=["n_shingles", "class", "sketch"])

    # Marked so that a condition on the result does not make Spark hash every text twice.
    return measure.asNondeterministic()(text)


def text_classes(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, class, sketch`` for every row."""
    return docs.select("doc_id", _measured(F.col("text"), width).alias("found")).select("doc_id", "found.*")


def size_steps(percent: int, largest: int) -> np.ndarray:
    """Set sizes that end the size ranges, up to one range beyond ``largest``. Linked sets lie in the same
    range or in neighbouring ones."""
    steps = [1]
    while len(steps) < 3 or steps[-3] < largest:
        steps.append(max(steps[-1] + 1, steps[-1] * 100 // percent))
    return np.array(steps)


def _beginnings(shingles: np.ndarray, percent: int, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of a sorted set, and for each the number of parts of its kind that the set shares
    with any linked set at least, times four, plus the kind.

    A pair is compared by the parts of the larger set's size range, so each set is cut for its own range
    and for the next. Linked sets have all parts but ``differing`` in common, some of them empty. A set with
    too many empty parts gives its shortest sufficient prefix as well, which finds the others like it.
    """
    size, found, rules = len(shingles), [shingles[:0]], [np.empty(0, np.int32)]
    ratio = percent / 100
    empty = np.exp(-ratio * ratio * (1 + ratio) / (2 * (1 - ratio))) if percent < 100 else 0
    own = int(np.searchsorted(steps, size))
    for kind, k in enumerate((own, own + 1)):
        differing = 2 * int(steps[k]) * (100 - percent) // (100 + percent)
        if not differing:
            continue  # only equal sets can be linked
        parts = differing + int((2 * empty + SPARE) * differing) + 3
        place = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(place, prepend=np.uint64(parts)))
        sums = np.add.reduceat(mix(shingles, 5), starts)
        found.append(mix(sums + mix(place[starts], 6), k))
        common = len(starts) - differing
        rules.append(np.full(len(starts), 4 * max(1, common) + kind, np.int32))
        if common < 1:
            found.append(mix(shingles[: size - _needed(size, percent) + 1], k + 1000))
            rules.append(np.full(len(found[-1]), 4 + 2 + kind, np.int32))
    return np.concatenate(found), np.concatenate(rules)


def set_beginnings(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``class, part, rule``: the hashed parts of every set (see ``_beginnings``). A task gives a class once, however many copies of
    a text it reads."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        steps = size_steps(percent, 1000)
        for batch in batches:
            for a in range(0, len(batch), 1000):
                names, parts, rules = [], [np.empty(0, np.uint64)], [np.empty(0, np.int32)]
                for s in shingle_sets(batch.column(0)[a : a + 1000].to_pylist(), width):
                    if len(s) and (name := _class_of(s)) not in seen:
                        seen.add(name)
                        if len(s) > steps[-3]:
                            steps = size_steps(percent, len(s))
                        names.append(name)
                        for found, values in zip((parts, rules), _beginnings(s, percent, steps)):
                            found.append(values)
                columns = np.repeat(np.array(names, np.int64), [len(p) for p in parts[1:]]), np.concatenate(parts).view(np.int64), np.concatenate(rules)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["class", "part", "rule"])

    return docs.select("text").mapInArrow(cut, "class long, part long, rule int")


def shared_beginnings(beginnings: DataFrame) -> DataFrame:
    """``class, weight, parts``: of the parts that a class shares with others, the rarest, enough for any
    linked class to share one of them, and how many classes hold them in all. A class has a row for each
    kind of parts; classes with too few shared parts for a link drop out."""
    same = Window.partitionBy("part")
    held = beginnings.select("*", F.count("*").over(same).alias("holders"), F.min("class").over(same).alias("low"), F.max("class").over(same).alias("high"))
    # Several tasks may have read copies of one text: rows alone do not show that another class has a part.
    ranked = held.where("low < high").groupBy("class", "rule").agg(F.sort_array(F.collect_set(F.struct("holders", "part"))).alias("ranked"))
    kept = (F.size("ranked") - F.floor(F.col("rule") / 4) + 1).cast("int")
    rarest = ranked.where(kept > 0).select("class", F.slice("ranked", F.lit(1), kept).alias("rarest"))
    weight = F.aggregate("rarest", F.lit(0).cast("long"), lambda total, x: total + x["holders"])
    return rarest.select("class", weight.alias("weight"), F.col("rarest.part").alias("parts"))


def _closest(shared: DataFrame) -> DataFrame:
    """``a, b``: each class with one other. Every part has a most central class, whose parts are the most
    common; a class goes with the one that is central to most of its parts."""
    central = F.max(F.struct("weight", "class")).over(Window.partitionBy("part"))["class"]
    rows = shared.select("class", "weight", F.explode("parts").alias("part")).select("class", central.alias("hub"))
    best = rows.where("class != hub").groupBy("class", "hub").count().groupBy("class").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub"))
    return best.select(F.least("class", "hub").alias("a"), F.greatest("class", "hub").alias("b")).distinct()


def _may_link(percent: int) -> Column:
    """Whether sizes (``n, n_b``) and sketches (``sketch, sketch_b``, and ``half, half_b``, the same in half as many
    bits) allow a link."""

    def apart(a: str, b: str) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)

    size, size_b = F.size("sketch"), F.size("sketch_b")
    least = F.when(size == size_b, apart("sketch", "sketch_b")).when(size == 2 * size_b, apart("half", "sketch_b"))
    least = least.when(2 * size == size_b, apart("sketch", "half_b")).otherwise(0)
    near_size = F.least("n", "n_b") * 100 >= F.greatest("n", "n_b") * percent
    return near_size & (least * (100 + percent) <= (F.col("n") + F.col("n_b")) * (100 - percent))


def _candidates(shared: DataFrame, found: DataFrame, named: DataFrame, percent: int) -> DataFrame:
    """``a, b``: the pairs of classes that may be linked and that ``found`` (``node, component``) does not connect."""
    same = Window.partitionBy("part")
    known = shared.join(found, F.col("class") == F.col("node"), "left").select("class", F.coalesce("component", "class").alias("component"), F.explode("parts").alias("part"))
    mixed = known.select("*", F.min("component").over(same).alias("low"), F.max("component").over(same).alias("high")).where("low < high")
    parts = mixed.groupBy("class", "component").agg(F.collect_set("part").alias("parts"))
    middle = (F.size("sketch") / 2).cast("int")
    half = F.zip_with(F.slice("sketch", F.lit(1), middle), F.slice("sketch", middle + 1, middle), lambda x, y: x.bitwiseXOR(y))
    open_ = cut_lineage(parts.join(named.select("class", "n", "sketch", half.alias("half")), "class"))
    rows = open_.select("class", "component", "n", "sketch", "half", F.explode("parts").alias("part"))
    other = rows.select("part", *[F.col(c).alias(f"{c}_b") for c in rows.columns if c != "part"])
    pairs = rows.join(other, "part").where((F.col("class") < F.col("class_b")) & (F.col("component") != F.col("component_b")) & _may_link(percent))
    return pairs.select(F.col("class").alias("a"), F.col("class_b").alias("b")).distinct()


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets are linked. They must share a shingle of their prefixes under the rising and
    the falling order of hashes before they are compared as a whole."""
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    k, m = (len(s) - _needed(len(s), percent) + 1 for s in (a, b))
    for first, second in ((a[:k], b[:m]), (a[-k:], b[-m:])):
        if not len(np.intersect1d(first, second, assume_unique=True)):
            return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _links(pairs: DataFrame, docs: DataFrame, named: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (``a, b``) whose whole sets are linked."""

    @F.pandas_udf("boolean")
    def alike(first: pd.Series, second: pd.Series) -> pd.Series:
        sets = ((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(first, second))
        return pd.Series([_alike(a, b, percent) for a, b in sets], dtype=bool)

    both = pairs = cut_lineage(pairs)
    wholes = cut_lineage(_whole_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), named, width))
    for side in "ab":
        both = both.join(wholes.select(F.col("class").alias(f"class_{side}"), F.col("whole").alias(f"whole_{side}")), F.col(side) == F.col(f"class_{side}"))
    return cut_lineage(both.where(alike("whole_a", "whole_b")).select("a", "b"))


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): the smallest node it is linked with
    over any number of links. Each pass takes the smallest neighbour's component and then that
    component's own, so a chain of n links takes about log n passes."""
    both = cut_lineage(links.union(links.select("b", "a")).distinct())
    found = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")))
    while True:
        near = both.join(found, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = found.join(near, F.col("node") == F.col("a"), "left").select("node", "component", F.least("component", "near").alias("lower"))
        jump = found.select(F.col("node").alias("at"), F.col("component").alias("further"))
        moved = lower.join(jump, F.col("lower") == F.col("at"), "left")
        moved = cut_lineage(moved.select("node", F.col("component").alias("before"), F.least("lower", "further").alias("component")))
        found = moved.select("node", "component")
        if moved.where("component < before").isEmpty():
            return found


def linked_classes(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """``class, group, component_id`` of every class that has several rows or a link; ``members`` are the
    stored classes of ``docs``. ``group`` names a group whose rows all lack a ``doc_id``, too."""
    named = members.where("n_shingles > 0").groupBy("class")
    named = cut_lineage(named.agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.min("n_shingles").alias("n"), F.any_value("sketch").alias("sketch")))
    shared = cut_lineage(shared_beginnings(set_beginnings(docs, width, percent)))
    links = _links(_closest(shared), docs, named, width, percent)
    links = links.union(_links(_candidates(shared, connected(links), named, percent), docs, named, width, percent))

    found = connected(links)
    groups = named.join(found, F.col("class") == F.col("node"), "left").where("copies > 1 or node is not null")
    groups = cut_lineage(groups.select("class", "first", F.coalesce("component", "class").alias("group")))
    firsts = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    return cut_lineage(groups.join(firsts, "group").select("class", "group", "component_id"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Two texts are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more; ``component_id`` is the smallest ``doc_id`` that links lead to. No link
    is lost. Texts without words, null ones included, are linked with nothing; rows without
    ``doc_id`` are grouped but never give a group its name. Further columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    members = cut_lineage(text_classes(docs, width))
    groups = broadcast_small(linked_classes(docs, members, width, percent))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return members.join(groups, "class", "left").select("doc_id", "n_shingles", F.coalesce(component, F.col("doc_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns kept, but of each group of similar texts only the one with the
    smallest ``doc_id``. Texts without words all stay."""
    texts = docs.select("doc_id", "text")
    groups = broadcast_small(linked_classes(texts, cut_lineage(text_classes(texts, width)), width, percent))
    rows = docs.select(F.struct("*").alias("row"), _measured(F.col("text"), width).alias("found"))
    rows = rows.join(groups, (F.col("found.class") == F.col("class")) & (F.col("found.n_shingles") > 0), "left")
    # Repeated rows are as good as each other; few rows bear their group's id.
    first = rows.where("group is not null").where(F.col("row.doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["group"])
    return rows.where("group is null").select("row.*").union(first.select("row.*"))


def _whole_sets(docs: DataFrame, wanted: DataFrame, named: DataFrame, width: int) -> DataFrame:
    """``class, whole`` of the classes in ``wanted``, read again from each one's first text."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for a in range(0, len(batch), 500):  # sets can be larger than their texts
                new = {}
                for s in shingle_sets(batch.column(0)[a : a + 500].to_pylist(), width):
                    if (name := _class_of(s)) not in seen:
                        seen.add(name)
                        new[name] = s.tobytes()
                yield pa.RecordBatch.from_arrays([pa.array(list(new), pa.int64()), pa.array(list(new.values()), pa.binary())], ["class", "whole"])

    classes = cut_lineage(wanted.select("class").join(named, "class").select("class", F.col("first").alias("wanted")))
    texts = docs.join(broadcast_small(classes.select("wanted")), F.col("doc_id") == F.col("wanted"), "left_semi")
    sets = texts.select("text").mapInArrow(whole, "class long, whole binary")
    unnamed = classes.where("wanted is null").select("class")
    if unnamed.isEmpty():
        return sets
    # No row of these classes has an id to find it by.
    others = docs.where("doc_id is null").select("text").mapInArrow(whole, "class long, whole binary")
    return sets.union(others.join(unnamed, "class", "left_semi").dropDuplicates(["class"]))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with a similarity of 0.85 or more in their four-word shingles."""
    return similar_groups(read_table(spark, data_dir, "documents"), width=4, percent=85)
