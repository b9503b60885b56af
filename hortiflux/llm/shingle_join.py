"""Exact Jaccard join of texts on word shingles, size-aware: heavy and light sets.

Texts with equal shingle sets are treated as one.  Small (light) sets that are
similar enough must share a subset of a known size, so they meet by enumerating
such subsets.  Large (heavy) sets meet in the inverted lists of their rarest
shingles and are then compared in full.  The boundary is the size up to which
enumeration costs less.

The result is the similarity graph's components, not its pairs.  So each
inverted list is first tried as a star around its most typical member, which
joins a group of near copies with as many comparisons as members; only members
that are still apart are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflux.llm.components import connected_components
from hortiflux.llm.storage import written
from hortiflux.llm.words import hashed_words, mix, shingle_hashes, slices

_COUNTERS = 1 << 21  # hashed document frequencies; they order shingles and affect cost only
_SLICE = 1 << 15
_FILTER = 1 << 20
_MEMBERS = 256  # comparisons per copy of a star's centre
_LIST = 1000  # members of an inverted list that one task pairs with the whole list
_SECOND = np.uint64(0xD6E8FEB86659FD93)


def overlap_needed(a: int, b: int, percent: int) -> int:
    """Smallest intersection of sets of sizes a and b with 100 * intersection >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


def partner_sizes(n: int, percent: int) -> range:
    """Sizes of sets that can be similar enough to a set of size n."""
    return range(-(-percent * n // 100), 100 * n // percent + 1)


def light_boundary(percent: int) -> int:
    """Largest size up to which enumerating subsets costs less than reading and comparing sets.

    A light set costs one row for each subset, a heavy one a row for each listed
    shingle plus the reading of about four candidate sets.
    """
    n = 0
    while sum(comb(n + 1, overlap_needed(n + 1, m, percent)) for m in partner_sizes(n + 1, percent)
              if overlap_needed(n + 1, m, percent) <= n + 1) <= 4 * (n + 1) + (n + 1) * (100 - percent) // 100 + 1:
        n += 1
    return n


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; of all its words if it has fewer than ``width``."""
    words, offsets = hashed_words(column)
    return [np.unique(shingle_hashes(words[a:b], width)) for a, b in zip(offsets[:-1], offsets[1:])]


def _signed(values: np.ndarray) -> np.ndarray:
    return np.asarray(values, np.uint64).view(np.int64)


def _fingerprints(docs: DataFrame, width: int, key: str) -> DataFrame:
    """Size and two hashes of every text's shingle set; and, in rows with a slice number, frequency counters."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_COUNTERS, np.uint32)
        names = ["key", "n", "first", "second", "slice", "counters"]
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), width)
            counters += np.bincount((np.concatenate(sets) % np.uint64(_COUNTERS)).astype(np.int64), minlength=_COUNTERS).astype(np.uint32)
            rows = len(sets)
            yield pa.RecordBatch.from_arrays([
                batch.column(key), pa.array([len(s) for s in sets], pa.int32()),
                pa.array(_signed([mix(s).sum(dtype=np.uint64) for s in sets])),
                pa.array(_signed([mix(s ^ _SECOND).sum(dtype=np.uint64) for s in sets])),
                pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())], names=names)
            key_type = batch.column(key).type
        if counters.any():
            parts = [c.tobytes() for c in counters.reshape(-1, _SLICE)]
            rows = len(parts)
            yield pa.RecordBatch.from_arrays([
                pa.nulls(rows, key_type), pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.int64()),
                pa.array(range(rows), pa.int32()), pa.array(parts, pa.binary())], names=names)

    schema = docs.select(F.col(key).alias("key"), F.lit(None).cast("int").alias("n"), F.lit(None).cast("long").alias("first"),
                         F.lit(None).cast("long").alias("second"), F.lit(None).cast("int").alias("slice"),
                         F.lit(None).cast("binary").alias("counters")).schema
    return docs.select(key, "text").mapInArrow(read, schema)


def _frequencies(counted: DataFrame) -> np.ndarray:
    """Add up the counters of all tasks; per counter one byte on a logarithmic scale."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counters in zip(batch.column("slice").to_pylist(), batch.column("counters").to_pylist()):
                totals[number] = totals.get(number, np.zeros(_SLICE, np.uint64)) + np.frombuffer(counters, np.uint32)
        levels = [np.minimum(np.log2(t + 1.0) * 6, 255).astype(np.uint8).tobytes() for t in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(levels, pa.binary())], names=["slice", "levels"])

    rows = counted.where("slice IS NOT NULL").select("slice", "counters").repartition("slice").mapInArrow(
        add, "slice int, levels binary").collect()  # _COUNTERS bytes in all
    table = np.zeros((_COUNTERS // _SLICE, _SLICE), np.uint8)
    for row in rows:
        table[row["slice"]] = np.frombuffer(row["levels"], np.uint8)
    return table.reshape(-1)


def subset_hashes(shingles: np.ndarray, size: int) -> np.ndarray:
    """A hash of every subset of ``size`` elements: the sum of its mixed members."""
    members = mix(shingles)
    total, left_out = members.sum(dtype=np.uint64), len(members) - size
    if left_out == 0:
        return np.array([total], np.uint64)
    if left_out == 1:
        return total - members
    return total - np.array([np.sum(members[list(c)], dtype=np.uint64) for c in combinations(range(len(members)), left_out)], np.uint64)


def _listed(docs: DataFrame, levels: np.ndarray, width: int, percent: int, light: int, key: str) -> DataFrame:
    """Per text what it meets others by: its rarest shingles (heavy) and hashed subsets (light or near the boundary)."""
    frequency = docs.sparkSession.sparkContext.broadcast(levels)  # _COUNTERS bytes

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rare, common, subsets = [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                n, own = len(shingles), []
                level = frequency.value[(shingles % np.uint64(_COUNTERS)).astype(np.int64)]
                common.append(float(level.mean()) if n else 0.0)
                listed = n - min(partner_sizes(n, percent)) + 1 if n > light else 0
                rare.append(_signed(shingles[np.lexsort((shingles, level))[:listed]]))
                for m in partner_sizes(n, percent) if n else ():
                    size = overlap_needed(n, m, percent)
                    if min(n, m) <= light and size <= min(n, m):
                        own += [{"small": min(n, m), "large": max(n, m), "subset": h} for h in _signed(subset_hashes(shingles, size)).tolist()]
                subsets.append(own)
            yield pa.RecordBatch.from_arrays([
                batch.column(key), pa.array(common, pa.float32()), pa.array(rare, pa.list_(pa.int64())),
                pa.array(subsets, pa.list_(pa.struct([("small", pa.int32()), ("large", pa.int32()), ("subset", pa.int64())])))],
                names=["key", "common", "rare", "subsets"])

    schema = docs.select(F.col(key).alias("key"), F.lit(0.0).cast("float").alias("common"), F.lit(None).cast("array<bigint>").alias("rare"),
                         F.lit(None).cast("array<struct<small:int,large:int,subset:bigint>>").alias("subsets")).schema
    return docs.select(key, "text").mapInArrow(read, schema)


def _light_links(listed: DataFrame) -> DataFrame:
    """Links (a, b) among sets that share a subset of the size that makes them similar."""
    rows = listed.where("size(subsets) > 0").select("key", "n", F.explode("subsets").alias("s")).select("key", "n", "s.*")
    heads = rows.groupBy("small", "large", "subset").agg(
        F.min(F.when(F.col("n") == F.col("small"), F.col("key"))).alias("least_small"),
        F.min(F.when(F.col("n") == F.col("large"), F.col("key"))).alias("least_large"),
        F.count("*").alias("sets")).where("sets > 1")
    other = F.when(F.col("n") == F.col("small"), F.col("least_large")).otherwise(F.col("least_small"))
    return (rows.join(heads, ["small", "large", "subset"]).select(F.col("key").alias("a"), other.alias("b"))
            .where("a != b").distinct())


def _verified(docs: DataFrame, pairs: DataFrame, width: int, percent: int, key: str) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar enough, by comparing their whole sets.

    ``a`` may have any number of partners: its text goes along once for every
    few hundred of them.
    """
    partners = pairs.groupBy("a").agg(F.count("*").alias("partners"))
    pairs = pairs.join(partners, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.ceil(F.col("partners") / _MEMBERS)))
    needed = written(pairs.select("a", "part", F.lit(1).alias("role"), F.col("b").alias("key"))
                     .union(pairs.select("a", "part", F.lit(0), "a").distinct()), "compared")
    slot = F.pmod(F.xxhash64("key"), F.lit(_FILTER)).cast("int")
    wanted = np.zeros(_FILTER, bool)
    wanted[needed.select(slot.alias("slot")).distinct().toPandas()["slot"].to_numpy(dtype=np.int64)] = True  # at most _FILTER rows
    wanted = np.packbits(wanted)

    @F.pandas_udf("boolean")
    def may_be_needed(slots):
        s = slots.to_numpy()
        return slots.astype(bool) | True if not len(s) else slots.__class__((wanted[s >> 3] >> (7 - (s & 7))) & 1 == 1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, centre_set = None, np.zeros(0, np.uint64)
        for batch in slices(batches):
            found_a, found_b = [], []
            for a, role, b, shingles in zip(batch.column("a").to_pylist(), batch.column("role").to_pylist(),
                                            batch.column("key").to_pylist(), shingle_sets(batch.column("text"), width)):
                if role == 0:
                    centre, centre_set = a, shingles
                elif a == centre and len(shingles) and len(centre_set):
                    at = np.minimum(np.searchsorted(centre_set, shingles), len(centre_set) - 1)
                    common = int(np.count_nonzero(centre_set[at] == shingles))
                    if 100 * common >= percent * (len(shingles) + len(centre_set) - common):
                        found_a.append(a)
                        found_b.append(b)
            yield pa.RecordBatch.from_arrays([pa.array(found_a, batch.column("a").type), pa.array(found_b, batch.column("key").type)], names=["a", "b"])

    texts = docs.select(F.col(key).alias("key"), "text").withColumn("slot", slot).where(may_be_needed("slot")).drop("slot")
    return (needed.join(texts, "key").select("a", "part", "role", "key", "text").repartition("a", "part")
            .sortWithinPartitions("a", "part", "role").mapInArrow(compare, pairs.select("a", "b").schema))


def similar_components(docs: DataFrame, width: int = 3, percent: int = 90, key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``key``, n_shingles and component_id, the smallest key reachable by links.

    A text's set holds its distinct shingles of ``width`` words (A-Z lower-cased);
    a shorter text is one shingle.  Two texts link when 100 * intersection >=
    ``percent`` * union.  A null or empty text has no shingles and links with
    nothing, so its component is its own key.  Keys must identify texts: rows
    that repeat a key are taken for copies.  Other columns are not read.
    """
    light = light_boundary(percent)
    read = written(_fingerprints(docs, width, key), "fingerprints")
    texts = read.where("slice IS NULL").select("key", "n", "first", "second")
    classes = texts.where("n > 0").groupBy("n", "first", "second").agg(F.min("key").alias("least"))
    listed = written(_listed(docs, _frequencies(read), width, percent, light, key)
                     .join(classes.select(F.col("least").alias("key"), "n"), "key"), "listed")

    # Place in the order of rarity bounds what a pair can still share after meeting here.
    places = listed.where("size(rare) > 0").select("key", "n", "common", F.posexplode("rare").alias("place", "shingle"))
    lists = places.groupBy("shingle").agg(F.count("*").alias("texts"), F.max(F.struct("common", "key", "n", "place")).alias("centre")).where("texts > 1")

    def may_link(n: str, place: str, other_n: str, other_place: str):
        return F.expr(f"least({n} - {place}, {other_n} - {other_place}) * (100 + {percent}) >= {percent} * ({n} + {other_n})")

    stars = (places.join(lists, "shingle").where("key != centre.key")
             .where(may_link("n", "place", "centre.n", "centre.place"))
             .select(F.col("centre.key").alias("a"), F.col("key").alias("b")).distinct())
    links = written(_light_links(listed).union(_verified(docs, stars, width, percent, key)), "links")
    joined = connected_components(links)

    # Texts that share a list but are not yet connected; pairs with the list's centre are done.
    member = joined.select(F.col("node").alias("key"), "component")
    placed = written(places.join(lists.select("shingle", F.col("centre.key").alias("centre")), "shingle")
                     .join(member, "key", "left").withColumn("component", F.coalesce("component", "key"))
                     .where(f"(n - place) * (100 + {percent}) >= {percent} * (n + ceil(n * {percent} / 100))")
                     .select("shingle", "key", "n", "place", "centre", "component"), "apart")
    apart = placed.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                            F.ceil(F.count("*") / _LIST).cast("int").alias("parts")).where("least != most")
    rest = placed.where("key != centre").join(apart.select("shingle", "parts"), "shingle").drop("centre")
    other = rest.select("shingle", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                        *[F.col(c).alias(f"other_{c}") for c in ("key", "n", "place", "component")])
    pairs = (rest.withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int")).join(other, ["shingle", "part"])
             .where("component != other_component AND key < other_key")
             .where(may_link("n", "place", "other_n", "other_place"))
             .select(F.col("key").alias("a"), F.col("other_key").alias("b")).distinct())
    more = written(_verified(docs, pairs, width, percent, key), "links")
    if not more.isEmpty():
        joined = connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    grouped = (classes.join(joined, F.col("least") == F.col("node"), "left")
               .select("n", "first", "second", F.coalesce("component", "least").alias("component_id")))
    return texts.join(grouped, ["n", "first", "second"], "left").select(
        F.col("key").alias(key), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
