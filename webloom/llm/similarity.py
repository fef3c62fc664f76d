"""Exact Jaccard join of documents by their word n-grams.

Jaccard distance, 1 - |a & b| / |a | b|, is a metric, so a join within a radius
can cut the space into Voronoi regions around pivots, copy documents near a
border into the neighbouring regions, and join each region on its own. Whole
texts, however, nearly all lie at distance 1 from any pivot and would be copied
everywhere. The join therefore runs in two steps:

1. Shingles are dealt by hash into one class more than two linked sets can
   differ in. Linked sets then agree on a whole class, and that common subset is
   the pivot of a coarse region. Sets that share no region are provably farther
   apart than the radius.
2. Sets that coarse regions chain together form a group. Within it distances
   vary, and it is joined by document pivots, Voronoi regions and
   triangle-inequality windows, recursively: large groups are split over Spark
   tasks until each region is small, and small ones further within a task.

Equal sets count as one throughout, and a region is left as soon as all its
members belong to one class, so thousands of copies cost one comparison each.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webloom.llm.components import connected_components
from webloom.llm.hashing import first_seen, mix, part_of, windows, word_hashes
from webloom.llm.rows import parts_for, texts
from webloom.operators.sizing import bounded
from webloom.session import join_path, run_dir, shared_dir
from webloom.sources.tables import read_table

CHUNK_KEYS = 500_000
# Sets that one task joins; larger regions are split first.
MOST = 1_000
CHARS_PER_PART = 16_000_000
# Pivots of a Voronoi split; regions up to LEAF sets are compared directly.
PIVOTS, LEAF = 8, 24
# Texts sampled for common shingles, texts that make one common, and how many count.
SAMPLE, COMMON, MOST_COMMON = 5_000, 5, 100_000


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams, A-Z lower-cased. A text
    with fewer words has its whole sequence as one shingle."""
    words = word_hashes(text.lower())
    return np.unique(windows(words, min(size, len(words)))) if len(words) else words


def set_number(shingle_set: np.ndarray) -> int:
    """64-bit hash of a whole set: equal sets have equal numbers."""
    total = mix(shingle_set + np.uint64(len(shingle_set))).sum(dtype=np.uint64)
    return int(mix(np.array([total]))[0].view(np.int64))


def size_steps(limit: int, at_least: Fraction) -> list[int]:
    """Borders of size ranges such that linked sets are in one or two adjacent ranges."""
    steps = [1, 2]
    while steps[-1] <= limit:
        steps.append(int(steps[-1] / at_least) + 1)
    return steps + [int(steps[-1] / at_least) + 1]


def regions(shingle_set: np.ndarray, at_least: Fraction, steps: list[int], common: np.ndarray) -> np.ndarray:
    """Numbers of the coarse regions that a set belongs to.

    Shingles that are ``common`` in the corpus are left out of the classes: two
    sets differ in no more of the others, so linked sets still agree on a whole
    class, while texts that only share a popular passage don't meet.
    """
    own = int(np.searchsorted(steps, len(shingle_set), side="right")) - 1
    out = []
    if len(common):
        at = np.minimum(np.searchsorted(common, shingle_set), len(common) - 1)
        shingle_set = shingle_set[common[at] != shingle_set]
    for grid in (own - 1, own):
        if grid < 0:
            continue
        largest_sum = steps[grid + 1] + steps[grid + 2] - 2
        differ = int((1 - at_least) * largest_sum / (1 + at_least))
        if not differ:  # such sets are linked only if equal
            continue
        # Sets may agree on a class by having nothing in it. With spare classes for
        # that, only sets with more empty classes than usual need regions for them.
        expected = (differ + 1) * math.exp(-steps[grid] / (differ + 1))
        spare = math.ceil(expected + 5 * math.sqrt(expected))
        count = differ + 1 + spare
        kind = part_of(mix(shingle_set ^ np.uint64(grid)), count)
        order = np.argsort(kind)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingle_set)[order])])
        edges = np.searchsorted(kind[order], np.arange(count + 1))
        classes = np.arange(count, dtype=np.uint64) + np.uint64(grid << 32)
        found = mix(mix(sums[edges[1:]] - sums[edges[:-1]]) + mix(classes))
        full = edges[1:] > edges[:-1]
        out.append(found if count - full.sum() > spare else found[full])
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def _sets(size: int):
    def sets(batches):
        for batch in batches:
            found = [shingles(t.as_py(), size) for t in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_shingles": np.array([len(s) for s in found], np.int64),
                "node": pa.array([set_number(s) if len(s) else None for s in found], pa.int64())})
    return sets


def _members(size: int, at_least: Fraction, parts: int, common: np.ndarray):
    """Coarse regions of each set, each region once per chunk; sets that meet
    in a chunk are chained at once."""
    def packed(part, region, node, known):
        order = np.argsort(part, kind="stable")
        part = part[order]
        cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        offsets = pa.array(np.append(cuts, len(part)).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [pa.array(part[cuts].astype(np.int32)), pa.array(np.full(len(cuts), known)),
             pa.ListArray.from_arrays(offsets, pa.array(region[order])), pa.ListArray.from_arrays(offsets, pa.array(node[order]))],
            names=["part", "known", "region", "node"])

    def chunk(held, numbers):
        region, node = np.concatenate(held), np.repeat(np.array(numbers, np.int64), [len(h) for h in held])
        first, _ = first_seen(region)
        one = first == np.arange(len(region))
        yield packed(part_of(region[one], parts), region[one].view(np.int64), node[one], False)
        pairs = np.unique(np.stack([node[first[~one]], node[~one]]), axis=1)
        pairs = pairs[:, pairs[0] != pairs[1]]
        if pairs.size:
            yield packed(part_of(pairs[1].view(np.uint64), parts), pairs[0], pairs[1], True)

    def members(batches):
        held, numbers, count, steps = [], [], 0, size_steps(1 << 20, at_least)
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                own = shingles(text.as_py(), size)
                if len(own) >= steps[-2]:
                    steps = size_steps(2 * len(own), at_least)
                near = regions(own, at_least, steps, common) if len(own) else own
                if len(near):
                    held.append(near)
                    numbers.append(set_number(own))
                    count += len(near)
                if count >= CHUNK_KEYS:
                    yield from chunk(held, numbers)
                    held, numbers, count = [], [], 0
        if held:
            yield from chunk(held, numbers)
    return members


def _chains(keys: pa.Table) -> pa.Table:
    """Pairs that chain together all sets of each region."""
    flat = lambda t, c: t[c].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    known, rest = keys.filter(pc.field("known")), keys.filter(~pc.field("known"))
    region, node = flat(rest, "region"), flat(rest, "node")
    order = np.argsort(region)
    region, node = region[order], node[order]
    same = np.flatnonzero(region[1:] == region[:-1])
    a, b = np.concatenate([flat(known, "region"), node[same]]), np.concatenate([flat(known, "node"), node[same + 1]])
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
    pairs = pairs[:, pairs[0] != pairs[1]]
    return pa.table({"a": pairs[0], "b": pairs[1]})


class MetricJoin:
    """Classes of linked sets within one group, by recursive Voronoi regions."""

    def __init__(self, sets: list[np.ndarray], at_least: Fraction, common: np.ndarray):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(self.sizes)
        self.codes = [codes[e - n:e] for e, n in zip(ends, self.sizes)]
        self.marked = np.zeros(len(values), bool)
        self.at_least, self.radius = at_least, 1 - float(at_least)
        steps = size_steps(2 * int(self.sizes.max()), at_least)
        near = [regions(s, at_least, steps, common) for s in sets]
        _, shared = np.unique(np.concatenate(near), return_inverse=True)
        self.regions = np.split(shared, np.cumsum([len(r) for r in near])[:-1])
        self.root = np.arange(len(sets))

    def distances(self, pivot: int, members: np.ndarray) -> np.ndarray:
        """Distance of each member to the pivot; members linked to it join its class."""
        self.marked[self.codes[pivot]] = True
        codes = np.concatenate([self.codes[m] for m in members])
        common = np.add.reduceat(self.marked[codes], np.append(0, np.cumsum(self.sizes[members])[:-1]), dtype=np.int64)
        self.marked[self.codes[pivot]] = False
        union = self.sizes[members] + self.sizes[pivot] - common
        linked = np.unique(self.root[members[self.at_least.denominator * common >= self.at_least.numerator * union]])
        self.root[np.isin(self.root, np.append(linked, self.root[pivot]))] = min(linked.min(initial=pivot), self.root[pivot])
        return 1 - common / union

    def settled(self, members: np.ndarray) -> bool:
        return len(members) < 2 or bool((self.root[members] == self.root[members[0]]).all())

    def join(self, members: np.ndarray) -> None:
        """Link all members within the radius of one another, exactly."""
        stack = [members]
        while stack:
            members = stack.pop()
            if self.settled(members):
                continue
            pivots, far, table = [members[0]], np.full(len(members), np.inf), []
            for _ in range(PIVOTS):  # each pivot is the member farthest from those before
                table.append(self.distances(pivots[-1], members))
                far = np.minimum(far, table[-1])
                if far.max() <= 0:
                    break
                pivots.append(members[int(far.argmax())])
            if self.settled(members):
                continue
            near = np.array(table)
            regions = near <= far + 2 * self.radius + 1e-9
            # regions that overlap too much would cost more than comparing directly
            if len(members) > LEAF and (regions.sum(1).astype(float) ** 2).sum() <= len(members) ** 2 / 2:
                stack += [members[row] for row in regions]
            else:
                self.compare(members, near)

    def compare(self, members: np.ndarray, near: np.ndarray) -> None:
        """Each member against the earlier ones of other classes that share a
        coarse region with it, if the distances to the pivots allow a link."""
        residents: dict[int, list[int]] = {}
        for i, member in enumerate(members):
            met: set[int] = set()
            for region in self.regions[member].tolist():
                others = residents.setdefault(region, [])
                met.update(others)
                others.append(i)
            rest = np.array(sorted(met), np.int64)
            rest = rest[self.root[members[rest]] != self.root[member]]
            rest = rest[(np.abs(near[:, rest] - near[:, i:i + 1]) <= self.radius + 1e-9).all(0)]
            if len(rest):
                self.distances(member, members[rest])


def _classes(size: int, at_least: Fraction, common: np.ndarray):
    """Linked sets of each group; groups follow one another in sorted order."""
    def classes(batches):
        group, sets, nodes = None, [], []

        def joined():
            found = MetricJoin(sets, at_least, common)
            found.join(np.arange(len(sets)))
            numbers = np.array(nodes, np.int64)
            return pa.RecordBatch.from_pydict({"node": numbers, "class": numbers[found.root]})

        for batch in batches:
            for own, node, text in zip(batch["root"].to_pylist(), batch["node"].to_pylist(), batch["text"].cast(pa.binary())):
                if own != group and sets:
                    yield joined()
                    sets, nodes = [], []
                group = own
                found = shingles(text.as_py(), size)
                if set_number(found) == node:  # else a different text under a repeated id
                    sets.append(found)
                    nodes.append(node)
        if sets:
            yield joined()
    return classes


def _windows(size: int, at_least: Fraction):
    """Voronoi regions of some members of a large region, given its pivots too:
    a member is in the region of its nearest pivot and of all that are no more
    than twice the radius farther. ``link`` is the pivot if the two are linked."""
    def windows(rows: pa.Table) -> pa.Table:
        nodes, is_pivot = rows["node"].to_numpy(), rows["pivot"].to_numpy(zero_copy_only=False)
        sets = [shingles(t.as_py(), size) for t in rows["text"].cast(pa.binary())]
        right = np.array([set_number(s) == n for s, n in zip(sets, nodes.tolist())])  # else a different text under a repeated id
        members, pivots = np.flatnonzero(right & ~is_pivot), np.flatnonzero(right & is_pivot)
        pivots = pivots[np.unique(nodes[pivots], return_index=True)[1]]
        out = {c: np.empty(0, np.int64) for c in ("parent", "region", "node", "link")}
        if len(members) and len(pivots):
            values, sizes = np.concatenate([sets[m] for m in members]), np.array([len(sets[m]) for m in members])
            starts, common = np.cumsum(sizes) - sizes, []
            for pivot in (sets[p] for p in pivots):
                at = np.minimum(np.searchsorted(pivot, values), len(pivot) - 1)
                common.append(np.add.reduceat(pivot[at] == values, starts, dtype=np.int64))
            common = np.array(common)
            union = sizes + np.array([len(sets[p]) for p in pivots])[:, None] - common
            far = 1 - common / union
            pivot, member = np.nonzero(far <= far.min(0) + 2 * (1 - float(at_least)) + 1e-9)
            linked = (at_least.denominator * common >= at_least.numerator * union)[pivot, member]
            parent, chosen = rows["region"][0].as_py(), nodes[pivots][pivot]
            out = {"parent": np.full(len(pivot), parent), "region": mix(mix(chosen.view(np.uint64)) ^ np.int64(parent).view(np.uint64)).view(np.int64),
                   "node": nodes[members][member], "link": np.where(linked, chosen, nodes[members][member])}
        return pa.table(out)
    return windows


def small_regions(members: DataFrame, texts_of, size: int, at_least: Fraction) -> tuple[DataFrame, DataFrame]:
    """Split the regions of ``members`` (``region``, ``node``) until each has
    about ``MOST`` sets or fewer. Returns the new members, and the links
    (``a``, ``b``) found on the way. ``texts_of(rows)`` adds ``text`` to rows.

    Regions whose members all belong to one class are left out. A region that
    pivots don't split, as all its sets are about equally far apart, is cut into
    blocks: those outside its largest class meet all others, block by block.
    """
    spark = members.sparkSession
    done, links = [], spark.createDataFrame([], "a bigint, b bigint")
    while True:
        sizes = members.groupBy("region").agg(F.count(F.lit(1)).alias("n"))
        large = bounded(sizes.where(F.col("n") > MOST).checkpoint())
        done.append(members.join(large, "region", "left_anti"))
        if large.isEmpty():
            break
        own = members.join(large, "region").withColumn("salts", F.ceil(F.col("n") / MOST).cast("int"))
        chance = F.xxhash64("node", "region")
        pivots = (own.where(F.pmod(chance, F.col("n")) < 8 * PIVOTS)
                  .withColumn("rank", F.row_number().over(Window.partitionBy("region").orderBy(chance, "node"))).where(F.col("rank") <= PIVOTS)
                  .select("region", "node", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"), F.lit(True).alias("pivot")))
        dealt = own.select("region", "node", F.pmod(F.xxhash64("node"), F.col("salts")).cast("int").alias("salt"), F.lit(False).alias("pivot"))
        found = (texts_of(dealt.unionByName(pivots)).groupBy("region", "salt")
                 .applyInArrow(_windows(size, at_least), "parent bigint, region bigint, node bigint, link bigint").checkpoint())
        links = links.unionByName(found.where("node <> link").select(F.col("node").alias("a"), F.col("link").alias("b"))).checkpoint()
        classed = (found.join(connected_components(links), "node", "left").select("parent", "region", "node", F.coalesce("root", "node").alias("class")).checkpoint())
        inner = classed.groupBy("parent", "region").agg(F.count(F.lit(1)).alias("n"), (F.min("class") == F.max("class")).alias("settled"))
        # as within a task, regions that overlap too much would cost more than comparing directly
        work = inner.groupBy("parent").agg(F.sum(F.when(~F.col("settled"), F.col("n") * F.col("n")).otherwise(0)).alias("work"))
        split = bounded(work.join(large.withColumnRenamed("region", "parent"), "parent").where(F.col("work") <= F.col("n") * F.col("n") / 2).select("parent"))
        done.append(_blocks(classed.join(split, "parent", "left_anti").select(F.col("parent").alias("region"), "node", "class").distinct()))
        members = (classed.join(split, "parent", "left_semi").join(inner.where("not settled").select("region"), "region", "left_semi")
                   .select("region", "node").checkpoint())
    regions = done[0]
    for more in done[1:]:
        regions = regions.unionByName(more)
    return regions, links


def _blocks(members: DataFrame) -> DataFrame:
    """Regions of about ``MOST`` sets in which every two members of different
    classes (``class``) meet that share a region now."""
    largest = (members.groupBy("region", "class").agg(F.count(F.lit(1)).alias("n")).groupBy("region")
               .agg(F.max(F.struct("n", "class")).alias("top"), F.sum("n").alias("n")))
    half = MOST / 2
    counted = bounded(largest.select("region", F.col("top.class").alias("main"), F.ceil(F.col("n") / half).cast("int").alias("columns"),
                                     F.ceil((F.col("n") - F.col("top.n")) / half).cast("int").alias("rows")).where("rows > 0"))
    own = members.join(counted, "region")
    place = lambda salt, parts: F.pmod(F.xxhash64("node", F.lit(salt)), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    met = own.select("region", "node", every("rows").alias("row"), place(1, "columns").alias("column"))
    asking = own.where("class <> main").select("region", "node", place(2, "rows").alias("row"), every("columns").alias("column"))
    return met.unionByName(asking).select(F.xxhash64("region", "row", "column").alias("region"), "node").distinct()


def common_shingles(rows: DataFrame, size: int, count: int) -> np.ndarray:
    """Sorted hashes of shingles that many texts of a sample share. They decide
    which texts are compared, not which are linked: any choice gives the same
    classes."""
    every = max(1, count // SAMPLE)

    def found(batches):
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                yield pa.RecordBatch.from_arrays([pa.array(shingles(text.as_py(), size).view(np.int64))], names=["h"])

    rows = rows.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(every)) == 0)
    counted = rows.mapInArrow(found, "h bigint").groupBy("h").count().where(F.col("count") >= COMMON)
    return np.sort(np.array([r["h"] for r in counted.orderBy(F.desc("count"), "h").limit(MOST_COMMON).collect()], np.int64).view(np.uint64))


def near_copies(docs: DataFrame, size: int = 5, at_least: str | Fraction = "0.8",
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of ``at_least``.

    Returns per row ``doc_id``, ``n_shingles`` (distinct word n-grams) and
    ``component_id``, the smallest id that links lead to, its own included.
    The join is exact for every pair; only 64-bit hashes stand for shingles and
    sets. Texts of fewer than ``size`` words count as one shingle; null and
    empty texts, or texts without words, have none and are linked with nothing.
    Rows that repeat an id are judged one by one. A null id is never the
    smallest of a class unless the class has no other.
    """
    at_least = Fraction(at_least)
    if not 0 < at_least <= 1:
        raise ValueError("at_least must be above 0 and at most 1")
    shared_dir(docs.sparkSession)
    rows = texts(docs, id_col, text_col)
    parts = parts_for(rows, CHARS_PER_PART)
    sets = rows.mapInArrow(_sets(size), "doc_id bigint, n_shingles bigint, node bigint").checkpoint()
    common = common_shingles(rows, size, sets.count())
    edges = (rows.mapInArrow(_members(size, at_least, parts, common), "part int, known boolean, region array<bigint>, node array<bigint>")
             .groupBy("part").applyInArrow(_chains, "a bigint, b bigint"))
    groups = connected_components(edges)
    # one text for each different set that shares a region with another
    key = F.coalesce("doc_id", F.lit(-2**63)).alias("key")
    wanted = groups.join(sets.groupBy("node").agg(F.min(key).alias("key")), "node").checkpoint()

    # Every split of a region reads these texts again, so they are stored apart from all others.
    stored = join_path(run_dir(docs.sparkSession, "near-copies"), "texts")
    rows.select(key, "text").join(bounded(wanted.select("key").distinct()), "key", "left_semi").write.parquet(stored)
    grouped = docs.sparkSession.read.parquet(stored)

    def texts_of(members: DataFrame) -> DataFrame:
        return members.join(wanted.select("node", "key"), "node").join(grouped, "key").drop("key")

    members, links = small_regions(wanted.select(F.col("root").alias("region"), "node"), texts_of, size, at_least)
    joined = (texts_of(members).repartition("region").sortWithinPartitions("region", "node").select(F.col("region").alias("root"), "node", "text")
              .mapInArrow(_classes(size, at_least, common), "node bigint, class bigint"))
    classes = connected_components(joined.toDF("a", "b").unionByName(links)).withColumnRenamed("root", "class")
    smallest = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    labelled = smallest.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node")).checkpoint()
    component = labelled.join(labelled.groupBy("class").agg(F.min("least").alias("component_id")), "class").select("node", "component_id")
    return (sets.join(component, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def corpus_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Documents of the corpus whose sets of 3-word shingles agree to 90 % or more."""
    return near_copies(read_table(spark, tables, "documents"), size=3, at_least="0.9")
