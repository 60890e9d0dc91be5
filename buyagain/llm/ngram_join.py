"""Exact self-join of documents whose word-5-gram sets have a Jaccard similarity of at least 0.8.

Equal sets are one node from the start. For the rest, every set's n-grams have one global order, and
two linked sets must share n-grams near its beginning:

1. In hash order, a linked pair shares at least a tenth of its n-grams within the first 30%. Those
   prefixes are exchanged, and a set that shares too few of them with others is linked to nothing.
2. The sets that stay are ordered by how many sets hold each n-gram, rarest first. Sets that share
   an n-gram of their first fifth fall into the same block.
3. Each block keeps its sets in a prefix tree, most common n-gram first, so similar sets share long
   paths. A search sums overlaps along the path and leaves every subtree whose remaining n-grams
   cannot reach the threshold. Blocks too large for a task are searched as pairs of parts.

No step caps, samples or drops candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyagain.llm import words
from buyagain.llm.components import connected_components
from buyagain.llm.storage import written

WORDS = 5
#: N-grams of one task's prefix tree; a block with more is searched in parts.
TREE_NGRAMS = 2_000_000


def ngram_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's 5-word runs; a shorter text is one run, an empty one none."""
    for _, raw, offsets in words.text_runs(column):
        starts, ends = words.word_spans(raw, offsets)
        one = words.span_hashes(raw, starts, ends)
        bounds = np.searchsorted(starts, offsets)
        runs = one[: max(0, len(one) - WORDS + 1)]
        for k in range(1, WORDS):
            runs = words.mix(runs * np.uint64(3) + one[k : k + len(runs)])
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= WORDS:
                yield np.unique(runs[a : b - WORDS + 1])
            elif b > a:
                short = np.array([b - a], np.uint64)
                for x in one[a:b]:
                    short = words.mix(short * np.uint64(5) + x)
                yield short
            else:
                yield one[:0]


def needed(n: int | np.ndarray) -> int | np.ndarray:
    """The least overlap by which a set of n can be linked to anything: 80% of it, rounded up."""
    return -(-4 * n // 5)


def _lists(sets: list[np.ndarray]) -> pa.ListArray:
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in sets])))
    flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat.view(np.int64)))


def _describe(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets, sizes, keys = [], [], []
        for x in ngram_sets(batch.column("text")):
            sizes.append(len(x))
            keys.append(int(words.mix(np.array([words.mix(x).sum(dtype=np.uint64) + np.uint64(len(x))]))[0].view(np.int64)))
            sets.append(x if whole else x[: len(x) - needed(len(x)) + max(1, len(x) // 10)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), _lists(sets)],
            ["doc_id", "n_shingles", "set_key", "ngrams"],
        )


_SETS = "doc_id long, n_shingles long, set_key long, ngrams array<long>"


def describe_sets(docs: DataFrame, whole: bool = False) -> DataFrame:
    """Set size, a key of the whole set, and its n-grams in hash order: all, or the prefix that a linked set must share."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _describe(batches, whole), _SETS)


def shared_counts(sets: DataFrame, buckets: int) -> DataFrame:
    """(set_key, shared): how many of each set's listed n-grams another set lists too.

    N-grams travel packed by bucket. Within a batch all but two holders of an n-gram are counted on the
    spot, so an n-gram that very many sets hold does not gather in one task.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ngrams")
            grams = lists.flatten().to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            owners = np.repeat(batch.column("set_key").to_numpy(), np.diff(lists.offsets.to_numpy()))
            order = np.lexsort((owners, grams))
            grams, owners = grams[order], owners[order]
            fresh = np.ones(len(grams), dtype=bool)
            fresh[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
            grams, owners = grams[fresh], owners[fresh]
            settled = np.zeros(len(grams), dtype=bool)
            settled[2:] = grams[2:] == grams[:-2]
            counted = owners[settled]
            grams, owners = grams[~settled], owners[~settled]
            bucket = (grams >> np.uint64(40)).astype(np.int64) * buckets >> 24
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
            rows = [(int(bucket[a]), grams[a:b].tobytes(), owners[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
            if len(counted):
                rows.append((int(counted[0]) % buckets, b"", counted.tobytes()))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], ["bucket", "grams", "owners"]
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, owners, settled = [], [], []
        for batch in batches:
            for g, o in zip(batch.column("grams").to_pylist(), batch.column("owners").to_pylist()):
                if g:
                    grams.append(np.frombuffer(g, np.uint64))
                    owners.append(np.frombuffer(o, np.int64))
                else:
                    settled.append(np.frombuffer(o, np.int64))
        if grams:
            g, o = np.concatenate(grams), np.concatenate(owners)
            order = np.lexsort((o, g))
            g, o = g[order], o[order]
            first = np.flatnonzero(np.diff(g, prepend=~g[:1]))
            least, most = np.minimum.reduceat(o, first), np.maximum.reduceat(o, first)
            several = np.repeat(least < most, np.diff(np.append(first, len(g))))
            fresh = np.ones(len(g), dtype=bool)
            fresh[1:] = (g[1:] != g[:-1]) | (o[1:] != o[:-1])
            settled.append(o[several & fresh])
        if settled:
            keys, n = np.unique(np.concatenate(settled), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["set_key", "shared"])

    posts = sets.select("set_key", "ngrams").mapInArrow(post, "bucket long, grams binary, owners binary")
    return posts.repartition("bucket").mapInArrow(count, "set_key long, shared long").groupBy("set_key").agg(F.sum("shared").alias("shared"))


class PrefixTree:
    """Sets as paths of a compressed trie, each n-gram as its rank in the block's common order."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = [len(x) for x in sets]
        order = sorted(range(len(sets)), key=lambda i: sets[i].tolist())
        self.sets = sets
        self.nodes: list[list] = []  # segment, from depth, children, sets that end here, parent, smallest, largest, left to find
        self.home = [0] * len(sets)
        self._grow(order)

    def _grow(self, order: list[int]) -> None:
        todo = [(0, len(order), 0, -1)]
        while todo:
            lo, hi, depth, parent = todo.pop()
            a, b = self.sets[order[lo]], self.sets[order[hi - 1]]
            m = min(len(a), len(b))
            differs = np.flatnonzero(a[depth:m] != b[depth:m])
            until = depth + int(differs[0]) if len(differs) else m
            node = len(self.nodes)
            sizes = [self.size[i] for i in order[lo:hi]]
            self.nodes.append([a[depth:until], depth, [], [], parent, min(sizes), max(sizes), hi - lo])
            if parent >= 0:
                self.nodes[parent][2].append(node)
            while lo < hi and len(self.sets[order[lo]]) == until:
                self.nodes[node][3].append(order[lo])
                self.home[order[lo]] = node
                lo += 1
            while lo < hi:
                here, end = self.sets[order[lo]][until], lo + 1
                while end < hi and self.sets[order[end]][until] == here:
                    end += 1
                todo.append((lo, end, until, node))
                lo = end

    def take(self, i: int) -> None:
        """Leave a set out of later searches."""
        node = self.home[i]
        self.nodes[node][3].remove(i)
        while node >= 0:
            self.nodes[node][7] -= 1
            node = self.nodes[node][4]

    def linked(self, query: np.ndarray, inside: np.ndarray) -> list[int]:
        """The sets left in the tree that are linked with ``query``; ``inside`` marks its ranks."""
        found, todo, n = [], [(0, 0)], len(query)
        while todo:
            node, overlap = todo.pop()
            segment, depth, children, ends, _, smallest, largest, left = self.nodes[node]
            if not left or 5 * n < 4 * smallest or 5 * largest < 4 * n:
                continue
            overlap += int(np.count_nonzero(inside[segment]))
            depth += len(segment)
            # At best the rest of the path matches: overlap = size - misses, and 9 * overlap >= 4 * (size + n).
            if 5 * largest < 9 * (depth - overlap) + 4 * n:
                continue
            found += [i for i in ends if 9 * overlap >= 4 * (self.size[i] + n)]
            todo += [(child, overlap) for child in children]
        return found


def block_links(sets: list[np.ndarray]) -> list[int]:
    """For each set the first set of its group of directly or indirectly linked sets."""
    flat = np.concatenate(sets)
    grams, back, n = np.unique(flat, return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), np.int64)
    rank[np.lexsort((grams, -n))] = np.arange(len(grams))
    cuts = np.cumsum([len(x) for x in sets])[:-1]
    ranked = [np.sort(x) for x in np.split(rank[back], cuts)]
    tree, group, inside = PrefixTree(ranked), [-1] * len(sets), np.zeros(len(grams), dtype=bool)
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        group[first] = first
        tree.take(first)
        todo = [first]
        while todo and tree.nodes[0][7]:
            query = ranked[todo.pop()]
            inside[query] = True
            for i in tree.linked(query, inside):
                group[i] = first
                tree.take(i)
                todo.append(i)
            inside[query] = False
    return group


def _search_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("set_key")  # so that each group is a star around its smallest key
    keys = block["set_key"].to_numpy()
    lists = block["ngrams"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sets = np.split(lists.flatten().to_numpy(), np.cumsum(np.diff(lists.offsets.to_numpy()))[:-1])
    return pa.table({"a": keys, "b": keys[block_links(sets)]})


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id reachable by links).

    Words are runs without white space, A-Z lowered; a text of fewer than five words is one n-gram. Null
    and empty texts have no n-grams and are linked with nothing. Rows with a null doc_id take part, but
    never name a component; one linked to no named row gets null. Only doc_id and text are read.
    """
    spark = docs.sparkSession
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    described = written(describe_sets(docs), "set_prefixes")
    classes = described.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_doc"), F.min("n_shingles").alias("n")
    )
    classes = written(classes, "equal_sets")
    least = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * 4 / 5) / 10))
    sharing = shared_counts(described.where("n_shingles > 0"), buckets).join(classes, "set_key").where(F.col("shared") >= least)
    sharing = written(sharing.select("set_key", F.col("first_doc").alias("doc_id")), "sharing_sets")
    small = sharing.count() <= 1_000_000  # at most a few MB; a larger one is joined by a shuffle
    sent = lambda x: F.broadcast(x) if small else x
    whole = describe_sets(docs.join(sent(sharing.select("doc_id")), "doc_id", "left_semi"), whole=True)
    nameless = describe_sets(docs.where("doc_id is null"), whole=True).join(sent(sharing.where("doc_id is null").select("set_key")), "set_key", "left_semi")
    left = whole.unionByName(nameless).select("set_key", "n_shingles", "ngrams").dropDuplicates(["set_key"])
    left = written(left, "whole_sets")

    grams = left.select("set_key", "n_shingles", F.explode("ngrams").alias("gram"))
    holders = written(grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1"), "shared_ngrams")
    # An n-gram that one set holds comes first in its order, so only the shared ones need ranking.
    common = written(grams.join(holders, "gram").select("set_key", "n_shingles", F.struct("n", "gram").alias("x")), "ranked_ngrams")
    ranked = common.groupBy("set_key", "n_shingles").agg(F.sort_array(F.collect_list("x")).alias("x"))
    enough = F.ceil(F.col("n_shingles") * 4 / 5)
    first = ranked.where(F.size("x") >= enough).select(
        "set_key", F.explode(F.slice("x", 1, (F.size("x") - enough + 1).cast("int"))).alias("x")
    )
    first = written(first.select("set_key", F.col("x.gram").alias("gram")), "first_ngrams")
    hubs = written(first.groupBy("gram").agg(F.min("set_key").alias("hub"), F.count("*").alias("n")).where("n > 1"), "block_hubs")
    blocks = connected_components(first.join(hubs, "gram").select(F.col("set_key").alias("a"), F.col("hub").alias("b")).distinct())

    members = written(left.join(blocks.select(F.col("node").alias("set_key"), F.col("component").alias("block")), "set_key"), "block_members")
    parts = members.groupBy("block").agg(F.ceil(F.sum("n_shingles") * 2 / TREE_NGRAMS).alias("parts"))
    members = members.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("set_key"), "parts"))
    # Part i meets part j in the task (min, max); a block of one part is one task.
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda other: F.struct(F.least("part", other).alias("i"), F.greatest("part", other).alias("j")),
    )
    tasks = members.select("block", "set_key", "ngrams", "parts", F.explode(pairs).alias("pair"))
    tasks = tasks.where("pair.i < pair.j or parts = 1")
    found = tasks.groupBy("block", "pair").applyInArrow(lambda block: _search_block(block.select(["set_key", "ngrams"])), "a long, b long")
    groups = connected_components(written(found, "links"))

    named = classes.join(groups.withColumnRenamed("node", "set_key"), "set_key")
    heads = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    known = written(named.join(heads, "component").select("set_key", "component_id"), "linked_sets")
    alone = classes.join(known, "set_key", "left").select("set_key", F.coalesce("component_id", "first_doc").alias("component_id"))
    alone = written(alone, "set_components")
    return described.select("doc_id", "n_shingles", "set_key").join(alone, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are linked to one with a smaller doc_id; rows without a doc_id stay."""
    later = similar_groups(docs).where("component_id < doc_id").select(F.col("doc_id").alias("__doc"))
    return docs.join(written(later, "later_copies"), F.col("doc_id").cast("long") == F.col("__doc"), "left_anti")
