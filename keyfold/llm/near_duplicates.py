"""Near-duplicate documents by a chosen-path similarity join over MinHash values.

Documents are sets of word shingles, and two are linked if their Jaccard similarity reaches a
threshold. Equal sets are joined into classes first, by a fingerprint, so copies cost nothing later.
Then independent trees branch the classes: a node picks a few MinHash coordinates (1 / threshold on
average), and its members go on together with those that share the value. Similar sets tend to stay
together, others part. In a node of few members all pairs become candidates. A node that stays large
compares its members with one of them and with the most central one, and branches on. So a group of
thousands of near copies gives a number of pairs in proportion to its size.

Candidates are filtered by a 64-bit sketch and confirmed on the full sets. First each class is
confirmed with its most similar candidate; the remaining pairs are only confirmed where they could
still join two components. Nodes that are large after the last level hold families of similar texts,
which more branching would not part. Such nodes are put together where they share members, and all
members of different components are compared, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.shingles import mix, shingle_sets
from keyfold.llm.text_units import runs_of_rows
from keyfold.operators.components import components
from keyfold.session import written

COORDINATES = 64
# Trees are independent; one keeps a pair at the threshold together with a chance of about 0.7.
TREES = 10
LEVELS = 6
STEP = 2  # coordinates that one level branches on
LEAF = 12
CENTRE_BITS = 32  # of the sketch, enough to tell which member is the most central
BLOCK_BYTES = 4 << 20  # of text; one task compares two blocks at a time

_FACTORS = mix(np.arange(100, 100 + COORDINATES, dtype=np.uint64)) | np.uint64(1)


def signatures(texts: pa.Array, words: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Each text's shingles, and its MinHash values (a row of 32-bit numbers; 0 for an empty set)."""
    sets = shingle_sets(texts, words)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    values = np.zeros((len(sets), COORDINATES), np.uint32)
    full = np.flatnonzero(sizes)
    if len(full):
        every = np.concatenate([sets[i] for i in full])
        starts = np.cumsum(sizes[full]) - sizes[full]
        for k, factor in enumerate(_FACTORS):
            values[full, k] = np.minimum.reduceat(((every * factor) >> np.uint64(32)).astype(np.uint32), starts)
    return sets, values


def _sign(documents: DataFrame, words: int) -> DataFrame:
    """Rows of id, n_shingles, a 128-bit fingerprint of the set, a 64-bit sketch and the MinHash values."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in runs_of_rows(batch, "text"):
                sets, values = signatures(rows.column(1), words)
                fingerprints = [
                    pa.array(np.array([mix(s + np.uint64(seed)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64))
                    for seed in (1, 2)
                ]
                # The lowest bits of the values: they differ half as often as the values do.
                bits = (mix(values.astype(np.uint64)) & np.uint64(1)) << np.arange(COORDINATES, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        *fingerprints,
                        pa.array(bits.sum(1, dtype=np.uint64).view(np.int64)),
                        pa.array(values.view(np.int32).tolist(), pa.list_(pa.int32())),
                    ],
                    ["id", "n_shingles", "print_1", "print_2", "sketch", "values"],
                )

    return documents.mapInArrow(
        sign, "id long, n_shingles long, print_1 long, print_2 long, sketch long, values array<int>"
    )


def _branches(node: Column, values: Column, threshold: float) -> Column:
    """The children of ``node`` that a member with ``values`` goes to: one, and sometimes a second one,
    so that there are as many on average as keep a pair at the threshold alive."""
    second = F.pmod(F.xxhash64(node, F.lit("second")), F.lit(1000)) < round(1000 * (threshold**-STEP - 1))

    def child(k: int) -> Column:
        chosen = [F.pmod(F.xxhash64(node, F.lit(k), F.lit(i)), F.lit(COORDINATES)).cast("int") for i in range(STEP)]
        return F.xxhash64(node, F.lit(k), *[F.get(values, c) for c in chosen])

    return F.when(second, F.array(child(0), child(1))).otherwise(F.array(child(0)))


def _apart(one: Column, other: Column) -> Column:
    """How many bits of two sketches differ."""
    return F.bit_count(one.bitwiseXOR(other))


def _most_apart(threshold: float) -> int:
    """Five standard deviations above the differing bits that sets at the threshold have on average."""
    differing = (1 - threshold) / 2
    return int(COORDINATES * differing + 5 * sqrt(COORDINATES * differing * (1 - differing)))


def _roots(values: Column) -> Column:
    """The node of every tree in which a set starts, after the first branches."""
    nodes = []
    for tree in range(TREES):
        chosen = np.random.default_rng(tree).choice(COORDINATES, STEP, replace=False).tolist()
        nodes.append(F.xxhash64(F.lit(tree), *[F.get(values, F.lit(c)) for c in chosen]))
    return F.array(*nodes)


def _pairs_with(members: DataFrame, chosen: Column, most: int) -> DataFrame:
    """Each member with the node's ``chosen`` member, if their sketches are close."""
    pairs = members.where(F.col("id") != chosen["id"]).select(
        F.least("id", chosen["id"]).alias("a"),
        F.greatest("id", chosen["id"]).alias("b"),
        _apart(F.col("sketch"), chosen["sketch"]).alias("apart"),
    )
    return pairs.where(F.col("apart") <= most)


def _with_centre(members: DataFrame) -> DataFrame:
    """``members`` of large nodes with ``centre``, the member closest to what most sketches of the node
    have at each of the first bits."""
    ones = [F.sum(F.getbit("sketch", F.lit(k)).cast("int")).alias(f"ones_{k}") for k in range(CENTRE_BITS)]
    usual = F.lit(0).cast("long")
    for k in range(CENTRE_BITS):
        usual = usual.bitwiseOR(F.shiftleft((2 * F.col(f"ones_{k}") > F.col("n")).cast("long"), k))
    nodes = members.groupBy("node").agg(F.count(F.lit(1)).alias("n"), *ones).select("node", usual.alias("usual"))
    first_bits = F.col("sketch").bitwiseAND(F.lit((1 << CENTRE_BITS) - 1))
    far = members.join(nodes, "node").select("node", "id", "sketch", _apart(first_bits, F.col("usual")).alias("far"))
    centres = far.groupBy("node").agg(F.min(F.struct("far", "id", "sketch")).alias("centre"))
    return members.join(centres, "node")


def _candidates(classes: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Pairs of classes that may be similar (``a`` < ``b``, and ``apart``, their differing sketch bits),
    and the members (``node``, ``id``) of nodes that are still large after the last level."""
    most = _most_apart(threshold)
    members = classes.select("id", "sketch", F.explode(_roots(F.col("values"))).alias("node"))
    found = []
    for level in range(LEVELS):
        members = written(members, "branches")
        nodes = members.groupBy("node").agg(
            F.count(F.lit(1)).alias("size"), F.min(F.struct(F.xxhash64("id", "node"), "id", "sketch")).alias("random")
        )
        members = written(members.join(nodes.where("size > 1"), "node"), "branches")
        small = members.where(F.col("size") <= LEAF).select("node", "id", "sketch")
        one, other = small.alias("one"), small.alias("other")
        near = (F.col("one.node") == F.col("other.node")) & (F.col("one.id") < F.col("other.id"))
        bits = _apart(F.col("one.sketch"), F.col("other.sketch"))
        pairs = one.join(other, near & (bits <= most))
        found.append(written(pairs.select(F.col("one.id").alias("a"), F.col("other.id").alias("b"), bits.alias("apart")), "pairs"))
        members = members.where(F.col("size") > LEAF)
        if members.isEmpty():
            break
        pairs = _pairs_with(members, F.col("random"), most).union(_pairs_with(_with_centre(members), F.col("centre"), most))
        found.append(written(pairs, "pairs"))
        if level + 1 == LEVELS:
            break
        members = members.select("id", "sketch", "node").join(classes.select("id", "values"), "id")
        members = members.select("id", "sketch", F.explode(_branches(F.col("node"), F.col("values"), threshold)).alias("node"))
    return written(reduce(DataFrame.union, found).distinct(), "candidates"), members.select("node", "id")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs_of_rows(batch, "text_a"):
                for rows in runs_of_rows(run, "text_b"):
                    alike = []
                    for one, other in zip(shingle_sets(rows.column(2), words), shingle_sets(rows.column(3), words), strict=True):
                        shared = len(np.intersect1d(one, other, assume_unique=True))
                        alike.append(100 * shared >= percent * (len(one) + len(other) - shared))
                    yield rows.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    with_texts = pairs.select("a", "b").join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    with_texts = with_texts.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_texts.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def _blocks(members: DataFrame) -> DataFrame:
    """``members`` (``node``, ``id``, ``component``, ``bytes``) once for each pair of blocks (``one``, ``other``) that
    they are compared in, with their own ``block``.

    A node's largest component has blocks of its own, which are not compared with each other."""
    parts = members.groupBy("node", "component").agg(F.sum("bytes").alias("bytes"))
    nodes = parts.groupBy("node").agg(
        F.max_by("component", F.struct("bytes", "component")).alias("main"),
        F.ceil(F.max("bytes") / BLOCK_BYTES).alias("n_main"),
        F.ceil((F.sum("bytes") - F.max("bytes")) / BLOCK_BYTES).alias("n_rest"),
    )
    in_main = F.col("component") == F.col("main")
    salt = F.xxhash64("id", "node")
    block = F.when(in_main, F.col("n_rest") + F.pmod(salt, "n_main")).otherwise(F.pmod(salt, "n_rest"))
    last = F.when(in_main, F.col("n_rest")).otherwise(F.col("n_rest") + F.col("n_main")) - 1
    dealt = members.join(nodes, "node").select("node", "id", "component", block.alias("block"), last.alias("last"))
    dealt = dealt.select("node", "id", "component", "block", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("with"))
    return dealt.select(
        "node", "id", "component", "block", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other")
    )


def _links_across(large: DataFrame, groups: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join different components of ``groups`` within a family of ``large`` nodes: nodes
    with members of several components, put together where they share members. Every pair of such members
    is compared on its full sets, unless links found before have joined the two."""

    def compare(cell: pa.Table) -> pa.Table:
        sets = shingle_sets(cell["text"].combine_chunks(), words)
        ids, labels, block = (cell[name].to_numpy().copy() for name in ("id", "component", "block"))
        others = np.flatnonzero(block == cell["other"][0].as_py())
        sizes = np.array([len(sets[k]) for k in others])
        ends = np.cumsum(sizes)
        known, places = np.unique(np.concatenate([sets[k] for k in others]), return_inverse=True)
        known = np.append(known, np.uint64(0))  # so that a search always ends within it
        held = np.zeros(len(known), np.int32)
        links = []
        for i in np.flatnonzero(block == cell["one"][0].as_py()):
            if (labels[others] == labels[i]).all():
                continue
            own = np.searchsorted(known[:-1], sets[i])
            own = own[known[own] == sets[i]]
            held[own] = 1
            upto = np.append(0, np.cumsum(held[places]))
            held[own] = 0
            shared = upto[ends] - upto[ends - sizes]
            for k in others[100 * shared >= percent * (len(sets[i]) + sizes - shared)]:
                if labels[k] != labels[i]:
                    links.append((ids[i], ids[k]))
                    labels[labels == labels[k]] = labels[i]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    members = large.join(groups, "id", "left").select("node", "id", F.coalesce("component", "id").alias("component"))
    nodes = members.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    split = members.join(nodes.where("low < high"), "node")
    # A member's nodes are as few as the trees and their branches. The least of them is linked with the others.
    held = split.groupBy("id", "component").agg(F.sort_array(F.collect_set("node")).alias("nodes"))
    held = written(held.select("id", "component", "nodes", F.get("nodes", F.lit(0)).alias("node")), "families")
    near = held.select("node", F.explode(F.slice("nodes", 2, F.size("nodes"))).alias("other")).distinct()
    families = components(near.select(F.col("node").alias("a"), F.col("other").alias("b")))
    members = held.join(families.select(F.col("id").alias("node"), F.col("component").alias("family")), "node", "left")
    members = members.select("id", "component", F.coalesce("family", "node").alias("node"))
    members = written(members, "families")
    texts = rows.join(members.select("id").hint("merge"), "id", "left_semi").dropDuplicates(["id"])
    texts = written(texts.withColumn("bytes", F.octet_length("text")), "texts")
    blocks = _blocks(members.join(texts.select("id", "bytes"), "id"))
    with_texts = blocks.join(texts.select("id", "text").hint("merge"), "id")
    return with_texts.groupBy("node", "one", "other").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(
    documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` (distinct shingles of ``words`` words) and ``component_id``, the smallest id
    that can be reached over links of at least ``percent`` similarity.

    A-Z count as a-z, and a text with fewer words is one shingle. A text without words, or NULL, is
    linked with nothing. Rows with equal ids count as one document each for its text but share the
    id's component; rows without an id are left out of all links and have no component."""
    threshold = percent / 100
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = written(_sign(rows, words), "signatures")
    linkable = signed.where("id IS NOT NULL AND n_shingles > 0")
    alike = ["n_shingles", "print_1", "print_2"]
    firsts = linkable.groupBy(*alike).agg(F.min("id").alias("class"), F.min_by("sketch", "id").alias("sketch"))
    copies = linkable.select("id", *alike).join(firsts.drop("sketch"), alike).select("id", "class")
    copies = written(copies.distinct(), "classes")
    classes = linkable.select("id", "sketch", "values", *alike).join(
        firsts.select(F.col("class").alias("id"), *alike), ["id", *alike], "left_semi"
    )
    classes = written(classes.select("id", "sketch", "values").dropDuplicates(["id"]), "classes")

    pairs, large = _candidates(classes, threshold)
    ends = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    # Nothing bounds the number of candidates, so they are never broadcast.
    texts = written(rows.join(ends.hint("merge"), "id", "left_semi").dropDuplicates(["id"]), "texts")
    both = pairs.union(pairs.select("b", "a", "apart"))
    best = both.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))
    best = best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = written(_confirmed(best, texts, words, percent), "links")

    known = components(links)
    group_a, group_b = (known.select(F.col("id").alias(end), F.col("component").alias(f"group_{end}")) for end in "ab")
    apart = ~F.coalesce(F.col("group_a"), F.col("a")).eqNullSafe(F.coalesce(F.col("group_b"), F.col("b")))
    open_pairs = pairs.join(best, ["a", "b"], "left_anti").join(group_a, "a", "left").join(group_b, "b", "left").where(apart)
    found = written(_confirmed(open_pairs, texts, words, percent), "links")
    # Many of these links join the same two components, and one of them is enough.
    found = found.join(group_a, "a", "left").join(group_b, "b", "left")
    found = found.select(F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b")).distinct()
    links = known.select(F.col("component").alias("a"), F.col("id").alias("b")).union(found)
    links = links.union(copies.where("id != class").select(F.col("class").alias("a"), F.col("id").alias("b")))
    groups = components(links)
    across = written(_links_across(large, groups, rows, words, percent), "links")
    if not across.isEmpty():
        groups = components(across.union(groups.select("id", "component")))
    return signed.select("id", "n_shingles").join(groups, "id", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def keep_one_of_each_group(
    documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``documents`` without those that have a near duplicate with a smaller id, directly or over others.
    Rows without an id stay."""
    groups = near_duplicate_groups(documents, words, percent, id_column, text_column)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias(id_column)).distinct()
    return documents.join(copies.hint("merge"), id_column, "left_anti").select(*documents.columns)
