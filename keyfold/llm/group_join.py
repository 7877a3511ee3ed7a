"""Link texts of high Jaccard similarity through a token-group matrix; no link is missed.

Texts are sets of word shingles. Equal sets are joined into classes first. Similar classes, told by their smallest
shingle hashes, are then put into groups of bounded size, and the matrix holds which tokens occur in which
group: the union of its members' tokens. Two groups can only hold a link if they share enough tokens of
that matrix, and only the groups that do are opened, which means that their texts are read and compared.

The matrix needs few tokens. If two sets are similar, each lacks few tokens of the other, so they share some of
their rarest ones: with ``n`` tokens, at least ``SHARED`` of the rarest ``n - threshold * n + SHARED``. How rare a token
is comes from counts over all texts, in a table of fixed size; where tokens share a place in it, the order changes
and the result doesn't.

Groups are first opened with themselves and with neighbours that share smallest hashes. Most members of a family of
near copies are then known to belong together and are grouped anew, by component. Groups of one component are never
paired, so a family of thousands costs little more than as many single texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.shingles import mix, shingle_sets
from keyfold.llm.text_units import runs_of_rows
from keyfold.operators.components import components
from keyfold.session import run_folder, written

SHARED = 5
GROUP = 64  # classes in a group, at most
GROUP_SHINGLES = 500_000  # a group with as many takes no more members
SLOTS, SLICE = 1 << 20, 1 << 16  # places of the table of token counts, and of one row of it
RUN_BYTES = 4 << 20
_FACTORS = mix(np.arange(300, 303, dtype=np.uint64)) | np.uint64(1)


def _slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(44)).astype(np.int64)


def _sign(texts: DataFrame, words: int) -> DataFrame:
    """Each text's number of shingles, a 128-bit fingerprint of their set and its three smallest hashes. Rows with a
    ``slice`` hold a part of the token counts instead."""
    names = ["id", "n_shingles", "print_1", "print_2", "least_1", "least_2", "least_3", "slice", "counts"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for rows in runs_of_rows(batch, "text", RUN_BYTES):
                sets = shingle_sets(rows.column(1), words)
                counts += np.bincount(_slots(np.concatenate(sets)), minlength=SLOTS)
                columns = [[mix(s + np.uint64(seed)).sum(dtype=np.uint64) for s in sets] for seed in (1, 2)]
                columns += [[(s * factor).min() if len(s) else 0 for s in sets] for factor in _FACTORS]
                hashes = [pa.array(np.array(c, np.uint64).view(np.int64)) for c in columns]
                none = [pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())]
                sizes = pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([rows.column(0), sizes, *hashes, *none], names)
        parts = [(k, part) for k, part in enumerate(counts.reshape(-1, SLICE)) if part.any()]
        if parts:
            none = [pa.nulls(len(parts), pa.int64())] * 7
            number, held = pa.array([k for k, _ in parts], pa.int32()), pa.array([p.tobytes() for _, p in parts], pa.binary())
            yield pa.RecordBatch.from_arrays([*none, number, held], names)

    schema = ", ".join(f"{name} long" for name in names[:7]) + ", slice int, counts binary"
    return texts.mapInArrow(sign, schema)


def _frequency_levels(slices: DataFrame) -> np.ndarray:
    """How frequent the tokens of each slot are, on a logarithmic scale from 0 to 255."""

    def add(part: pa.Table) -> pa.Table:
        total = np.zeros(SLICE, np.int64)
        for counts in part["counts"]:
            total += np.frombuffer(counts.as_buffer(), np.int64)
        return pa.table({"slice": part["slice"][:1], "counts": pa.array([np.log2(total + 1).astype("f4").tobytes()])})

    levels = np.zeros((SLOTS // SLICE, SLICE), np.uint8)
    for part, counts in slices.groupBy("slice").applyInArrow(add, "slice int, counts binary").collect():
        levels[part] = np.minimum(np.frombuffer(counts, "f4") * 6, 255).astype(np.uint8)
    return levels.ravel()


def _rarest(texts: DataFrame, words: int, percent: int, levels: np.ndarray) -> DataFrame:
    """``id`` and the ``tokens`` of each text that a similar one shares at least ``SHARED`` of."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in runs_of_rows(batch, "text", RUN_BYTES):
                chosen = []
                for tokens in shingle_sets(rows.column(1), words):
                    n = min(len(tokens) + (-percent * len(tokens) // 100) + SHARED, len(tokens))
                    order = (levels[_slots(tokens)].astype(np.uint64) << np.uint64(56)) | (mix(tokens) >> np.uint64(8))
                    chosen.append(tokens[np.argsort(order)[:n]].view(np.int64))
                values = pa.array(chosen, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([rows.column(0), values], ["id", "tokens"])

    return texts.mapInArrow(choose, "id long, tokens array<long>")


def _grouped(classes: DataFrame) -> DataFrame:
    """``classes`` (``id``, ``n_shingles``, ``least_1`` to ``least_3``) with their ``group``, the id of its first member."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, group, held, shingles = None, None, 0, 0
        for batch in batches:
            groups = []
            for key, size, *least in zip(*(c.to_pylist() for c in batch.columns[:4]), strict=True):
                if least != last or held == GROUP or shingles >= GROUP_SHINGLES:
                    group, held, shingles = key, 0, 0
                last, held, shingles = least, held + 1, shingles + size
                groups.append(group)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(groups, pa.int64())], [*batch.schema.names, "group"])

    ordered = classes.select("id", "n_shingles", "least_1", "least_2", "least_3").orderBy("least_1", "least_2", "id")
    return ordered.mapInArrow(deal, "id long, n_shingles long, least_1 long, least_2 long, least_3 long, group long")


def _neighbours(members: DataFrame) -> DataFrame:
    """Pairs of groups to open first: each one with itself, and with the first that shares two smallest hashes with it."""
    pairs = members.where("id != group").select(F.col("group").alias("one"), F.col("group").alias("other"))
    for least in (["least_1", "least_3"], ["least_2", "least_3"]):
        firsts = members.groupBy(*least).agg(F.min("group").alias("first"), F.max("group").alias("last"))
        firsts = written(firsts.where("first < last").select(*least, F.col("first").alias("one")), "groups")
        near = members.select(*least, F.col("group").alias("other")).join(firsts, least).where("one < other")
        pairs = pairs.union(near.select("one", "other"))
    return pairs.distinct()


def _regrouped(members: DataFrame, known: DataFrame) -> DataFrame:
    """``id``, ``n_shingles``, ``group`` and ``component``: members of a ``known`` component are grouped with each
    other now, and only those that are still alone keep their group."""
    members = written(members.join(known, "id", "left"), "groups")
    parts = members.where("component IS NOT NULL").groupBy("component")
    parts = parts.agg(F.ceil(F.greatest(F.count(F.lit(1)) / GROUP, F.sum("n_shingles") / GROUP_SHINGLES)).alias("parts"))
    members = members.join(written(parts, "groups"), "component", "left")
    group = F.xxhash64("component", F.pmod(F.xxhash64("id"), "parts"))
    return members.select(
        "id", "n_shingles",
        F.when(F.col("parts").isNull(), F.col("group")).otherwise(group).alias("group"),
        F.coalesce("component", "id").alias("component"),
    )


def _by_id(texts: DataFrame, members: DataFrame) -> DataFrame:
    """One text for each id of ``members``, as a new table with buckets of ids: joins by id don't shuffle its texts."""
    spark = texts.sparkSession
    buckets, table = int(spark.conf.get("spark.sql.shuffle.partitions")), f"texts_by_id_{uuid.uuid4().hex}"
    rows = texts.join(members.select("id").hint("merge"), "id", "left_semi").dropDuplicates(["id"])
    rows.write.bucketBy(buckets, "id").option("path", run_folder(spark, "texts-by-id")).saveAsTable(table)
    return spark.table(table)


def _links(pairs: DataFrame, members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Open pairs of groups (``one``, ``other``; equal for a group alone) and link (``a``, ``b``) what is similar.
    ``members`` has each class's ``group`` and ``component``; what is known to belong together is not compared.
    ``texts`` has one row for each member."""

    def compare(cell: pa.Table) -> pa.Table:
        sets = shingle_sets(cell["text"].combine_chunks(), words)
        ids, groups, labels = (cell[name].to_numpy().copy() for name in ("id", "group", "component"))
        sizes, alone = np.array([len(s) for s in sets]), cell["one"][0].as_py() == cell["other"][0].as_py()
        others, links = np.flatnonzero(groups == cell["other"][0].as_py()), []
        for i in np.flatnonzero(groups == cell["one"][0].as_py()):
            alike = 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
            for k in others[alike & (others > i) if alone else alike]:
                if labels[k] != labels[i]:
                    shared = len(np.intersect1d(sets[i], sets[k], assume_unique=True))
                    if 100 * shared >= percent * (sizes[i] + sizes[k] - shared):
                        links.append((ids[i], ids[k]))
                        labels[labels == labels[k]] = labels[i]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    sides = pairs.select("one", "other", F.explode(F.array_distinct(F.array("one", "other"))).alias("group"))
    cells = sides.join(members.select("group", "id", "component"), "group")
    # Nothing bounds the number of opened groups, so they are never broadcast.
    wanted = written(texts.join(cells.select("id").distinct().hint("merge"), "id", "left_semi"), "texts")
    with_texts = cells.join(wanted.hint("merge"), "id")
    return written(with_texts.groupBy("one", "other").applyInArrow(compare, "a long, b long"), "links")


def _qualifying(tokens: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share enough tokens, in members of different components, to hold a link."""
    matrix = tokens.join(members, "id").select("group", "component", "n_shingles", F.posexplode("tokens").alias("place", "token"))
    # The largest set with which a set can be similar and share this token among its rarest.
    reach = F.floor((F.col("n_shingles") - F.col("place") + SHARED - 1) * (100 + percent) / percent) - F.col("n_shingles")
    matrix = matrix.groupBy("token", "group").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.max(reach).alias("reach"), F.min("n_shingles").alias("fewest"),
    )
    matrix = written(matrix.withColumn("only", F.when(F.col("low") == F.col("high"), F.col("low"))), "matrix")

    # Most tokens are in one group or component only. They are left out first, as they link nothing.
    tokens = matrix.groupBy("token").agg(F.count(F.lit(1)).alias("groups"), F.min("low").alias("low"), F.max("high").alias("high"))
    tokens = written(tokens.where("low < high AND groups > 1").select("token"), "matrix")
    shared = written(matrix.select("token", "group", "only", "reach", "fewest").join(tokens, "token"), "matrix")

    # A token's main component is the one that most of its groups belong to. Two of these are never paired.
    parts = shared.groupBy("token", "only").agg(F.count(F.lit(1)).alias("n"))
    size = F.when(F.col("only").isNotNull(), F.col("n")).otherwise(0)
    mains = written(parts.groupBy("token").agg(F.max_by("only", F.struct(size, "only")).alias("main")), "matrix")
    shared = shared.join(mains, "token").select(
        "token", "group", "only", "reach", "fewest", F.coalesce(F.col("only") == F.col("main"), F.lit(False)).alias("in_main")
    )
    shared = written(shared, "matrix")
    one, other = shared.where("NOT in_main").alias("one"), shared.alias("other")
    apart = ~F.coalesce(F.col("one.only") == F.col("other.only"), F.lit(False))
    once = F.col("other.in_main") | (F.col("one.group") < F.col("other.group"))
    within = (F.col("one.reach") >= F.col("other.fewest")) & (F.col("other.reach") >= F.col("one.fewest"))
    different = F.col("one.group") != F.col("other.group")
    met = one.join(other, (F.col("one.token") == F.col("other.token")) & different & apart & once & within)
    ends = [f("one.group", "other.group").alias(name) for f, name in ((F.least, "one"), (F.greatest, "other"))]
    met = met.groupBy(*ends).agg(F.count(F.lit(1)).alias("shared"))

    least_shared = F.least(F.lit(SHARED), F.ceil(percent * F.col("n_shingles") / 100))
    groups = members.groupBy("group").agg(
        F.min(least_shared).alias("needs"), F.min("n_shingles").alias("fewest"), F.max("n_shingles").alias("most")
    )
    for end in ("one", "other"):
        met = met.join(groups.select(F.col("group").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in groups.columns[1:]]), end)
    return met.where(
        (F.col("shared") >= F.least("needs_one", "needs_other"))
        & (100 * F.col("most_one") >= percent * F.col("fewest_other"))
        & (100 * F.col("most_other") >= percent * F.col("fewest_one"))
    ).select("one", "other")


def similar_text_groups(
    documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` (distinct shingles of ``words`` words) and ``component_id``, the smallest id
    that can be reached over links of at least ``percent`` similarity.

    A-Z count as a-z, and a text with fewer words is one shingle. A text without words, or NULL, is linked with
    nothing. Rows with equal ids count as one document each for their text but share the id's component; rows
    without an id are linked with nothing and have no component."""
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = written(_sign(texts, words), "signatures")
    levels = _frequency_levels(signed.where("slice IS NOT NULL"))
    signed = signed.where("slice IS NULL")
    tokens = written(_rarest(texts.where("id IS NOT NULL"), words, percent, levels), "tokens")

    linkable = signed.where("id IS NOT NULL AND n_shingles > 0")
    alike = ["n_shingles", "print_1", "print_2"]
    firsts = linkable.groupBy(*alike).agg(
        F.min("id").alias("first"), *[F.min(least).alias(least) for least in ("least_1", "least_2", "least_3")]
    )
    firsts = written(firsts, "classes")
    copies = linkable.select("id", *alike).join(firsts, alike).where("id != first")
    copies = copies.select(F.col("first").alias("a"), F.col("id").alias("b"))
    members = written(_grouped(firsts.withColumnRenamed("first", "id").dropDuplicates(["id"])), "groups")

    texts = _by_id(texts, members)
    single = members.withColumn("component", F.col("id"))
    links = _links(_neighbours(members), single, texts, words, percent)
    members = written(_regrouped(members, components(links)), "groups")
    links = links.union(_links(_qualifying(tokens.dropDuplicates(["id"]), members, percent), members, texts, words, percent))
    return signed.select("id", "n_shingles").join(components(links.union(copies)), "id", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
