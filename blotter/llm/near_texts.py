"""Exact join of texts by the Jaccard similarity of their word shingles.

1. Texts with equal shingle sets form a class; one text stands for it.
2. Similar sets differ in few shingles.  Shingles are dealt into more parts
   than two linked sets can differ in, so such sets agree in a whole part.
   Classes with an equal part are gathered into clusters; a part holds about
   ten shingles, so unrelated texts do not meet.  Below a similarity of
   ``PARTS_FROM`` parts would be too small for that.  There each set keeps the
   rarest shingles among its smallest hashes, so many that linked sets keep one
   in common, and classes that keep the same shingle are gathered.
3. Every set is compared with its cluster's hub.  The sets that are not linked
   with the hub are compared with all of the cluster by signature trees, two
   blocks of bounded size at a time; sets linked with the hub are connected already and
   need no comparison with each other.
4. The links' connected components are the groups of near texts.

No link between different sets is lost, and no group is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.signature_tree import SignatureTree, linked, possible_pairs
from blotter.operators.near_repeats import connected_components
from blotter.session import ensure_checkpoint_dir, new_scratch_path

# Sets of a block; a task holds two blocks at a time.
BLOCK_SETS = 1000

# Least similarity in per cent at which whole parts are compared.
PARTS_FROM = 90

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * _ODD[3]
    return x ^ x >> np.uint64(29)


def shingle_set(text: str, size: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted hashes of the text's distinct runs of ``size`` words; all words as one run if there are fewer.

    Words lie between ASCII white space; the letters A to Z count as lower case.
    """
    words = text.encode(errors="surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, np.uint64(size))
    for k in range(size):
        runs = _mixed(runs * _ODD[0] + codes[k : len(words) - size + 1 + k])
    return np.unique(runs)


def _part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set, under the two dealings that it may share with a linked set.

    Sizes are cut into classes so wide that linked sets lie in the same or in
    neighbouring ones; a dealing serves a class and the next.
    """
    ratio = 100 / percent
    own = int(np.log(len(shingles)) / np.log(ratio) + 1e-9)
    found = [np.zeros(0, np.uint64)]
    for dealing in (own - 1, own):
        largest = ratio ** (dealing + 2) + 1
        differing = int(2 * largest * (100 - percent) / (100 + percent))
        if not differing:
            continue  # linked sets of these sizes are equal
        # Of so many parts, linked sets agree in one more than are spare.
        spare = 2 if largest >= 64 else 0
        parts = differing + 1 + spare
        part = (_mixed(shingles) % np.uint64(parts)).astype(np.int64)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part, _mixed(shingles * _ODD[1]))
        salt = np.array([dealing + 2], np.uint64) * _ODD[2]
        keys = _mixed(sums + (np.arange(parts).astype(np.uint64) + np.uint64(1)) * _ODD[0] + salt)
        filled = np.bincount(part, minlength=parts) > 0
        # Empty parts agree with any others; they need not count while they are no more than the spare ones.
        found.append(keys[filled] if parts - filled.sum() <= spare else keys)
    return np.concatenate(found)


def _overlap(size: int, percent: int) -> int:
    """How many common shingles of two linked sets are looked at, if the smaller has ``size``."""
    return min(_least_shared(size, percent), max(1, size // 10))


def _least_shared(size: int, percent: int) -> int:
    """Fewest shingles that a set of ``size`` shares with a linked set."""
    return -(-size * percent // 100)


def compared_part(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The smallest hashes of a set, and how many of them a linked set has among its own smallest ones.

    The first k common shingles of linked sets are among the first
    ``size - least shared + k`` of each; k follows the smaller of the two sets.
    """
    size = len(shingles)
    length = size - _least_shared(size, percent) + _overlap(size, percent)
    return shingles[:length], _overlap(_least_shared(size, percent), percent)


def _rarest(parts: DataFrame) -> DataFrame:
    """The keys ``doc_id, key`` of which linked sets have one in common; ``shared`` of the given ones are common to them."""
    counts = parts.groupBy("key").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    # One number orders keys by their sets and names them: 15 bits of the count, 48 of the key.
    ranked = F.shiftleft(F.least("sets", F.lit(32767)), 48).bitwiseOR(F.shiftrightunsigned("key", 16))
    common = parts.join(counts, "key").groupBy("doc_id", "shared").agg(F.array_sort(F.collect_list(ranked)).alias("keys"))
    # One of the shared keys is left without the ``shared - 1`` commonest.
    rarest = F.slice("keys", F.lit(1), F.size("keys") - F.col("shared") + 1)
    return common.where("size(keys) >= shared").select("doc_id", F.explode(rarest).alias("key")).checkpoint()


def near_text_groups(
    docs: DataFrame, shingle_words: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two texts are linked when their shingle sets' intersection is at least
    ``percent`` per cent of the union; ``component_id`` is the smallest id that
    links lead to.  Null and empty texts are linked with nothing.  Ids are
    whole numbers; rows that share an id are one node, and rows with a null id
    keep a null component.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sizes, digests, keys, shared = [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), shingle_words, hashes)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                part, least = compared_part(shingles, percent)
                if percent >= PARTS_FROM and len(shingles):
                    part = _part_keys(shingles, percent)
                keys.append(part.view(np.int64))
                shared.append(least)
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(shared, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "keys", "shared"])

    path = new_scratch_path(spark, "near-texts")
    schema = "doc_id long, n_shingles long, digest binary, keys array<long>, shared int"
    rows.mapInArrow(describe, schema).write.parquet(f"{path}/sets")
    sets = spark.read.schema(schema).parquet(f"{path}/sets")

    full = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = full.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = full.select("doc_id", "digest").join(classes, "digest").select("doc_id", "first_id")
    copies.write.parquet(f"{path}/copies")
    copies = spark.read.parquet(f"{path}/copies")
    heads = copies.where("doc_id = first_id").select("doc_id").distinct()

    parts = full.join(heads, "doc_id").select("doc_id", "shared", F.explode("keys").alias("key"))
    parts = parts.drop("shared") if percent >= PARTS_FROM else _rarest(parts)
    shared = parts.groupBy("key").agg(F.min("doc_id").alias("v"), F.max("doc_id").alias("last")).where("v < last")
    meets = parts.join(shared, "key").where("doc_id > v").select(F.col("doc_id").alias("u"), "v").distinct()
    clusters = connected_components(_both_ways(meets)).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    clusters = clusters.checkpoint()

    links = _links(rows, clusters, path, shingle_words, percent)
    groups = connected_components(_both_ways(links)).select(F.col("node").alias("first_id"), "component")
    placed = copies.join(groups, "first_id", "left").select("doc_id", F.coalesce("component", "first_id").alias("component")).distinct()
    return sets.join(placed, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _both_ways(links: DataFrame) -> DataFrame:
    """Each link in both directions, from one evaluation of ``links``."""
    there, back = F.struct(F.col("u").alias("u"), F.col("v").alias("v")), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))
    return links.where("u != v").select(F.inline(F.array(there, back))).distinct()


def _links(rows: DataFrame, clusters: DataFrame, path: str, shingle_words: int, percent: int) -> DataFrame:
    """Links ``u, v`` that connect what is linked within each cluster."""
    spark = rows.sparkSession

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            found = [shingle_set(text.as_py(), shingle_words, hashes).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["cluster"], batch["doc_id"], pa.array(found, pa.binary())], ["cluster", "doc_id", "shingles"])

    schema = "cluster long, doc_id long, shingles binary"
    texts = rows.join(clusters, "doc_id").select("cluster", "doc_id", "text")
    texts.mapInArrow(shingled, schema).write.parquet(f"{path}/clustered")
    members = spark.read.schema(schema).parquet(f"{path}/clustered")

    hubs = members.where("doc_id = cluster").select("cluster", F.col("shingles").alias("hub"))
    hubs = hubs.dropDuplicates(["cluster"])

    def against_hub(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [linked(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64), percent) for a, b in zip(batch["shingles"], batch["hub"])]
            yield pa.RecordBatch.from_arrays([batch["cluster"], batch["doc_id"], pa.array(near, pa.bool_())], ["cluster", "doc_id", "near"])

    compared = members.join(hubs, "cluster").mapInArrow(against_hub, "cluster long, doc_id long, near boolean")
    compared.write.parquet(f"{path}/compared")
    compared = spark.read.parquet(f"{path}/compared")

    open_clusters = compared.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.count_if(~F.col("near")).alias("rest")).where("rest > 0 AND size > 2")
    placed = _block_pairs(members.join(compared, ["cluster", "doc_id"]).join(open_clusters, "cluster"))

    def search(table: pa.Table) -> pa.Table:
        asking, others = table.filter(table["asks"]), table.filter(table["answers"])
        others = others.set_column(others.schema.get_field_index("asks"), "asks", pa.array([False] * len(others), pa.bool_()))
        table = pa.concat_tables([asking, others])
        return pa.table(dict(zip("uv", _search(table, percent))), pa.schema([("u", pa.int64()), ("v", pa.int64())]))

    # Dealt by block as well, so that a large cluster's blocks go to different tasks.
    found = placed.repartition("cluster", "first", "second").groupBy("cluster", "first", "second").applyInArrow(search, "u long, v long")
    hub_links = compared.where("near AND doc_id != cluster").select(F.col("doc_id").alias("u"), F.col("cluster").alias("v"))
    return hub_links.unionByName(found)


def _block_pairs(members: DataFrame) -> DataFrame:
    """Every set once for each pair of blocks ``first, second`` that it is compared in.

    ``members`` has, for each set, whether it is ``near`` the hub, and its
    cluster's ``size`` and number of sets that are not (``rest``).  These have
    blocks of their own.  They meet each other and all other sets once: what
    ``asks`` in a pair of blocks is compared with what ``answers``.
    """
    near, hashed = F.col("near"), F.xxhash64("doc_id")
    asking = F.ceil(F.col("rest") / BLOCK_SETS).cast("int")
    # A small cluster is a single block.
    others = F.when(F.col("size") <= BLOCK_SETS, 0).otherwise(F.ceil((F.col("size") - F.col("rest")) / BLOCK_SETS)).cast("int")
    near_block = F.when(others > 0, asking + F.pmod(hashed, F.greatest(others, F.lit(1)))).otherwise(0)
    own = F.when(near, near_block).otherwise(F.pmod(hashed, asking)).cast("int")
    met = F.sequence(F.lit(0), F.when(near, asking).otherwise(asking + others) - 1)
    placed = members.select("cluster", "doc_id", "near", "shingles", own.alias("own"), F.explode(met).alias("met"))
    first, second = F.least("own", "met"), F.greatest("own", "met")
    asks, answers = ~near & (F.col("own") == first), F.col("own") == second
    return placed.select("cluster", first.alias("first"), second.alias("second"), "doc_id", "near", "shingles", asks.alias("asks"), answers.alias("answers"))


def _search(table: pa.Table, percent: int) -> tuple[list[int], list[int]]:
    """Links from the asking sets of a block to its other sets, without those that connect nothing new.

    Which links are left out does not depend on the order of rows, so a task that runs again finds the same ones.
    """
    table = table.sort_by([("doc_id", "ascending"), ("asks", "ascending")])
    rows = table.select(["doc_id", "near", "asks"]).to_pylist()
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["shingles"]]
    group = {row["doc_id"]: row["doc_id"] if not row["near"] else -1 for row in rows}  # -1: linked with the hub

    def root(x: int) -> int:
        while x in group and group[x] != x:
            group[x] = group.get(group[x], group[x])
            x = group[x]
        return x

    asking = [i for i, row in enumerate(rows) if row["asks"]]
    others = [i for i, row in enumerate(rows) if not row["asks"]]
    found: tuple[list[int], list[int]] = ([], [])
    if not asking or not others:
        return found
    words = 1 << int(np.ceil(np.log2(max(1, max(len(x) for x in sets) / 16))))
    words = min(words, 256)
    tree = SignatureTree([sets[i] for i in others], words)
    for start in range(0, len(asking), 64):
        own = asking[start : start + 64]
        for a, b in zip(*possible_pairs(SignatureTree([sets[i] for i in own], words), tree, percent)):
            i, j = own[a], others[b]
            u, v = root(rows[i]["doc_id"]), root(rows[j]["doc_id"])
            if u != v and linked(sets[i], sets[j], percent):
                group[max(u, v)] = min(u, v)
                found[0].append(rows[i]["doc_id"])
                found[1].append(rows[j]["doc_id"])
    return found
