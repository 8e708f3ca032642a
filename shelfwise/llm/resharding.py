"""Resharding that moves the fewest bytes.

A minimum-cost flow from the old shards' sizes to the new shards' capacities
says how many bytes go from where to where. Blocks of rows, which never part
equal texts, carry the flow out, and only shards that gain or lose a block are
written again.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window, functions as F

from shelfwise.llm.columns import free_name
from shelfwise.session import scratch_dir

BLOCKS = 8192
#: A text whose copies fill more than half a shard is spread in units of about this part of a shard.
UNITS = 16
#: What the result says about a document beside its own columns.
PLACE = ("size", "text_crc32", "old_shard", "shard", "slot")


def cheapest_moves(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes from each old to each new shard, at the least cost: keeping a byte in place is free, moving it costs one.

    Augments along cheapest paths until everything is placed. ``capacities`` must have room for all.
    """
    old, new = len(sizes), len(capacities)
    left, room = list(sizes), list(capacities)
    flow: dict[tuple[int, int], int] = defaultdict(int)
    while any(left):
        cost = [0 if x else float("inf") for x in left] + [float("inf")] * new
        came: dict[int, int] = {}
        changed = True
        while changed:  # Bellman-Ford, as taking a move back has a negative cost
            changed = False
            for i in range(old):
                for j in range(new):
                    price = int(i != j)
                    if cost[i] + price < cost[old + j]:
                        cost[old + j], came[old + j], changed = cost[i] + price, i, True
                    if flow[i, j] and cost[old + j] - price < cost[i]:
                        cost[i], came[i], changed = cost[old + j] - price, old + j, True
        end = min((j for j in range(new) if room[j]), key=lambda j: cost[old + j])
        path = [old + end]
        while path[-1] in came and not (path[-1] < old and left[path[-1]] and cost[path[-1]] == 0):
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path, strict=False))
        most = min([room[end], left[path[-1]], *(flow[b, a - old] for a, b in steps if a >= old)])
        for a, b in steps:
            if a < old:
                flow[a, b - old] += most
            else:
                flow[b, a - old] -= most
        left[path[-1]] -= most
        room[end] -= most
    return {k: v for k, v in flow.items() if v}


def place_blocks(blocks: list[tuple[int, int, int]], shards: int) -> dict[int, int]:
    """New shard of each block (number, old shard, bytes), with near equal shards and the fewest bytes moved."""
    sizes = [0] * (max((old for _, old, _ in blocks), default=0) + 1)
    for _, old, size in blocks:
        sizes[old] += size
    total = sum(sizes)
    capacities = [total * (k + 1) // shards - total * k // shards for k in range(shards)]
    need: dict[int, dict[int, int]] = defaultdict(dict)
    for (old, new), size in cheapest_moves(sizes, capacities).items():
        need[old][new] = size
    left, placed = list(capacities), {}
    for number, old, size in sorted(blocks, key=lambda b: (-b[2], b[0])):
        goals = need[old]
        new = max(goals, key=lambda k: (goals[k], k == old, -k)) if goals else old % shards
        if goals and goals[new] < size:  # the flow's parts are used up to less than a block: where there is most room
            new = max(range(shards), key=lambda k: (left[k], k == old, -k))
        if new in goals:
            goals[new] -= size
        left[new] -= size
        placed[number] = new
    return placed


def reshard(documents: DataFrame, old_shards: int, shards: int, folder: str | None = None) -> DataFrame:
    """Moves the documents to their new shards, and returns the new layout with each document's place.

    Shards that gain or lose rows are written with all columns to ``folder``,
    by default a new one among the shared checkpoints. The rows returned are
    read from there, those of unchanged shards from ``documents``: the
    documents' columns, size, text_crc32, old_shard, shard, and slot, the
    position in the shard, gapless from 0. If the documents have a column of
    such a name, theirs stays and the new one gets an underscore more. ``size``
    is the text's UTF-8 bytes plus one; a null text counts as empty. The old
    layout deals texts to ``old_shards`` by hash. Equal texts share a shard,
    unless they alone exceed half of one: then they are spread by their other
    columns. Repeated rows keep a slot each.
    """
    spark, own = documents.sparkSession, documents.columns
    names = {c: free_name(documents, c) for c in PLACE}
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + F.lit(1)).cast("long")
    block = F.pmod(F.xxhash64(text), F.lit(old_shards * max(BLOCKS // old_shards, 1)))
    sizes = documents.select(block.alias("block"), F.xxhash64(text).alias("hash"), size.alias("size"))
    weight = {(b["block"], 0): b["bytes"] for b in sizes.groupBy("block").agg(F.sum("size").alias("bytes")).collect()}
    total = sum(weight.values())
    large = [k[0] for k, n in weight.items() if 2 * n * shards > total]
    # Texts that are half a shard or more: fewer than two for each shard.
    common = {} if not large else {
        t["hash"]: -(-t["bytes"] * UNITS * shards // total)
        for t in sizes.where(F.col("block").isin(large)).groupBy("hash").agg(F.sum("size").alias("bytes")).where(2 * shards * F.col("bytes") > total).collect()}
    unit = F.lit(0)
    if common:
        # Derived from the row itself, so that it is the same whenever it is computed.
        parts = F.create_map(*(F.lit(int(x)) for pair in common.items() for x in pair))[F.xxhash64(text)]
        row = F.xxhash64(*[F.to_json(F.struct(c)) if "map<" in kind else F.col(c) for c, kind in documents.dtypes])
        unit = F.coalesce(F.pmod(row, parts) + 1, F.lit(0)).cast("int")
        split = documents.where(F.xxhash64(text).isin(list(common))).groupBy(block.alias("block"), unit.alias("unit")).agg(F.sum(size).alias("bytes"))
        for u in split.collect():
            weight[u["block"], u["unit"]] = u["bytes"]
            weight[u["block"], 0] -= u["bytes"]
    keys = sorted(weight)
    placed = place_blocks([(i, k[0] % old_shards, weight[k]) for i, k in enumerate(keys)], shards)
    changed = sorted({x for i, k in enumerate(keys) if placed[i] != k[0] % old_shards for x in (placed[i], k[0] % old_shards)})

    plan = spark.createDataFrame([(*k, placed[i]) for i, k in enumerate(keys)], "block bigint, unit int, shard int")
    rows = (documents.select(F.struct("*").alias("row"), block.alias("block"), unit.alias("unit")).join(F.broadcast(plan), ["block", "unit"])
            .select("row", F.pmod("block", F.lit(old_shards)).cast("int").alias("old_shard"), "shard"))
    folder = folder or scratch_dir(spark, "shards")
    files = rows.select("row.*", F.col("old_shard").alias(names["old_shard"]), F.col("shard").alias(names["shard"]))
    write_changed_shards(files, folder, changed, names["old_shard"], names["shard"])
    stored = spark.read.schema(files.drop(names["old_shard"]).schema).parquet(folder)
    layout = _stored_places(stored.select(F.struct(*own).alias("row"), F.col(names["shard"]).alias("shard"), F.col("_metadata.file_path").alias("file"),
                                          F.col("_metadata.row_index").alias("index")))
    if len(changed) < shards:
        layout = layout.unionByName(_places(rows.where(~F.col("shard").isin(changed)).select("row", "shard"), old_shards))
    text = F.coalesce("row.text", F.lit(""))
    place = {"size": (F.octet_length(text) + F.lit(1)).cast("long"), "text_crc32": F.crc32(text.cast("binary")),
             "old_shard": F.pmod(F.pmod(F.xxhash64(text), F.lit(old_shards * max(BLOCKS // old_shards, 1))), F.lit(old_shards)).cast("int"),
             "shard": F.col("shard"), "slot": F.col("slot")}
    return layout.select("row.*", *[column.alias(names[c]) for c, column in place.items()])


def _stored_places(layout: DataFrame) -> DataFrame:
    """The stored rows with their slot: where they stand in their shard's files, taken by name."""
    before = (layout.groupBy("shard", "file").count()
              .selectExpr("file", "sum(count) over (partition by shard order by file) - count as before"))
    return layout.join(F.broadcast(before), "file").select("row", "shard", (F.col("before") + F.col("index")).alias("slot"))


def _places(rows: DataFrame, old_shards: int) -> DataFrame:
    """Rows of unchanged shards with their slot, numbered block by block."""
    block = F.pmod(F.xxhash64(F.coalesce("row.text", F.lit(""))), F.lit(old_shards * max(BLOCKS // old_shards, 1)))
    rows = rows.withColumns({"block": block, "at": F.monotonically_increasing_id()})
    before = (rows.groupBy("shard", "block").count()
              .selectExpr("shard", "block", "sum(count) over (partition by shard order by block) - count as before"))
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("at"))
    return (rows.withColumn("number", number).join(F.broadcast(before), ["shard", "block"])
            .select("row", "shard", (F.col("before") + F.col("number") - 1).alias("slot")))


def write_changed_shards(rows: DataFrame, folder: str, changed: list[int] | None = None, old_shard: str = "old_shard", shard: str = "shard") -> list[int]:
    """Writes the shards that gain or lose rows to ``folder`` as shard=N, and returns their numbers.

    ``rows`` has old_shard and shard (or columns of the given names) besides
    the data. All other shards' files stay valid as they are. ``changed`` gives
    the numbers if they are known.
    """
    if changed is None:
        moves = rows.where(F.col(old_shard) != F.col(shard)).select(F.explode(F.array(old_shard, shard)).alias("shard")).distinct()
        changed = sorted(r["shard"] for r in moves.collect())
    (rows.where(F.col(shard).isin(changed)).drop(old_shard).hint("rebalance", shard)
     .write.partitionBy(shard).parquet(folder))
    return changed
