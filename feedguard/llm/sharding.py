"""Shards with equal row counts that keep equal texts together, by balanced label propagation.

Rows with the same text are linked. Every row starts with a shard as its label: the one it lies
in already, or else any. In each round the rows of a text move to the shard where most of them
are, of those with room for them all; where none of theirs has room, to any that has. Shards
accept texts while they fit, the more frequent first. Rounds end when no shard has room for a
text that is left. Rows without a copy stay where they are as far as there is room, and the
others fill the gaps.

Texts that take a sixteenth of a shard or more are few. They are placed before the rounds, the
largest first, each where it leaves the least room. Only a text that no shard has room for is
divided, over as few shards as possible.

No step gathers a text or a shard in one task: places in a shard are counted per bucket of
rows and added up.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from feedguard.llm.common import stored
from feedguard.session import run_dir

# Rows numbered in one task, and the parts in which texts are offered to a shard.
BUCKET_ROWS, OFFER_PARTS = 10_000, 256
# A text's group is large from this part of a shard on.
LARGE_PART = 16


def numbered(rows: DataFrame, by: list[str], total: int) -> DataFrame:
    """Add ``number``, counting from 0 without gaps within each value of ``by``. ``row`` must be
    unique. Buckets are numbered on their own and shifted by the sizes of those before."""
    buckets = rows.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(total // BUCKET_ROWS + 1)))
    sizes = buckets.groupBy(*by, "bucket").agg(F.count("*").alias("size"))
    before = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*by, "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shift"))
    own = F.row_number().over(Window.partitionBy(*by, "bucket").orderBy("row")) - 1
    return buckets.withColumn("own", own).join(shifts, [*by, "bucket"]).withColumn(
        "number", F.col("own") + F.col("shift")).drop("bucket", "own", "shift")


def linked_texts(rows: DataFrame) -> DataFrame:
    """Each text with copies: its ``size`` in rows and the shards (``labels``) in which they are,
    that with the most first. Copies are counted per shard, so a text has few entries."""
    counts = rows.where("content is not null").groupBy("content", "label").agg(F.count("*").alias("n"))
    votes = F.sort_array(F.collect_list(F.struct("n", F.xxhash64("content", "label").alias("lot"), "label")), asc=False)
    return counts.groupBy("content").agg(F.sum("n").alias("size"), votes.alias("votes")).where("size > 1").select(
        "content", "size", F.col("votes.label").alias("labels"),
        F.when(F.col("votes")[0]["n"] * 2 > F.col("size"), F.col("votes")[0]["label"]).alias("home"))


def place_large(groups: list[Row], rooms: list[int]) -> list[dict]:
    """For each group the shards that take its rows, and the number of the first row that each
    takes. A group stays in its ``home``, where more than half of it lies, if it fits there.
    ``rooms`` is reduced by what was placed."""
    left = [(-g["size"], g["content"], 0, -1 if g["home"] is None else g["home"]) for g in groups]
    heapq.heapify(left)
    places = {}
    while left:
        size, content, start, home = heapq.heappop(left)
        fitting = [s for s, room in enumerate(rooms) if room >= -size]
        if home in fitting:
            shard = home
        else:
            shard = min(fitting, key=rooms.__getitem__) if fitting else max(range(len(rooms)), key=rooms.__getitem__)
        taken = min(-size, rooms[shard])
        rooms[shard] -= taken
        places.setdefault(content, []).append({"start": start, "shard": shard})
        if taken < -size:
            heapq.heappush(left, (size + taken, content, start + taken, home))
    return [{"content": content, "places": parts} for content, parts in places.items()]


def propagate(waiting: DataFrame, rooms: list[int], turn: int) -> DataFrame:
    """One round: the ``shard`` that each text moves to, null if none has room for it, and
    whether it ``fits`` there together with those accepted before it."""
    room = F.lit(rooms)

    def has_room(shard: Column) -> Column:
        return F.get(room, shard) >= F.col("size")

    others = F.filter(F.sequence(F.lit(0), F.lit(len(rooms) - 1)), has_room)
    any_other = F.get(others, F.pmod(F.xxhash64("content", F.lit(turn)), F.greatest(F.size(others), F.lit(1))).cast("int"))
    # Larger groups come first; the first of a shard always fits.
    lot = F.pmod(F.xxhash64("content"), F.lit(OFFER_PARTS)) - OFFER_PARTS * F.floor(F.log2("size"))
    moving = waiting.select(
        "content", "size", "labels", "home", F.coalesce(F.get(F.filter("labels", has_room), F.lit(0)), any_other).alias("shard"), lot.alias("lot"))
    before = Window.partitionBy("shard").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    lots = moving.groupBy("shard", "lot").agg(F.sum("size").alias("all")).select(
        "shard", "lot", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("before"))
    own = F.sum("size").over(Window.partitionBy("shard", "lot").orderBy(F.desc("size"), "content"))
    fits = F.col("before") + F.col("own") <= F.get(room, F.col("shard"))
    return moving.withColumn("own", own).join(F.broadcast(lots), ["shard", "lot"], "left").select(
        "content", "size", "labels", "home", "shard", F.coalesce(fits, F.lit(False)).alias("fits"))


def balanced_shards(docs: DataFrame, shards: int = 24, text: str = "text", start: str | None = None) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard) to all rows.

    The shards' row counts differ by one at most. Equal texts share a shard unless none has
    room for them all; null texts are not linked. ``start`` names an integer column with the
    shard that each row lies in now, so that few rows move when a corpus has grown; rows where
    it is null or no such shard exists start anywhere. The input's text is read but not
    returned. Any rows may repeat. Input columns named like the added ones are replaced;
    ``row``, ``content`` and ``label`` are dropped.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "shards")
    kept = [c for c in docs.columns if c not in (text, "shard", "slot", "row", "content", "label")]
    now = F.col(start).cast("int") if start else F.lit(None).cast("int")
    rows = stored(docs.select(
        *kept, F.sha2(text, 256).alias("content"), F.when(now.between(0, shards - 1), now).alias("label"),
        F.monotonically_increasing_id().alias("row")), folder, "rows")
    rows = rows.withColumn("label", F.coalesce("label", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")))
    total = rows.count()
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    rooms = list(sizes)

    groups = stored(linked_texts(rows), folder, "groups")
    large = F.col("size") * LARGE_PART >= total // shards
    places = place_large(groups.where(large).collect(), rooms)
    waiting, moved, turn = groups.where(~large), [], 0
    while True:
        turn += 1
        round_ = stored(propagate(waiting, rooms, turn), folder, f"round-{turn}")
        moved.append(round_.where("fits").select("content", "shard"))
        waiting = round_.where("not fits")
        sums = round_.groupBy("fits", "shard").agg(F.sum("size").alias("size"), F.min("size").alias("least")).collect()
        for r in sums:
            rooms[r["shard"] or 0] -= r["size"] if r["fits"] else 0
        if all(r["fits"] or r["least"] > max(rooms) for r in sums):
            break
    # Each text left is larger than any room, and all rooms together hold them: they are fewer than the shards.
    places += place_large(waiting.collect(), rooms)

    small = moved[0]
    for more in moved[1:]:
        small = small.union(more)
    schema = "array<struct<content string, places array<struct<start long, shard int>>>>"
    table = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(places)), schema)))
    of_large = rows.join(F.broadcast(table), "content")
    whole = of_large.where(F.size("places") == 1).select("row", *kept, F.col("places")[0]["shard"].alias("shard"))
    divided = numbered(of_large.where(F.size("places") > 1), ["content"], total).select(
        "row", *kept, F.element_at(F.filter("places", lambda p: p["start"] <= F.col("number")), -1)["shard"].alias("shard"))
    placed = rows.join(small, "content").select("row", *kept, "shard").union(whole).union(divided)
    linked = stored(numbered(placed, ["shard"], total), folder, "linked")

    # Rows without a copy: the first ones of each shard stay, the others fill what is left.
    single = stored(numbered(rows.join(linked.select("row"), "row", "left_anti").drop("content"), ["label"], total), folder, "single")
    staying = {r["label"]: r["count"] for r in single.groupBy("label").count().collect()}
    used = [size - room for size, room in zip(sizes, rooms)]
    # The shards with a gap, the slot where it begins, and the number of the first row that goes there.
    gaps, begins, firsts, filled = [], [], [], 0
    for s, room in enumerate(rooms):
        gap = room - min(room, staying.get(s, 0))
        if gap:
            gaps.append(s)
            begins.append(sizes[s] - gap)
            firsts.append(filled)
            filled += gap
    stays = F.col("number") < F.get(F.lit(rooms), F.col("label"))
    slot = F.get(F.lit(used), F.col("label")) + F.col("number")
    settled = linked.select(*kept, "shard", F.col("number").alias("slot")).union(
        single.where(stays).select(*kept, F.col("label").alias("shard"), slot.alias("slot")))
    if not gaps:
        return settled
    movers = numbered(single.where(~stays).drop("number").withColumn("label", F.lit(0)), ["label"], total)
    at = F.size(F.filter(F.lit(firsts), lambda first: first <= F.col("number"))) - 1
    slot = F.get(F.lit(begins), F.col("at")) + F.col("number") - F.get(F.lit(firsts), F.col("at"))
    return settled.union(movers.withColumn("at", at).select(*kept, F.get(F.lit(gaps), F.col("at")).alias("shard"), slot.alias("slot")))


def size_column(text: str = "text") -> Column:
    """Bytes that a row takes in a shard: its text in UTF-8 and eight bytes for its id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")
