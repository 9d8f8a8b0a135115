"""Deal the rows of a table into shards of equal size, in uniformly random order.

A uniform shuffle of rows that lie in many partitions needs no global sort.  First a
matrix is drawn that says how many rows each partition sends to each shard: the counts
of a random permutation follow a hypergeometric law, so they can be drawn from the
sizes alone.  Every partition then orders its own rows at random and cuts that order
by its line of the matrix, and every shard orders the rows it receives at random again.
Every order of the whole table is equally likely, and shard sizes are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.running import running_total
from cumulus.sources.tables import stage

# Partitions whose lines of the matrix one row of Spark draws.
BLOCK_PARTITIONS = 512
# Draws are refused less than every other time, so this many in a row never fail in practice.
TRIES = 64
# Bounds of the region from which draws are taken: 2 sqrt(2/e) and 3 - 2 sqrt(3/e).
SLOPE, MARGIN = 2 * math.sqrt(2 / math.e), 3 - 2 * math.sqrt(3 / math.e)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _log_factorial(k: Column) -> Column:
    """Logarithm of k!, by Stirling's series eight steps further up."""
    x = k.cast("double") + 9.0
    product = k.cast("double") + 1.0
    for step in range(2, 9):
        product = product * (k.cast("double") + float(step))
    series = (x - 0.5) * F.ln(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return series - F.ln(product)


def hypergeometric(good: Column, total: Column, drawn: Column, *seed: Column) -> Column:
    """How many of ``drawn`` rows, taken at random from ``total``, are among the ``good`` ones.

    Drawn exactly by the ratio of two uniform numbers, in steps that do not grow with
    the counts.  The same ``seed`` always gives the same draw.
    """
    share = good / F.greatest(total, F.lit(1))
    mean = drawn * share
    variance = mean * (1 - share) * (total - drawn) / F.greatest(total - 1, F.lit(1))
    mode = F.floor((drawn + 1.0) * (good + 1.0) / (total + 2.0))

    def weight(x: Column) -> Column:
        return _log_factorial(x) + _log_factorial(good - x) + _log_factorial(drawn - x) + _log_factorial(total - good - drawn + x)

    def uniform(turn: Column, which: int) -> Column:
        return (F.shiftrightunsigned(F.xxhash64(*seed, turn, F.lit(which)), 11) + 0.5) / float(1 << 53)

    def attempt(turn: Column, known: Column) -> Column:
        def accepted(u: Column) -> Column:
            at = F.floor(known["mean"] + 0.5 + known["width"] * (uniform(turn, 1) - 0.5) / u)
            possible = lambda x: (x >= F.greatest(F.lit(0), drawn + good - total)) & (x <= F.least(drawn, good))
            return _let(at, lambda x: F.when(possible(x), F.when(2 * F.ln(u) <= known["most"] - weight(x), x)))

        return _let(uniform(turn, 0), accepted)

    known = F.struct(mean.alias("mean"), (SLOPE * F.sqrt(variance + 0.5) + MARGIN).alias("width"), _let(mode, weight).alias("most"))
    tries = lambda k: F.aggregate(F.sequence(F.lit(1), F.lit(TRIES)), F.lit(None).cast("bigint"), lambda found, turn: F.coalesce(found, attempt(turn, k)))
    return F.when(good >= total, drawn).when((good <= 0) | (drawn <= 0), F.lit(0).cast("bigint")).otherwise(F.coalesce(_let(known, tries), mode))


def _lines(sizes: Column, room: Column, shards: int, *seed: Column) -> Column:
    """For each of ``sizes`` rows, how many go to each shard that has ``room`` left (an array of arrays)."""
    none = F.array().cast("array<bigint>")

    def line(left: Column, size: Column, at: Column) -> Column:
        def deal(state: Column, shard: Column) -> Column:
            own = F.get(left, shard)
            took = hypergeometric(own, state["total"], state["open"], *seed, at, shard)
            return _let(took, lambda n: F.struct((state["open"] - n).alias("open"), (state["total"] - own).alias("total"), F.concat(state["took"], F.array(n)).alias("took")))

        total = F.aggregate(left, F.lit(0).cast("bigint"), lambda a, b: a + b)
        start = F.struct(size.alias("open"), total.alias("total"), none.alias("took"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(shards - 1)), start, deal, lambda state: state["took"])

    def step(state: Column, part: Column) -> Column:
        rest = lambda took: F.zip_with(state["left"], took, lambda a, b: a - b)
        return _let(line(state["left"], part["size"], part["at"]), lambda took: F.struct(rest(took).alias("left"), F.concat(state["lines"], F.array(took)).alias("lines")))

    parts = F.transform(sizes, lambda size, at: F.struct(size.alias("size"), at.alias("at")))
    return F.aggregate(parts, F.struct(room.alias("left"), F.array().cast("array<array<bigint>>").alias("lines")), step, lambda state: state["lines"])


def communication_matrix(sizes: DataFrame, rows: int, shards: int, seed: int = 0) -> DataFrame:
    """Rows that each partition (part int, size long) sends to each shard: part, sends array<long>.

    Lines add up to the partitions' sizes and columns to the shards', which differ by
    one row at most.  Partitions are drawn in blocks: first what each block sends,
    then, for all blocks at once, what each of its partitions does.
    """
    room = F.array(*[F.lit(rows // shards + (shard < rows % shards)).cast("bigint") for shard in range(shards)])
    by_place = lambda place: F.array_sort(F.collect_list(F.struct(F.col(place), F.col("size"))))
    blocks = sizes.groupBy(F.floor(F.col("part") / BLOCK_PARTITIONS).alias("block")).agg(by_place("part").alias("parts"), F.sum("size").alias("size"))
    everything = blocks.agg(F.array_sort(F.collect_list(F.struct("block", "size", "parts"))).alias("blocks"))
    split = _lines(F.transform("blocks", lambda b: b["size"]), room, shards, F.lit(seed), F.lit(-1))
    blocks = everything.select(F.explode(F.arrays_zip("blocks", split.alias("sends"))).alias("of")).select("of.blocks.*", "of.sends")
    lines = _lines(F.transform("parts", lambda p: p["size"]), F.col("sends"), shards, F.lit(seed), F.col("block"))
    return blocks.select(F.explode(F.arrays_zip("parts", lines.alias("sends"))).alias("of")).select("of.parts.part", "of.sends")


def deal(table: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``table`` with ``shard`` (from 0) and ``slot``, the row's place in its shard, gapless from 0.

    Every row is dealt on its own, nulls and repeated rows too, so copies of a text are spread
    like all others.  Shard sizes differ by one at most; with fewer rows than shards some stay empty.
    Columns named shard or slot are replaced.  The same files read in the same splits give
    the same shards.
    """
    carried = [c for c in table.columns if c not in ("shard", "slot")]
    whole = F.struct(*[table[f"`{c}`"] for c in carried]).alias("doc")
    rows = stage(table.select(whole, F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "rows")
    sizes = stage(rows.groupBy("part").agg(F.count("*").alias("size")), "partition-sizes")
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    matrix = communication_matrix(sizes, total, shards, seed)
    at_random = Window.partitionBy("part").orderBy(F.xxhash64("row", F.lit(seed)), "row")
    ordered = rows.select("part", "row", F.row_number().over(at_random).alias("place"))
    upto = lambda shard: F.aggregate(F.slice("sends", 1, shard + 1), F.lit(0).cast("bigint"), lambda a, b: a + b)
    cuts = matrix.select("part", F.array(*[upto(shard) for shard in range(shards)]).alias("cuts"))
    sent = ordered.join(cuts, "part").select("row", F.size(F.filter("cuts", lambda cut: cut < F.col("place"))).alias("shard"), F.xxhash64("row", F.lit(seed), F.lit("within")).alias("again"))
    placed = running_total(stage(sent, "sent"), "shard", ["again", "row"], F.lit(1).cast("bigint"), total, "slot")
    return rows.join(placed.select("row", "shard", "slot"), "row").select(*[F.col("doc")[c].alias(c) for c in carried], "shard", "slot")


def write(dealt: DataFrame, path: str, files: int) -> None:
    """Store a dealt table under ``path``, a folder per shard, rows in order of slot over about ``files`` files."""
    ordered = dealt.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
