"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source gets the same expected number of copies. The whole part
is fixed; the fractions are rounded in pairs that pass words to each other until one
is whole, so a source's words stay at their target but for one last document. Pairs
form within small groups, and what a group leaves over meets in the next level of a
reduction tree.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.llm.scratch import settled
from flowtide.session import ship_package
from flowtide.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
NEARLY = 1e-9


def word_count(text: str) -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> dict[str | None, float]:
    """Words each source should give: its weight's share of all words.

    Sources take the weights in turn, by code point and null last. No source gives
    more than ``most`` times its words; the excess goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, free = {}, float(sum(sizes.values())), set(order)
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > most * sizes[s]}
        targets |= {s: float(most * sizes[s]) for s in full} if full else {s: share * weight[s] for s in free}
        left -= sum(targets[s] for s in full)
        free = free - full if full else set()
    return targets


def pass_on(a: list, b: list, draw: float) -> None:
    """Move probability between two documents until one of them is whole.

    Each is [.., size, chance]. What one gains in expected words the other loses, and
    on average neither changes.
    """
    up = min(1 - a[-1], b[-1] * b[-2] / a[-2])  # what a can gain
    down = min(a[-1], (1 - b[-1]) * b[-2] / a[-2])  # what a can lose
    step = up if draw * (up + down) < down else -down
    a[-1] += step
    b[-1] -= step * a[-2] / b[-2]
    for x in (a, b):
        if min(x[-1], 1 - x[-1]) < NEARLY:
            x[-1] = float(round(x[-1]))


def even_out(whole: list[list], rest: list | None, tries: int = 8) -> list[list]:
    """Round a source's last document and make up for it with the others in its group.

    ``whole`` goes from large to small. The last document is tried both ways, each with none
    or one of the ``tries`` largest others changing sides first. The rest then changes sides
    where that brings the source's words closer to their target, and the closest result counts.
    """
    if not rest:
        return whole
    best = None
    for last in (0.0, 1.0):
        for first in range(-1, min(tries, len(whole))):
            chances, off = [row[-1] for row in whole], (last - rest[-1]) * rest[-2]
            for i in [*([first] if first >= 0 else []), *range(len(whole))]:
                change = whole[i][-2] * (1 - 2 * chances[i])
                if abs(off + change) < abs(off) or (i == first and chances[i] == whole[i][-1]):
                    off, chances[i] = off + change, 1 - chances[i]
            if best is None or abs(off) < abs(best[0]):
                best = off, [*chances, last]
    for row, chance in zip([*whole, rest], best[1]):
        row[-1] = chance
    return [*whole, rest]


ROUNDED = "key long, source string, leaf long, size long, chance double"


def round_fractions(units: DataFrame, group: int = 5_000, fan_in: int = 64, seed: int = 1) -> DataFrame:
    """``units`` (key, source, size, chance between 0 and 1) with every chance made 0 or 1.

    The expected words of a source stay the same to within one unit. ``key`` and
    ``source`` must identify a unit. Groups hold about ``group`` units, whatever their source;
    large units go first, so that a small one is left over.
    """
    spark = units.sparkSession
    ship_package(spark)
    fields = ["key", "source", "leaf", "size", "chance"]

    def run(last: bool):
        def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            at, held, draw, whole = None, None, None, []
            for batch in batches:
                out = []
                for row in zip(*(batch.column(c).to_pylist() for c in fields)):
                    row = list(row)
                    if at != (row[2], row[1]):
                        out += even_out(whole, held) if last else whole + ([held] if held else [])
                        at, held, draw, whole = (row[2], row[1]), None, random.Random(f"{seed} {row[2]} {row[1]} {row[0]}"), []
                    if held:
                        pass_on(held, row, draw.random())
                    both = [x for x in (held, row) if x]
                    whole += [x for x in both if x[-1] in (0, 1)]
                    held = next((x for x in both if x[-1] not in (0, 1)), None)
                if not last:
                    out, whole = out + whole, []
                yield _batch(out)
            yield _batch(even_out(whole, held) if last else whole + ([held] if held else []))

        return pairs

    def _batch(rows: list[list]) -> pa.RecordBatch:
        types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], fields)

    leaves = 1 + units.count() // group
    level = units.withColumn("leaf", F.pmod(F.xxhash64("key", "source"), F.lit(leaves)))
    done = None
    while True:
        paired = settled(
            level.select(*fields).repartition("leaf").sortWithinPartitions("leaf", "source", F.desc("size"), "key")
            .mapInArrow(run(leaves == 1), ROUNDED), "rounded",
        )
        whole = paired.where(F.col("chance").isin(0.0, 1.0))
        done = whole if done is None else done.unionByName(whole)
        if leaves == 1:
            return done.drop("leaf")
        leaves = -(-leaves // fan_in)
        level = paired.where(~F.col("chance").isin(0.0, 1.0)).withColumn("leaf", F.floor(F.col("leaf") / fan_in))


def mix_sources(
    docs: DataFrame, size_col: str, id_col: str = "doc_id", source_col: str = "source",
    weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 1,
) -> DataFrame:
    """``docs`` with ``copies``, how often the mix takes it, and its source's words: ``source_size``, ``target``.

    Targets are those of ``source_targets``; ``copies`` runs from 0 to ``most``. The choice
    depends on ids, sources, sizes and ``seed`` alone, so reruns agree. Rows that share id
    and source are taken alike. Documents of size 0 are taken once, as they add nothing.
    Columns of these names are replaced. The sources' names and sums
    pass through the driver, the documents do not.
    """
    docs = docs.drop("target", "source_size", "copies").select(
        F.struct("*").alias("doc"), F.col(id_col).cast("long").alias("key"), F.col(source_col).alias("source"),
        F.col(size_col).alias("size"),
    )
    units = settled(docs.groupBy("key", "source").agg(F.sum("size").alias("size")), "mix-units")
    sizes = {r["source"]: r["size"] for r in units.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, most)
    rates = docs.sparkSession.createDataFrame(
        [(s, sizes[s], t, min(t / sizes[s], float(most)) if sizes[s] else 0.0) for s, t in targets.items()],
        "of string, source_size long, target double, rate double",
    )
    whole = F.floor(F.col("rate") + NEARLY)
    rated = F.col("source").eqNullSafe(F.col("of"))
    chances = units.where("size > 0").join(F.broadcast(rates), rated).select(
        "key", "source", "size", (F.col("rate") - whole).alias("chance")
    )
    taken = round_fractions(chances.where(F.col("chance") > NEARLY), seed=seed).where("chance = 1").select(
        F.col("key").alias("taken_key"), F.col("source").alias("taken_source"), F.lit(1).alias("taken")
    )
    same = F.col("key").eqNullSafe(F.col("taken_key")) & F.col("source").eqNullSafe(F.col("taken_source"))
    copies = F.when(F.col("size") > 0, whole + F.coalesce("taken", F.lit(0))).otherwise(1)
    return docs.join(F.broadcast(rates), rated).join(taken, same, "left").select(
        "doc.*", "source_size", "target", copies.cast("long").alias("copies")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document in a mix of all sources."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mix_sources(docs, "size").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )
