"""Mixing sources to target weights.

Sizes are counted in words. Every source gets a target: its weight's share of all words, but at most
``max_repeats`` times its own size; what exceeds that goes to the other sources by weight.

1. *Quotas.* A source's documents stand in a random order given by a hash. The mix takes the order
   from the start, again and again, until the target is reached; where it ends, the last documents
   are chosen to fill the gap closely. Running sums are taken within about sqrt(n) buckets per source
   and over them, so a source with a third of all rows never sits in one task.
2. *Splitting tree.* The taken words of a source form blocks. Starting with all blocks and all output
   shards, each node of the tree divides its shards in half and draws from a multivariate
   hypergeometric distribution how many blocks of each source go left. Quotas are met exactly and
   every shard is a random sample of the whole mix.
3. *Blocks.* Each shard draws its number of a source's blocks as the next disjoint piece of the random
   order, and its documents are shuffled locally by a hash.

Sources are weighed in code point order, a null source last. Rows of one source that share a
``doc_id`` are taken together. Documents without words are never taken. An empty table gives an empty
mix. Reruns give the same mix.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesforge.llm.tables import packed, read_table
from seriesforge.plans.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 50_000
SHARD_BLOCKS = 40
FILL_ROUNDS = 4


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``; ``weights`` repeat over the sources in order.

    With sources sorted by the share at which they reach their limit, those at the limit come first,
    and the share per unit of weight that the rest get is the largest that any cut would give.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    cycle = F.array(*map(F.lit, weights))
    return (
        sources.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("limit", max_repeats * F.col("source_size"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
        .withColumn("share", F.max(F.col("left") / F.sum("weight").over(after)).over(everything))
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("share") * F.col("weight")))
        .drop("weight", "limit", "left", "share")
    )


def _fill(units: DataFrame) -> DataFrame:
    """Mark as ``extra`` the units that the last, incomplete pass over a source takes.

    Whole buckets before its end are taken. In the bucket where it ends, units are taken by falling
    size while they fit the gap, then the smallest one left if that brings the sum closer.
    """
    bucket = Window.partitionBy("source", "bucket")
    by_size = bucket.orderBy(F.desc("size"), "order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    gap = F.greatest(F.col("rest") - F.col("offset"), F.lit(0.0))
    units = units.withColumn("gap", gap).withColumn("extra", F.col("gap") >= F.col("bucket_size"))
    ends_here = (F.col("gap") > 0) & (F.col("gap") < F.col("bucket_size"))
    units = units.withColumn("gap", F.when(ends_here, F.col("gap")).otherwise(0.0))
    for _ in range(FILL_ROUNDS):
        fits = ~F.col("extra") & (F.col("size") <= F.col("gap"))
        units = units.withColumn("sum", F.sum(F.when(fits, F.col("size")).otherwise(0)).over(by_size)).withColumn("now", fits & (F.col("sum") <= F.col("gap")))
        units = (
            units.withColumn("gap", F.col("gap") - F.sum(F.when(F.col("now"), F.col("size")).otherwise(0)).over(bucket))
            .withColumn("extra", F.col("extra") | F.col("now"))
            .drop("sum", "now")
        )
    key = F.struct("size", "order", "doc_id")
    units = units.withColumn("next", F.min(F.when(~F.col("extra"), key)).over(bucket))
    closer = (F.col("next") == key) & (F.col("size") < 2 * F.col("gap"))
    return units.withColumn("extra", F.col("extra") | F.coalesce(closer, F.lit(False))).drop("next", "gap")


def _hypergeometric(of: Column, among: Column, seats: Column, chance: Column) -> Column:
    """How many of ``of`` marked blocks fall on ``seats`` places drawn from ``among`` blocks.

    Inverts the distribution at ``chance`` by its term ratios. Values more than eight standard
    deviations from the mean are left out; all of them together are rarer than the hash can express.
    """
    share = of / F.greatest(among, F.lit(1))
    spread = 8 * F.sqrt(seats * share * (1 - share)) + 1
    low = F.greatest(F.lit(0).cast("long"), seats - (among - of), F.floor(seats * share - spread))
    high = F.least(of, seats, F.ceil(seats * share + spread))
    values = F.sequence(low, high)

    def next_term(term: Column, x: Column) -> Column:
        return term * (of - x) * (seats - x) / ((x + 1) * F.greatest(among - of - seats + x + 1, F.lit(1)))

    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum"), low.alias("value"))
    total = F.aggregate(
        values, start, lambda a, x: F.struct(next_term(a["term"], x).alias("term"), (a["sum"] + a["term"]).alias("sum"), x.alias("value")), lambda a: a["sum"]
    )
    return F.aggregate(
        values,
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum"), low.alias("value"), (chance * total).alias("goal")),
        lambda a, x: F.struct(
            next_term(a["term"], x).alias("term"),
            (a["sum"] + a["term"]).alias("sum"),
            F.when(a["sum"] <= a["goal"], x).otherwise(a["value"]).alias("value"),
            a["goal"].alias("goal"),
        ),
        lambda a: a["value"],
    )


def split_quotas(quotas: DataFrame, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """Divide ``quotas (source, blocks)`` among shards of ``shard_blocks`` blocks: ``(source, block, shard)``."""
    total = quotas.agg(F.sum("blocks")).first()[0] or 0
    shards = max(1, -(-total // shard_blocks))
    ordered = F.array_sort(F.collect_list(F.struct(F.col("source").isNull().alias("last"), "source", "blocks")))
    nodes = quotas.groupBy().agg(ordered.alias("all")).select(
        F.lit(0).cast("long").alias("first"),
        F.lit(shards).cast("long").alias("end"),
        F.transform("all", lambda s: s["source"]).alias("sources"),
        F.transform("all", lambda s: s["blocks"]).alias("counts"),
    )
    middle = F.floor((F.col("first") + F.col("end")) / 2)
    among = F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)
    empty = F.array().cast("array<bigint>")

    def draw(state: Column, n: Column) -> Column:
        chance = F.shiftrightunsigned(F.xxhash64(F.col("first"), F.col("end"), F.size(state["left"])), 11) / F.lit(2.0**53)
        taken = _hypergeometric(n, state["among"], state["seats"], chance)
        # A one-element transform gives the drawn number a name, so that it is drawn once.
        return F.transform(
            F.array(taken),
            lambda x: F.struct((state["among"] - n).alias("among"), (state["seats"] - x).alias("seats"), F.concat(state["left"], F.array(x)).alias("left")),
        )[0]

    for _ in range((shards - 1).bit_length()):
        seats = F.least(F.col("among"), (middle - F.col("first")) * shard_blocks)
        start = F.struct(F.col("among"), seats.alias("seats"), empty.alias("left"))
        nodes = nodes.withColumn("among", among).withColumn("left", F.aggregate("counts", start, draw, lambda s: s["left"]))
        right = F.zip_with("counts", "left", lambda n, x: n - x)
        halves = F.array(
            F.struct(F.col("first"), middle.alias("end"), F.col("left").alias("counts")), F.struct(middle.alias("first"), F.col("end"), right.alias("counts"))
        )
        whole = F.array(F.struct("first", "end", "counts"))
        nodes = nodes.select("sources", F.inline(F.when(F.col("end") - F.col("first") > 1, halves).otherwise(whole)))
    pieces = nodes.select(F.col("first").alias("shard"), F.inline(F.arrays_zip("sources", "counts"))).toDF("shard", "source", "count")
    end = F.sum("count").over(Window.partitionBy("source").orderBy("shard"))
    return pieces.withColumn("end", end).where("count > 0").select("source", "shard", F.explode(F.sequence(F.col("end") - F.col("count"), F.col("end") - 1)).alias("block"))


def mix_units(
    sized: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
) -> DataFrame:
    """The mix of ``sized (doc_id, source, size)``: one row per source and ``doc_id``.

    ``copies`` lists the ``shard`` of every copy taken and its ``place`` in the local shuffle.
    """
    units = sized.groupBy("source", "doc_id").agg(F.sum("size").alias("size"))
    sources = materialize(
        source_targets(units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("units")), weights, max_repeats), "mix_sources"
    )
    same_source = units["source"].eqNullSafe(sources["source"])
    full = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    units = (
        units.join(sources, same_source)
        .select(units["*"], "source_size", "target", F.ceil(F.sqrt("units") / 2).alias("buckets"), F.xxhash64("doc_id", units["source"]).alias("order"))
        .withColumn("bucket", F.pmod("order", "buckets"))
        .withColumn("full", full)
        .withColumn("rest", F.col("target") - F.col("full") * F.col("source_size"))
    )
    bucket_sizes = units.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    offsets = bucket_sizes.withColumn("offset", F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size")).alias("o")
    u = units.alias("u")
    same_bucket = F.col("u.source").eqNullSafe(F.col("o.source")) & (F.col("u.bucket") == F.col("o.bucket"))
    within = Window.partitionBy("source", "bucket").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = _fill(u.join(offsets, same_bucket).select("u.*", "bucket_size", "offset")).select(
        "source",
        "doc_id",
        "source_size",
        "target",
        F.when(F.col("size") > 0, F.col("full") + F.col("extra").cast("long")).otherwise(0).alias("times"),
        (F.col("offset") + F.sum("size").over(within) - F.col("size")).alias("position"),
    )
    placed = materialize(placed, "mix_units")
    block = F.floor((F.col("copy") * F.col("source_size") + F.col("position")) / block_words)
    copies = placed.where("times > 0").select("source", "doc_id", "source_size", "position", F.explode(F.sequence(F.lit(0).cast("long"), F.col("times") - 1)).alias("copy"))
    copies = copies.withColumn("block", block).alias("c")
    quotas = materialize(copies.groupBy("source").agg((F.max("block") + 1).alias("blocks")), "mix_quotas")
    shards = split_quotas(quotas, shard_blocks).alias("s")
    drawn = (
        copies.join(shards, F.col("c.source").eqNullSafe(F.col("s.source")) & (F.col("c.block") == F.col("s.block")))
        .select("c.source", "c.doc_id", "s.shard", F.xxhash64("c.doc_id", "c.source", "c.copy").alias("place"))
        .groupBy("source", "doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("shard", "place"))).alias("copies"))
        .alias("d")
    )
    p = placed.alias("p")
    same_unit = F.col("p.source").eqNullSafe(F.col("d.source")) & F.col("p.doc_id").eqNullSafe(F.col("d.doc_id"))
    none = F.array().cast("array<struct<shard: bigint, place: bigint>>")
    return p.join(drawn, same_unit, "left").select("p.source", "p.doc_id", "source_size", "target", F.coalesce("copies", none).alias("copies"))


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mixed documents with all their columns, repeated as often as taken, shard after shard in shuffled order."""
    sized = materialize(docs.select("doc_id", "source", n_words(docs["text"]).alias("size")), "mix_sizes")
    rows = packed(docs, id=docs["doc_id"], from_source=docs["source"])
    units = mix_units(sized, **settings).where(F.size("copies") > 0)
    same = F.col("id").eqNullSafe(F.col("doc_id")) & F.col("from_source").eqNullSafe(F.col("source"))
    taken = rows.join(units, same).where(n_words(F.col("row.text")) > 0).select("row", F.inline("copies"))
    return taken.repartitionByRange("shard", "place").sortWithinPartitions("shard", "place").select("row.*")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, its source's size and target, the words the mix takes from it, and their shards."""
    docs = read_table(spark, data_dir, "documents")
    sized = materialize(docs.select("doc_id", "source", n_words(docs["text"]).alias("size")), "mix_sizes").alias("z")
    units = mix_units(sized).alias("m")
    same = F.col("z.doc_id").eqNullSafe(F.col("m.doc_id")) & F.col("z.source").eqNullSafe(F.col("m.source"))
    return sized.join(units, same).select(
        "z.doc_id",
        "z.size",
        "source_size",
        "target",
        (F.col("z.size") * F.size("copies")).alias("taken"),
        F.transform("copies", lambda c: c["shard"]).alias("shards"),
    )
