"""Mix a corpus to target weights along a tree of domains, languages and sources.

A token budget is handed down the tree by weight. Where a branch has too little text even when it
is repeated as often as allowed, its siblings take over what it lacks; only what a whole branch
cannot use goes to the siblings of its parent. Each source then supplies whole passes over its
documents and the beginning of one more, every pass in its own seeded order. What is too little for
a source's next document goes on to the next source of the branch, so that small sources count too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.llm.storage import stored

LEVELS = ["domain", "lang", "source"]
#: Target weights by path from the root. Children without one get their share of the branch's tokens
#: first; the weights divide the remainder.
WEIGHTS = {
    ("crawl",): 0.3,
    ("curated",): 0.7,
    ("crawl", "en"): 0.6,
    ("crawl", "de"): 0.15,
    ("crawl", "fr"): 0.15,
    ("crawl", "es"): 0.1,
    ("curated", "en"): 0.6,
    ("curated", "de"): 0.15,
    ("curated", "fr"): 0.15,
    ("curated", "es"): 0.1,
}
#: The source that is a general web crawl; all others are curated collections.
CRAWL_SOURCES = ["src0"]
MAX_EPOCHS = 3
SEED = 7
#: Parts of a source's order that are summed side by side: 2 ** 10.
PART_SHIFT = 54


def fill(budget: float, weights: list[float], room: list[float]) -> list[float]:
    """Split ``budget`` by weight; what exceeds a child's room goes to the others by weight."""
    given, free = [0.0] * len(room), [i for i, r in enumerate(room) if r > 0]
    while free and budget > 1e-9:
        total = sum(weights[i] for i in free)
        share = {i: budget * (weights[i] / total if total > 0 else 1 / len(free)) for i in free}
        full = [i for i in free if given[i] + share[i] >= room[i]]
        if not full:
            for i in free:
                given[i] += share[i]
            break
        for i in full:
            budget -= room[i] - given[i]
            given[i] = room[i]
        free = [i for i in free if i not in full]
    return given


def budgets(supply: dict[tuple, int], weights: dict[tuple, float], total: float, max_epochs: float) -> dict[tuple, float]:
    """The tokens to take from each leaf of the tree, given those that each leaf has."""
    out: dict[tuple, float] = {}

    def hand_down(path: tuple, leaves: list[tuple], budget: float) -> None:
        if leaves == [path]:
            out[path] = budget
            return
        depth = len(path)
        children: dict[tuple, list[tuple]] = {}
        for leaf in leaves:
            children.setdefault(leaf[: depth + 1], []).append(leaf)
        sizes = [sum(supply[x] for x in below) for below in children.values()]
        listed = sum(weights.get(c, 0) for c in children)
        scale = sum(s for c, s in zip(children, sizes, strict=True) if c in weights) / sum(sizes) / (listed or 1)
        wanted = [weights[c] * scale if c in weights else s / sum(sizes) for c, s in zip(children, sizes, strict=True)]
        for (child, below), part in zip(children.items(), fill(budget, wanted, [s * max_epochs for s in sizes]), strict=True):
            hand_down(child, below, part)

    if supply:
        hand_down((), sorted(supply), min(total, max_epochs * sum(supply.values())))
    return out


def last_cuts(plan: list[tuple], stops: dict[tuple, tuple], max_epochs: float) -> list[tuple]:
    """``(*leaf, passes, cut)`` for each ``(*leaf, passes, rest)``: the key at which its last pass ends, or None.

    ``stops`` has for each leaf the last key within its rest and the tokens up to there, and the next
    key and the tokens up to that. Tokens left over by a leaf go to the following ones of its branch.
    """
    out, branch, spare = [], None, 0
    for *leaf, passes, rest in sorted(plan):
        if leaf[:-1] != branch:
            branch, spare = leaf[:-1], 0
        cut, used, following, reached = stops[tuple(leaf)]
        spare += rest - (used or 0)
        if following is not None and passes < max_epochs and reached - (used or 0) <= spare + 1e-6:
            spare -= reached - (used or 0)
            cut = following
        out.append((*leaf, passes, cut))
    return out


def word_count(text: str = "text") -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def order_key(epoch: Column, doc_id: str = "doc_id", seed: int = SEED) -> Column:
    """A document's place in the order of one pass."""
    return F.xxhash64(doc_id, F.lit(seed), epoch.cast("int"))


def mix(
    docs: DataFrame,
    levels: list[str] = LEVELS,
    weights: dict[tuple, float] = WEIGHTS,
    total_tokens: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    doc_id: str = "doc_id",
    text: str = "text",
    seed: int = SEED,
) -> DataFrame:
    """The rows of ``docs`` that make up the mix, with all their columns, ``n_tokens`` and ``epoch``.

    A document appears once for each pass that takes it. ``total_tokens`` is by default what the
    corpus has; tokens are words. The last pass over a source stops before the document that would
    exceed its budget and what the sources before it in the branch have left over. A null level is a branch named ``''``. Texts without words are never taken.
    Rows that repeat an id are taken together. The tree has one leaf for each combination of
    levels in the data; it is held by the calling process.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in zip(levels, names, strict=True)]
    rows = stored(docs.select(F.col(doc_id).alias("_id"), *keys, word_count(text).alias("n")).where("n > 0"), "mixing-tokens")
    supply = {tuple(r)[:-1]: r[-1] for r in rows.groupBy(*names).agg(F.sum("n")).collect()}
    total = sum(supply.values()) if total_tokens is None else total_tokens
    plan = [(*leaf, int(b // supply[leaf]), round(float(b % supply[leaf]), 6)) for leaf, b in budgets(supply, weights, total, max_epochs).items()]
    schema = ", ".join([*(f"{n} string" for n in names), "passes int", "rest double"])
    planned = F.broadcast(docs.sparkSession.createDataFrame(plan, schema))

    # Where the last pass stops: running sums over parts of each order, then within the parts.
    last = rows.join(planned, names).withColumn("key", order_key(F.col("passes"), "_id", seed))
    last = last.withColumn("part", F.shiftright("key", PART_SHIFT))
    earlier = Window.partitionBy(*names).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = last.groupBy(*names, "part").agg(F.sum("n").alias("sum"))
    parts = parts.select(*names, "part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    within = F.sum("n").over(Window.partitionBy(*names, "part").orderBy("key"))
    sums = last.withColumn("within", within).join(parts, [*names, "part"])
    reached = F.col("before") + F.col("within")
    fits = reached <= F.col("rest")
    stops = [f(F.when(c, x)) for f, c in ((F.max, fits), (F.min, ~fits)) for x in (F.col("key"), reached)]
    stops = {tuple(r)[:-4]: tuple(r)[-4:] for r in sums.groupBy(*names).agg(*stops).collect()}
    taken = docs.sparkSession.createDataFrame(last_cuts(plan, stops, max_epochs), schema.replace("rest double", "cut long"))

    kept = [c for c in docs.columns if c not in ("n_tokens", "epoch")]
    placed = docs.select(*kept, word_count(text).alias("n_tokens"), *keys).where("n_tokens > 0").join(F.broadcast(taken), names)
    more = (order_key(F.col("passes"), doc_id, seed) <= F.col("cut")).cast("int")
    passes = F.col("passes") + F.coalesce(more, F.lit(0))
    return placed.where(passes > 0).select(*kept, "n_tokens", F.explode(F.sequence(F.lit(0), passes - 1)).alias("epoch"))


def with_domain(docs: DataFrame, source: str = "source") -> DataFrame:
    domain = F.when(F.col(source).isin(CRAWL_SOURCES), "crawl").otherwise("curated")
    return docs.withColumn("domain", domain)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the training mix, once for each pass, and their place in its order."""
    docs = with_domain(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "source", "text"))
    return mix(docs).select("doc_id", *LEVELS, "n_tokens", "epoch", order_key(F.col("epoch")).alias("order_key"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The training mix with the columns of ``docs``, whatever their names."""
    own = docs.toDF(*(f"_own_{c}" for c in docs.columns))
    levels = ["domain", "_own_lang", "_own_source"]
    mixed = mix(with_domain(own, "_own_source"), levels, doc_id="_own_doc_id", text="_own_text")
    return mixed.select(*own.columns).toDF(*docs.columns)
