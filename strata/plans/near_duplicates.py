"""Near-duplicate posts: reposts of nearly the same text under different ids.

Texts are compared by the Jaccard similarity of their word n-grams. Two similar texts share at least one
of their rarest n-grams, so only posts that share one are candidates; what many posts have in common,
such as a standard reply that they quote, makes none. Equal texts are represented by
one. Candidates are first compared with three posts per n-gram, which joins large groups of
variants without comparing all pairs; then those that are still in different groups are compared with each
other. So no link between groups is missed. Groups are the connected components of the links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.plans.history import current_silver
from strata.sources.workspace import stored


def shingles(text: Column, n: int = 5) -> Column:
    """Distinct lower-case word n-grams of a text (the whole text when shorter).

    The n-grams are built by zipping n shifted slices of the word array.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")

    def shifted(w: Column) -> Column:
        return F.arrays_zip(*[F.slice(w, k + 1, F.greatest(F.size(w) - (n - 1), F.lit(1))) for k in range(n)])

    # the word array is bound to a name, so that the text is split once
    zipped = F.transform(F.array(words), shifted)[0]
    grams = F.transform(zipped, lambda z: F.concat_ws(" ", *[z[str(k)] for k in range(n)]))
    return F.array_distinct(F.filter(grams, lambda g: g != F.lit("")))


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def merged(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """A join of two tables that both grow with the posts. Their files are so small for their rows that
    Spark would send many of them whole through the driver to every executor; a merge join never does."""
    return left.join(right.hint("merge"), on, how)


def _components(links: DataFrame) -> DataFrame:
    """(id, label) for every id of `links` (id, rep): the smallest id it is linked to, over others too."""
    found = connected_components(links.select("id", "rep"), join="merge", store=stored).select(F.col("node").alias("id"), F.col("root").alias("label"))
    return stored(found.unionByName(found.select(F.col("label").alias("id"), "label").distinct()))


def _rare_grams(sets: DataFrame, threshold: float) -> DataFrame:
    """(gram, id, size, short): the rarest n-grams of every set, without those that no other set has.

    Sets that are similar enough share a certain part of their n-grams, so at least one lies among the
    rarest of both. How many count follows from the size and the threshold; of the smaller set of
    a pair fewer do, which are marked as short.
    """
    grams = sets.select("id", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    in_order = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "gram")))
    ranked = merged(grams, shared, "gram", "left").groupBy("id", "size").agg(in_order.alias("grams"))

    def rarest(share: float) -> Column:
        return (F.col("size") - F.ceil(F.col("size") * share - 1e-9) + 1).cast("int")

    rare = ranked.select("id", "size", F.posexplode(F.slice("grams", F.lit(1), rarest(threshold))).alias("at", "g"))
    return rare.where("g.n > 1").select("g.gram", "id", "size", (F.col("at") < rarest(2 * threshold / (1 + threshold))).alias("short"))


def near_duplicate_groups(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """(id, group_id, group_size) for every id whose text is within `threshold` Jaccard
    similarity of another id's, linked transitively; group_id is the group's smallest id.
    Similarity is that of the texts' sets of `words` words in a row. Texts without a word are in no group."""
    grams = F.transform(shingles(F.col(text_col), words), lambda gram: F.xxhash64(gram))
    texts = docs.select(F.col(id_col).alias("id"), F.array_sort(grams).alias("grams"))
    texts = stored(texts.withColumn("key", F.sha1(F.array_join("grams", ",")))).where(F.size("grams") > 0)
    sets = stored(texts.groupBy("key").agg(F.min("id").alias("id"), F.any_value("grams").alias("grams")))
    copies = merged(texts.select("id", "key"), sets.select("key", F.col("id").alias("rep")), "key").where("id != rep").select("id", "rep")
    rare = stored(_rare_grams(sets, threshold))

    def similar(pairs: DataFrame) -> DataFrame:
        a, b = sets.select("id", F.col("grams").alias("a")), sets.select(F.col("id").alias("rep"), F.col("grams").alias("b"))
        both = merged(merged(pairs.select("id", "rep").distinct(), a, "id"), b, "rep")
        return both.where(jaccard(F.col("a"), F.col("b")) >= threshold).select("id", "rep")

    picks = F.array(*[F.min_by("id", F.xxhash64("id", F.lit(n))) for n in range(3)])
    reps = rare.where("short").groupBy("gram").agg(F.array_distinct(picks).alias("reps")).select("gram", F.explode("reps").alias("rep"))
    links = stored(copies.unionByName(similar(merged(rare, reps, "gram").where("id != rep"))))
    labels = _components(links)

    placed = merged(rare, labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    mixed = placed.groupBy("gram").agg((F.min("label") < F.max("label")).alias("mixed")).where("mixed").select("gram")
    placed = stored(merged(placed, mixed, "gram"))
    smaller = placed.where("short").select("gram", F.col("id").alias("rep"), F.col("size").alias("rep_size"), F.col("label").alias("rep_label"))
    apart = merged(placed, smaller, "gram").where("label != rep_label and rep_size <= size").where(F.col("rep_size") >= F.col("size") * threshold - 1e-9)
    missed = stored(similar(apart))
    if not missed.isEmpty():
        labels = _components(links.unionByName(missed))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return merged(labels, sizes, "label").select("id", F.col("label").alias("group_id"), "group_size")


def near_duplicate_posts(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Posts of current silver whose title and body are nearly the same as another post's
    (Jaccard similarity of their runs of five words at least `threshold`), grouped."""
    silver = current_silver(spark, tables_dir).where(F.col("id").isNotNull())
    text = F.concat_ws("\n", F.coalesce("title", F.lit("")), F.coalesce("body", F.lit("")))
    docs = silver.select("id", text.alias("text")).dropDuplicates(["id"])
    return near_duplicate_groups(docs, "id", "text", threshold)
