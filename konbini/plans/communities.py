"""Groups of products that tend to be bought together, to plan shelves.

Products are linked by the number of receipts that hold both. A grouping is
good if its groups hold more of the links than chance would put there, which is
its modularity. The search starts from the categories and alternates two
steps, as long as they raise the modularity: single products move to the group
they are linked with most, and pairs of groups join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from konbini.sources import fresh_folder, read_pos_lines, save_table

PRODUCT = ["item_name", "category_name"]


def product_links(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``(a, b, receipts)`` for products a and b of one receipt, in both directions.

    A receipt is the set of its products, so neither a receipt with very many
    lines nor repeated rows add pairs, and the catalogue bounds its pairs.
    """
    sets = lines.join(products, PRODUCT).groupBy("receipt_id").agg(F.collect_set("id").alias("ids"))
    first = sets.where(F.size("ids") > 1).select("ids", F.explode("ids").alias("a"))
    pairs = first.select("a", F.explode(F.filter("ids", lambda b: b != F.col("a"))).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("receipts"))


def _pulls(links: DataFrame, groups: DataFrame) -> DataFrame:
    """``(id, community, degree, other, pull)``: each product's links with every group that it is linked with."""
    others = groups.select(F.col("id").alias("b"), F.col("community").alias("other"))
    pulls = links.join(others, "b").groupBy(F.col("a").alias("id"), "other").agg(F.sum("receipts").alias("pull"))
    return save_table(groups.join(pulls, "id"), fresh_folder(links.sparkSession, "community_pulls"))


def _sizes(groups: DataFrame, community: str, size: str) -> DataFrame:
    return groups.groupBy(F.col("community").alias(community)).agg(F.sum("degree").alias(size))


def _modularity(pulls: DataFrame, groups: DataFrame, total: int) -> float:
    inside = pulls.agg(F.sum(F.when(F.col("community") == F.col("other"), F.col("pull")))).first()[0] or 0
    chance = _sizes(groups, "community", "size").agg(F.sum(F.pow(F.col("size") / total, 2))).first()[0]
    return inside / total - chance


def _moves(pulls: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """``(id, target, gain)``: the best move of each product that gains by moving.

    Only groups that a product is linked with are tried. One of them always
    holds at least the share of its links that chance gives, so a group without
    links, or one of its own, is never better.
    """
    own = pulls.where(F.col("community") == F.col("other")).select("id", F.col("pull").alias("own_pull"))
    free = F.col("pull") - F.coalesce("own_pull", F.lit(0))
    crowd = F.col("size") - F.col("own_size") + F.col("degree")
    gain = 2 * (free / total - F.col("degree") / total * crowd / total)
    return (
        pulls.where(F.col("community") != F.col("other"))
        .join(own, "id", "left")
        .join(_sizes(groups, "other", "size"), "other")
        .join(_sizes(groups, "community", "own_size"), "community")
        .withColumn("gain", gain)
        .groupBy("id")
        .agg(F.max(F.struct("gain", F.col("other").alias("target"))).alias("best"))
        .select("id", "best.*")
        .where(F.col("gain") > 0)
    )


def _joins(pulls: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """``(community, target, gain)``: pairs of groups that gain most by joining each other.

    The pairs share no group, so all can join at once and their gains add up.
    """
    between = pulls.where(F.col("community") != F.col("other")).groupBy("community", "other").agg(F.sum("pull").alias("pull"))
    sizes = between.join(_sizes(groups, "community", "own_size"), "community").join(_sizes(groups, "other", "size"), "other")
    gain = 2 * (F.col("pull") / total - F.col("own_size") / total * (F.col("size") / total))
    low, high = F.least("community", "other"), F.greatest("community", "other")
    best = Window.partitionBy("community").orderBy(F.col("gain").desc(), low, high)
    firsts = sizes.withColumn("gain", gain).withColumn("place", F.row_number().over(best)).where("place = 1 AND gain > 0")
    pairs = firsts.groupBy(high.alias("community"), low.alias("target")).agg(F.count(F.lit(1)).alias("sides"), F.max("gain").alias("gain"))
    return pairs.where("sides = 2").drop("sides")


def communities(links: DataFrame, groups: DataFrame, least_gain: float = 0.001) -> DataFrame:
    """``(id, community, degree)``: the grouping ``groups`` of linked products, improved.

    It ends when all moves together, and any two groups joined, promise less
    than ``least_gain`` of modularity. The result is never worse than the start.

    Products that move at once can get in each other's way. If a pass doesn't
    raise the modularity, it is taken back and half as many move, those
    with the highest gains first; a single move always raises it.
    """
    spark = links.sparkSession
    count, total = groups.agg(F.count(F.lit(1)), F.sum("degree")).first()
    if not count:
        return groups
    at_once = count
    pulls = _pulls(links, groups)
    reached = _modularity(pulls, groups, total)
    while True:
        moves = save_table(_moves(pulls, groups, total), fresh_folder(spark, "community_moves"))
        promised = moves.agg(F.sum("gain")).first()[0] or 0.0
        if promised >= least_gain:
            chosen = moves.orderBy(F.col("gain").desc(), "id").limit(at_once)
            changed = groups.join(chosen, "id", "left")
        else:
            joins = save_table(_joins(pulls, groups, total), fresh_folder(spark, "community_joins"))
            if (joins.agg(F.max("gain")).first()[0] or 0.0) < least_gain:
                return groups
            changed = groups.join(joins, "community", "left")
        changed = changed.select("id", F.coalesce("target", "community").alias("community"), "degree")
        changed = save_table(changed, fresh_folder(spark, "communities"))
        changed_pulls = _pulls(links, changed)
        now = _modularity(changed_pulls, changed, total)
        if now > reached:
            groups, pulls, reached = changed, changed_pulls, now
            at_once = min(2 * at_once, count)
        elif at_once == 1:
            return groups  # what is left to gain is lost in rounding
        else:
            at_once = min(at_once, moves.count()) // 2 or 1


def item_communities(lines: DataFrame) -> DataFrame:
    """Every product with its receipts and the number of its community.

    A product is a name within a category. One that is never bought with
    another is alone in its community.

    The lines are read to count products and links. All further steps work on
    the links, which the catalogue bounds.
    """
    spark = lines.sparkSession
    held = lines.select("receipt_id", *PRODUCT).distinct()
    products = held.groupBy(*PRODUCT).agg(F.count(F.lit(1)).alias("receipts"))
    products = save_table(products.withColumn("id", F.monotonically_increasing_id()), fresh_folder(spark, "products"))
    links = save_table(product_links(lines.select("receipt_id", *PRODUCT), products.drop("receipts")), fresh_folder(spark, "product_links"))
    degrees = links.groupBy(F.col("a").alias("id")).agg(F.sum("receipts").alias("degree"))
    by_category = F.min("id").over(Window.partitionBy("category_name"))
    start = products.join(degrees, "id").select("id", by_category.alias("community"), "degree")
    found = communities(links, save_table(start, fresh_folder(spark, "communities"))).select("id", "community")
    # A community may carry the number of a product that has left it, but only of a linked one.
    return products.join(found, "id", "left").select(*PRODUCT, F.coalesce("community", "id").alias("community"), "receipts")


def run_item_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product communities of ``tables_dir``."""
    return item_communities(read_pos_lines(spark, tables_dir))
