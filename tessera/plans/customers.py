"""Customers of the shop: what is bought together, who comes back, and groups of similar buyers.

Buying a product counts once per user, however often and how much of it they
bought. Only purchase rows without a NULL count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.cleaning import require_not_null
from tessera.plans.retail import _CLEAN_CTES, _money, clean_products
from tessera.session import new_work_dir
from tessera.sources.files import read_table

# Products of one user that are paired with as many others in one go.
BASKET_BLOCK = 200


def baskets(purchases: DataFrame) -> DataFrame:
    """Each user's distinct products."""
    return require_not_null(purchases).select("user_id", "product_id").distinct()


def product_pairs(bought: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """How many users bought both of two products: product_id, other_product_id (the greater), common_buyers.

    Pairs are made per user and counted before they are shuffled. The products
    of a user with more than ``block`` are cut into blocks, which meet two by two,
    so even a user who bought everything is spread over many tasks.
    """
    busy = bought.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where(F.col("blocks") > 1)
    cut = bought.join(busy, "user_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    met = cut.select("user_id", "product_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("met"))
    others = met.select("user_id", F.col("product_id").alias("other_product_id"), F.col("own").alias("met"), F.col("met").alias("own"))
    pairs = met.join(others, ["user_id", "own", "met"]).where("product_id < other_product_id")
    return pairs.groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("common_buyers"))


def also_bought(purchases: DataFrame, k: int = 5) -> DataFrame:
    """For each product the ``k`` others whose buyers overlap most with its own.

    Similarity is the number of common buyers out of all buyers of either. Ties
    go to the smaller product. A product without common buyers has no row.
    """
    work = new_work_dir(purchases.sparkSession, "baskets")
    baskets(purchases).write.parquet(work)
    return _also_bought(purchases.sparkSession.read.parquet(work), k)


def _also_bought(bought: DataFrame, k: int) -> DataFrame:
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    other_buyers = buyers.select(F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers"))
    pairs = product_pairs(bought).join(buyers, "product_id").join(other_buyers, "other_product_id").withColumn(
        "similarity", F.col("common_buyers") / (F.col("buyers") + F.col("other_buyers") - F.col("common_buyers")))
    # Each pair counts for both of its products.
    sides = F.array(F.struct(F.col("product_id").alias("product"), F.col("other_product_id").alias("other")),
                    F.struct(F.col("other_product_id").alias("product"), F.col("product_id").alias("other")))
    both = pairs.select(F.explode(sides).alias("side"), "common_buyers", "similarity").select(
        F.col("side.product").alias("product_id"), F.col("side.other").alias("other_product_id"), "common_buyers", "similarity")
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other_product_id")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "product_id", "rank", "other_product_id", "common_buyers", "similarity")


def recommend_products(purchases: DataFrame, n: int = 5, k: int = 5) -> DataFrame:
    """For each user the ``n`` products that best go with what they bought and that they have not bought.

    Every bought product points to the ``k`` products of :func:`also_bought`; a
    product's score is the sum of the similarities that point to it, rounded half
    up to six places. Ties go to the smaller product.
    """
    spark = purchases.sparkSession
    work = new_work_dir(spark, "baskets")
    baskets(purchases).write.parquet(work)
    bought = spark.read.parquet(work)
    pointers = _also_bought(bought, k).select("product_id", "other_product_id", F.col("similarity").cast("decimal(20,18)").alias("similarity"))
    offers = bought.join(pointers, "product_id").select("user_id", F.col("other_product_id").alias("product_id"), "similarity")
    own = bought.select("user_id", "product_id", F.lit(None).cast("decimal(20,18)").alias("similarity"))
    # One shuffle by user serves the sums, the removal of what they bought (rows without a similarity) and the ranks.
    # A user has at most k offers for each product they bought. Repeats of an offer share a rank and are merged last.
    same = Window.partitionBy("user_id", "product_id")
    scores = (offers.union(own).repartition("user_id")
              .withColumn("score", F.round(F.sum("similarity").over(same), 6).cast("double"))
              .withColumn("bought", F.count_if(F.col("similarity").isNull()).over(same)).where("bought = 0"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return scores.withColumn("rank", F.dense_rank().over(best)).where(F.col("rank") <= n).select("user_id", "rank", "product_id", "score").distinct()


def buyer_retention(purchases: DataFrame) -> DataFrame:
    """How many of each month's new buyers buy again in each later month.

    Each user becomes one row with the set of months they bought in. These are
    counted per first month and distance, and laid on a grid of all months up to
    the latest, so months in which nobody came back appear with 0.
    """
    month = (F.year("date") * 12 + F.month("date") - 1).alias("month")
    users = require_not_null(purchases).select("user_id", month).groupBy("user_id").agg(
        F.min("month").alias("first"), F.collect_set("month").alias("months"))
    active = users.select("first", F.explode("months").alias("month")).groupBy("first", "month").agg(F.count(F.lit(1)).alias("buyers"))
    latest = active.agg(F.max("month").alias("latest"))
    new = active.where("first = month").select("first", F.col("buyers").alias("new_buyers"))
    grid = new.crossJoin(F.broadcast(latest)).select("first", "new_buyers", F.explode(F.sequence("first", "latest")).alias("month"))
    buyers = F.coalesce("buyers", F.lit(0).cast("long"))
    return grid.join(active, ["first", "month"], "left").select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int"), F.lit(1)).alias("first_month"),
        (F.col("month") - F.col("first")).cast("int").alias("months_later"),
        "new_buyers", buyers.alias("buyers"), (buyers / F.col("new_buyers")).alias("retention"))


def buyer_measures(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Per user: purchase lines, money spent and days from their last purchase to the latest of all."""
    per_pair = require_not_null(purchases).groupBy("user_id", "product_id").agg(
        F.sum("quantity").alias("qty"), F.count(F.lit(1)).alias("n"), F.max("date").alias("last"))
    users = per_pair.join(clean_products(products), "product_id").groupBy("user_id").agg(
        F.sum("n").alias("lines"), _money(F.sum(F.col("qty") * F.col("price"))).alias("total_spent"), F.max("last").alias("last"))
    latest = users.agg(F.max("last").alias("latest"))
    return users.crossJoin(F.broadcast(latest)).select("user_id", "lines", "total_spent", F.datediff("latest", "last").alias("days_since_last"))


MEASURES = ["lines", "total_spent", "days_since_last"]


def _distance(centre: list[float]) -> Column:
    """Squared distance of a point to a segment's mean."""
    return sum(((F.col(f"x{i}") - F.lit(c)) * (F.col(f"x{i}") - F.lit(c)) for i, c in enumerate(centre)), F.lit(0.0))


def _nearest(centres: list[list[float]]) -> Column:
    """Number of the nearest segment; ties go to the first."""
    far = F.array(*map(_distance, centres))
    return (F.array_position(far, F.array_min(far)) - 1).cast("int")


def customer_segments(purchases: DataFrame, products: DataFrame, k: int = 4, settled: float = 0.999) -> DataFrame:
    """Group users by how often, how much and how recently they bought.

    Returns the three measures per user and a segment from 0 to k - 1. Lines and
    money count by their logarithm; each measure is scaled to mean 0 and standard
    deviation 1. Segments start from users that are many and far apart. Their
    means then move until at least the part ``settled`` of the users is nearest
    to the mean of their own segment. A segment that runs empty starts again at
    the point that lies farthest from its mean.

    Users with equal measures are one point with a weight, so they share a
    segment and each turn reads one row per distinct point. With at most k
    distinct points each is a segment.
    """
    spark = purchases.sparkSession
    work = new_work_dir(spark, "segments")
    buyer_measures(purchases, products).write.parquet(f"{work}/users")
    users = spark.read.parquet(f"{work}/users")
    raw = [F.log1p(F.greatest("lines", F.lit(0))), F.log1p(F.greatest("total_spent", F.lit(0.0))), F.col("days_since_last").cast("double")]
    stats = users.agg(*(f(c) for c in raw for f in (F.avg, F.stddev_pop))).first()
    scaled = [((c - F.lit(mean)) / F.lit(deviation) if deviation else F.lit(0.0)).alias(f"x{i}")
              for i, (c, mean, deviation) in enumerate(zip(raw, stats[::2], stats[1::2]))]
    users.groupBy(*MEASURES).agg(F.count(F.lit(1)).alias("weight")).select("*", *scaled).write.parquet(f"{work}/points")
    points = spark.read.parquet(f"{work}/points")

    place = F.array("x0", "x1", "x2")
    centres: list[list[float]] = []
    while len(centres) < k:
        far = _distance([0.0, 0.0, 0.0]) if not centres else F.array_min(F.array(*map(_distance, centres)))
        order = -far if not centres else far * F.log1p("weight")
        found = points.agg(F.max(F.struct(order.alias("far"), place.alias("place")))).first()[0]
        if found is None or (centres and found["far"] <= 0):
            break
        centres.append(found["place"])
    if not centres:
        return users.withColumn("segment", F.lit(None).cast("int"))
    while True:
        own = points.withColumn("segment", _nearest(centres)).withColumn("far", F.element_at(F.array(*map(_distance, centres)), F.col("segment") + 1))
        means = {r["segment"]: r for r in own.groupBy("segment").agg(
            F.array(*(F.sum(F.col(f"x{i}") * F.col("weight")) / F.sum("weight") for i in range(3))).alias("mean"),
            F.max(F.struct("far", place.alias("place"))).alias("edge")).collect()}
        moved = [means[s]["mean"] if s in means else None for s in range(len(centres))]
        if None in moved:
            edges = sorted((r["edge"] for r in means.values()), reverse=True)
            centres = [m or edges.pop(0)["place"] for m in moved]
            continue
        to_own = F.element_at(F.array(*map(_distance, moved)), F.col("segment") + 1)
        near = to_own <= F.array_min(F.array(*map(_distance, moved)))
        content = own.agg(F.sum(F.when(near, F.col("weight")).otherwise(0)) / F.sum("weight")).first()[0]
        if content >= settled:
            break
        centres = moved
    segments = own.select(*[F.col(m).alias(f"_{m}") for m in MEASURES], "segment")
    same = [users[m] == segments[f"_{m}"] for m in MEASURES]
    return users.join(segments, same).select("user_id", *MEASURES, "segment")


# ---------------------------------------------------------------- jobs

def run_also_bought(spark: SparkSession, tables_dir: str) -> DataFrame:
    return also_bought(read_table(spark, tables_dir, "purchases"))


def run_recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend_products(read_table(spark, tables_dir, "purchases"))


def run_buyer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyer_retention(read_table(spark, tables_dir, "purchases"))


def run_customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_segments(read_table(spark, tables_dir, "purchases"), read_table(spark, tables_dir, "products"))


# ---------------------------------------------------------------- reference SQL

_BASKET_CTES = """
b AS (SELECT DISTINCT user_id, product_id FROM purchases WHERE purchase_id IS NOT NULL AND user_id IS NOT NULL
      AND product_id IS NOT NULL AND date IS NOT NULL AND quantity IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
c AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS common_buyers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY 1, 2),
s AS (SELECT c.*, common_buyers / (n.n + m.n - common_buyers) AS similarity
      FROM c JOIN n ON n.product_id = c.product_id JOIN n m ON m.product_id = c.other_product_id),
also AS (SELECT product_id,
                CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id) AS INTEGER) AS rank,
                other_product_id, common_buyers, similarity FROM s QUALIFY rank <= 5)
"""

ALSO_BOUGHT_SQL = "WITH " + _BASKET_CTES + "SELECT * FROM also"

RECOMMEND_PRODUCTS_SQL = "WITH " + _BASKET_CTES + """,
scores AS (SELECT b.user_id, a.other_product_id AS product_id,
                  CAST(round(sum(CAST(a.similarity AS DECIMAL(38,18))), 6) AS DOUBLE) AS score
           FROM b JOIN also a ON a.product_id = b.product_id GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER) AS rank, product_id, score
FROM scores ANTI JOIN b USING (user_id, product_id) QUALIFY rank <= 5
"""

BUYER_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT user_id, date_trunc('month', date) AS month FROM purchases WHERE purchase_id IS NOT NULL
           AND user_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL AND quantity IS NOT NULL),
f AS (SELECT user_id, min(month) AS first FROM p GROUP BY 1),
g AS (SELECT first, count(*) AS new_buyers, unnest(range(0, date_diff('month', first, (SELECT max(month) FROM p)) + 1)) AS later
      FROM f GROUP BY 1)
SELECT CAST(g.first AS DATE) AS first_month, CAST(later AS INTEGER) AS months_later, new_buyers,
       count(p.user_id) AS buyers, count(p.user_id) / new_buyers AS retention
FROM g LEFT JOIN (SELECT * FROM f JOIN p USING (user_id)) p ON p.first = g.first AND date_diff('month', p.first, p.month) = later
GROUP BY g.first, later, new_buyers
"""

# The measures that customers are grouped by; the grouping itself has no one right answer.
BUYER_MEASURES_SQL = "WITH " + _CLEAN_CTES + """
SELECT user_id, count(*) AS lines, CAST(round(sum(amount), 2) AS DOUBLE) AS total_spent,
       CAST(date_diff('day', max(date), (SELECT max(date) FROM lines)) AS INTEGER) AS days_since_last
FROM lines GROUP BY user_id
"""
