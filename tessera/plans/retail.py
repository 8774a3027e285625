"""Shop analytics: spending per category, the share of young customers, audits.

A clean row has no NULL in any column of its table. Money is summed as a
decimal (prices are read at six decimal places) and rounded half up to two
places at the end, so totals do not depend on the order rows are added in.

Purchases are pre-aggregated per product (and per user or month where the
query needs it) before they meet the catalogue. The join with products then
handles one row per product instead of one per purchase line, and a product
that takes a large share of all lines is combined map-side.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tessera.operators.aggregates import profile, top_k
from tessera.operators.cleaning import require_not_null
from tessera.operators.reuse import stored
from tessera.sources.files import csv_scan, read_table

PRICE_TYPE = "decimal(18,6)"
COHORT_AGES = (18, 25)


def _money(total: Column) -> Column:
    """Round a decimal sum half up to cents and return it as a double."""
    return F.round(total, 2).cast("double")


def clean_products(products: DataFrame) -> DataFrame:
    """Catalogue rows with no NULL, as (product_id, category, decimal price)."""
    return require_not_null(products).select(
        "product_id", "category", F.col("price").cast(PRICE_TYPE).alias("price"))


def clean_users(users: DataFrame) -> DataFrame:
    return require_not_null(users).select("user_id", "age")


def _with_products(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """Join quantities summed per product to clean catalogue rows; add ``amount``."""
    return per_product.join(clean_products(products), "product_id").withColumn(
        "amount", F.col("qty") * F.col("price"))


def category_spend(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Total money spent per category over clean purchases and products."""
    per_product = require_not_null(purchases).groupBy("product_id").agg(F.sum("quantity").alias("qty"))
    return (_with_products(per_product, products).groupBy("category")
            .agg(_money(F.sum("amount")).alias("total_spent")))


def _cohort_flagged(purchases: DataFrame, users: DataFrame, ages) -> DataFrame:
    """Clean purchase lines with ``in_cohort`` telling whether a clean user of the ages bought them."""
    cohort = clean_users(users).where(F.col("age").between(*ages)).select(
        "user_id", F.lit(True).alias("in_cohort"))
    return require_not_null(purchases).join(cohort, "user_id", "left")


def cohort_spend(users: DataFrame, purchases: DataFrame, products: DataFrame,
                 ages=COHORT_AGES) -> DataFrame:
    """Total spent per category by clean users whose age is within ``ages``."""
    lo, hi = ages
    cohort = clean_users(users).where(F.col("age").between(lo, hi)).select("user_id")
    per_product = (require_not_null(purchases).join(cohort, "user_id")
                   .groupBy("product_id").agg(F.sum("quantity").alias("qty")))
    name = f"total_spent_{lo}_{hi}"
    return (_with_products(per_product, products).groupBy("category")
            .agg(_money(F.sum("amount")).alias(name)))


def cohort_share(users: DataFrame, purchases: DataFrame, products: DataFrame,
                 ages=COHORT_AGES) -> DataFrame:
    """Per category: total spend, the cohort's spend and its share in percent.

    Both totals come out of one pass over the purchases: each line is marked
    by a left join to the cohort's users and summed twice. The share divides
    the two rounded totals and is NULL when the cohort bought nothing there.
    """
    lo, hi = ages
    name = f"total_spent_{lo}_{hi}"
    per_product = _cohort_flagged(purchases, users, ages).groupBy("product_id").agg(
        F.sum("quantity").alias("qty"),
        F.sum(F.when(F.col("in_cohort"), F.col("quantity"))).alias("cohort_qty"))
    joined = _with_products(per_product, products)
    totals = joined.groupBy("category").agg(
        _money(F.sum("amount")).alias("total_spent"),
        _money(F.sum(F.col("cohort_qty") * F.col("price"))).alias(name))
    share = F.round(F.try_divide(F.col(name), F.col("total_spent")) * 100, 2)
    return totals.select("category", "total_spent", name, share.alias(f"percentage_spent_{lo}_{hi}"))


def top_cohort_categories(users: DataFrame, purchases: DataFrame, products: DataFrame,
                          ages=COHORT_AGES, k: int = 3) -> DataFrame:
    """The ``k`` categories where the cohort's share of spending is highest.

    NULL shares rank last; ties go to the smaller category.
    """
    return _top_shares(cohort_share(users, purchases, products, ages), ages, k)


def _top_shares(shares: DataFrame, ages, k: int) -> DataFrame:
    lo, hi = ages
    pct = F.col(f"percentage_spent_{lo}_{hi}")
    return top_k(shares, [pct.desc_nulls_last(), F.col("category").asc()], k)


def age_bracket_spend(users: DataFrame, purchases: DataFrame, products: DataFrame,
                      width: int = 10) -> DataFrame:
    """Money spent per category and age bracket (age rounded down to ``width``)."""
    users_b = clean_users(users).select(
        "user_id", (F.floor(F.col("age") / width) * width).cast("int").alias("age_bracket"))
    per_product = (require_not_null(purchases).join(users_b, "user_id")
                   .groupBy("product_id", "age_bracket").agg(F.sum("quantity").alias("qty")))
    return (_with_products(per_product, products).groupBy("category", "age_bracket")
            .agg(_money(F.sum("amount")).alias("total_spent")))


def monthly_category_spend(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Money spent and purchase lines per category and calendar month."""
    per_product = (require_not_null(purchases)
                   .groupBy("product_id", F.trunc("date", "month").alias("month"))
                   .agg(F.sum("quantity").alias("qty"), F.count(F.lit(1)).alias("n")))
    return (_with_products(per_product, products).groupBy("category", "month")
            .agg(_money(F.sum("amount")).alias("total_spent"), F.sum("n").alias("lines")))


def top_spenders(purchases: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the highest spend; ties go to the smaller user_id."""
    per_pair = (require_not_null(purchases).groupBy("user_id", "product_id")
                .agg(F.sum("quantity").alias("qty")))
    totals = (_with_products(per_pair, products).groupBy("user_id")
              .agg(_money(F.sum("amount")).alias("total_spent")))
    return top_k(totals, [F.col("total_spent").desc(), F.col("user_id").asc()], k)


def orphan_purchases(purchases: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase rows naming a user or product that does not exist.

    Each reference is checked with a left join to the distinct known ids, so
    repeated ids on the reference side never multiply purchase rows.
    """
    known_users = users.select(F.col("user_id").alias("_u")).where(F.col("_u").isNotNull()).distinct()
    known_products = (products.select(F.col("product_id").alias("_p"))
                      .where(F.col("_p").isNotNull()).distinct())
    flagged = (purchases.select("purchase_id", "user_id", "product_id")
               .join(known_users, F.col("user_id") == F.col("_u"), "left")
               .join(known_products, F.col("product_id") == F.col("_p"), "left")
               .select("purchase_id", "user_id", "product_id",
                       (F.col("user_id").isNotNull() & F.col("_u").isNull()).alias("unknown_user"),
                       (F.col("product_id").isNotNull() & F.col("_p").isNull()).alias("unknown_product")))
    return flagged.where(F.col("unknown_user") | F.col("unknown_product"))


def dedupe_purchases(purchases: DataFrame) -> DataFrame:
    """One row per distinct purchase row; NULLs compare equal."""
    return purchases.distinct()


def approx_buyers_per_category(purchases: DataFrame, products: DataFrame,
                               rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per category (HyperLogLog++, relative error ``rsd``)."""
    lines = require_not_null(purchases).select("product_id", "user_id").join(
        clean_products(products).select("product_id", "category"), "product_id")
    return lines.groupBy("category").agg(
        F.approx_count_distinct("user_id", rsd).alias("buyers"))


def approx_line_amount_quantiles(purchases: DataFrame, products: DataFrame,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per category."""
    lines = require_not_null(purchases).select("product_id", "quantity").join(
        clean_products(products), "product_id")
    amount = (F.col("quantity") * F.col("price")).cast("double")
    q = F.percentile_approx(amount, [0.5, 0.9], accuracy)
    return lines.groupBy("category").agg(q.alias("q")).select(
        "category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def cleaning_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table before and after dropping rows with any NULL.

    One global aggregate per table, so every table gives exactly one row,
    even when it is empty.
    """
    parts = []
    for name, df in tables.items():
        no_null = F.lit(True)
        for c in df.columns:
            no_null = no_null & F.col("`" + c + "`").isNotNull()
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_before"),
                            F.count_if(no_null).alias("rows_after"))
                     .select(F.lit(name).alias("table_name"), "rows_before", "rows_after"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def retail_profile(users: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Summary statistics of age, quantity and price over all raw rows."""
    return (profile(users, "users", "age")
            .unionByName(profile(purchases, "purchases", "quantity"))
            .unionByName(profile(products, "products", "price")))


def clean_shop_summary(users: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Summary statistics of every numeric and text column of the cleaned shop tables.

    One row per column, dates left out: count, mean, sample standard deviation,
    min and max of numbers, and the first and last text in code-point order. All
    columns of a table are summed up in one pass, which gives a row for each of
    them even where no row is clean.
    """
    parts = []
    for table, df in (("users", users), ("purchases", purchases), ("products", products)):
        columns = []
        for field in df.schema.fields:
            text = isinstance(field.dataType, StringType)
            if not text and not isinstance(field.dataType, NumericType):
                continue
            c = F.col("`" + field.name + "`")
            number, words = (F.lit(None).cast("double"), c) if text else (c.cast("double"), F.lit(None).cast("string"))
            columns.append(F.struct(
                F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("count"), F.avg(number).alias("mean"),
                F.stddev_samp(number).alias("stddev"), F.min(number).alias("min"), F.max(number).alias("max"),
                F.min(words).alias("min_text"), F.max(words).alias("max_text")))
        parts.append(require_not_null(df).agg(F.array(*columns).alias("columns"))
                     .select(F.lit(table).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- jobs

SHOP_TABLES = ("users", "purchases", "products")


def _shop(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_table(spark, tables_dir, t) for t in SHOP_TABLES)


def run_retail_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, purchases, products = _shop(spark, tables_dir)
    return cleaning_audit({"users": users, "purchases": purchases, "products": products})


def run_category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, purchases, products = _shop(spark, tables_dir)
    return category_spend(purchases, products)


def run_cohort_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_spend(*_shop(spark, tables_dir))


def run_cohort_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_share(*_shop(spark, tables_dir))


def run_top_cohort_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_cohort_categories(*_shop(spark, tables_dir))


def run_age_bracket_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_bracket_spend(*_shop(spark, tables_dir))


def run_monthly_category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, purchases, products = _shop(spark, tables_dir)
    return monthly_category_spend(purchases, products)


def run_top_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, purchases, products = _shop(spark, tables_dir)
    return top_spenders(purchases, products)


def run_orphan_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, purchases, products = _shop(spark, tables_dir)
    return orphan_purchases(purchases, users, products)


def run_dedupe_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_purchases(read_table(spark, tables_dir, "purchases"))


def run_approx_buyers_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, purchases, products = _shop(spark, tables_dir)
    return approx_buyers_per_category(purchases, products)


def run_approx_line_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, purchases, products = _shop(spark, tables_dir)
    return approx_line_amount_quantiles(purchases, products)


def run_retail_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail_profile(*_shop(spark, tables_dir))


def run_clean_shop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_shop_summary(*_shop(spark, tables_dir))


def shop_report(spark: SparkSession, landing_dir: str, ages=COHORT_AGES, k: int = 3,
                report: Callable[[str], None] = print) -> DataFrame:
    """The whole shop job over landed CSV files ``users.csv``, ``purchases.csv``, ``products.csv``.

    Reads each file with a header and inferred types and keeps it as Parquet, reports schemas,
    summary statistics and row counts before and after cleaning, shows the
    category totals, cohort totals and shares, and returns the top ``k``
    categories by the cohort's share. Reports go to ``report``; each is a
    small aggregate, nothing row-level reaches the driver.

    Each file's text is read once to find its types and once for its values.
    The shares (one row
    per category) are written to the shared folder, and the totals, cohort
    totals and top ``k`` are read from that table. Since user ids are
    unique, its totals equal those of ``category_spend`` and ``cohort_spend``.
    """
    tables = {t: stored(csv_scan(spark, f"{landing_dir.rstrip('/')}/{t}.csv"), f"shop-{t}") for t in SHOP_TABLES}
    for name, df in tables.items():
        report(f"{name} schema: {df.schema.simpleString()}")
        numeric = [f.name for f in df.schema.fields
                   if f.dataType.typeName() in ("integer", "long", "double", "decimal", "float")]
        report(f"{name} summary:\n{as_text(df.describe(*numeric))}")
    report("rows before and after cleaning:\n" + as_text(cleaning_audit(tables)))
    users, purchases, products = tables["users"], tables["purchases"], tables["products"]
    shares = stored(cohort_share(users, purchases, products, ages), "shop-shares")
    cohort_total = F.col(f"total_spent_{ages[0]}_{ages[1]}")
    report("category totals:\n" + as_text(shares.select("category", "total_spent")))
    report("cohort totals:\n" + as_text(shares.where(cohort_total.isNotNull()).select("category", cohort_total)))
    report("cohort shares:\n" + as_text(shares))
    return _top_shares(shares, ages, k)


def as_text(df: DataFrame) -> str:
    """All rows of a small result, such as totals per category, as aligned text."""
    rows = [[str(v) for v in r] for r in df.collect()]
    header = df.columns
    widths = [max([len(h)] + [len(r[i]) for r in rows]) for i, h in enumerate(header)]
    lines = [" | ".join(h.ljust(w) for h, w in zip(header, widths))]
    lines += [" | ".join(v.ljust(w) for v, w in zip(r, widths)) for r in rows]
    return "\n".join(lines)


# ---------------------------------------------------------------- reference SQL
# Reference answers in SQL over the raw tables, used by the tests.

_CLEAN_CTES = """
p AS (SELECT * FROM purchases WHERE purchase_id IS NOT NULL AND user_id IS NOT NULL
      AND product_id IS NOT NULL AND date IS NOT NULL AND quantity IS NOT NULL),
q AS (SELECT product_id, category, CAST(price AS DECIMAL(18,6)) AS price FROM products
      WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
      AND price IS NOT NULL),
u AS (SELECT * FROM users WHERE user_id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL
      AND email IS NOT NULL),
lines AS (SELECT p.user_id, p.date, p.quantity, q.category, p.quantity * q.price AS amount
          FROM p JOIN q ON p.product_id = q.product_id)
"""

CATEGORY_SPEND_SQL = "WITH " + _CLEAN_CTES + """
SELECT category, CAST(round(sum(amount), 2) AS DOUBLE) AS total_spent FROM lines GROUP BY category
"""

COHORT_SPEND_SQL = "WITH " + _CLEAN_CTES + """
SELECT category, CAST(round(sum(amount), 2) AS DOUBLE) AS total_spent_18_25
FROM lines JOIN u ON lines.user_id = u.user_id WHERE u.age BETWEEN 18 AND 25 GROUP BY category
"""

_SHARE_SQL = "WITH " + _CLEAN_CTES + """,
t AS (SELECT category, CAST(round(sum(amount), 2) AS DOUBLE) AS total_spent FROM lines GROUP BY category),
c AS (SELECT category, CAST(round(sum(amount), 2) AS DOUBLE) AS total_spent_18_25
      FROM lines JOIN u ON lines.user_id = u.user_id WHERE u.age BETWEEN 18 AND 25 GROUP BY category),
s AS (SELECT t.category, t.total_spent, c.total_spent_18_25,
             CAST(round(CAST(CAST(c.total_spent_18_25 / NULLIF(t.total_spent, 0) * 100 AS VARCHAR)
                             AS DECIMAL(38,18)), 2) AS DOUBLE) AS percentage_spent_18_25
      FROM t LEFT JOIN c ON t.category = c.category)
"""

COHORT_SHARE_SQL = _SHARE_SQL + "SELECT * FROM s"

TOP_COHORT_CATEGORIES_SQL = _SHARE_SQL + """
SELECT * FROM s ORDER BY percentage_spent_18_25 DESC NULLS LAST, category LIMIT 3
"""

AGE_BRACKET_SPEND_SQL = "WITH " + _CLEAN_CTES + """
SELECT category, CAST(floor(u.age / 10) * 10 AS INTEGER) AS age_bracket,
       CAST(round(sum(amount), 2) AS DOUBLE) AS total_spent
FROM lines JOIN u ON lines.user_id = u.user_id GROUP BY 1, 2
"""

MONTHLY_CATEGORY_SPEND_SQL = "WITH " + _CLEAN_CTES + """
SELECT category, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(round(sum(amount), 2) AS DOUBLE) AS total_spent, count(*) AS lines
FROM lines GROUP BY 1, 2
"""

TOP_SPENDERS_SQL = "WITH " + _CLEAN_CTES + """
SELECT user_id, CAST(round(sum(amount), 2) AS DOUBLE) AS total_spent FROM lines
GROUP BY user_id ORDER BY total_spent DESC, user_id LIMIT 10
"""

ORPHAN_PURCHASES_SQL = """
SELECT purchase_id, user_id, product_id,
       (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL))
         AS unknown_user,
       (product_id IS NOT NULL AND product_id NOT IN
         (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS unknown_product
FROM purchases
WHERE (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL))
   OR (product_id IS NOT NULL AND product_id NOT IN
         (SELECT product_id FROM products WHERE product_id IS NOT NULL))
"""

DEDUPE_PURCHASES_SQL = "SELECT DISTINCT * FROM purchases"

RETAIL_CLEANING_AUDIT_SQL = """
SELECT 'users' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE user_id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL
                        AND email IS NOT NULL) AS rows_after FROM users
UNION ALL
SELECT 'purchases', count(*),
       count(*) FILTER (WHERE purchase_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
                        AND date IS NOT NULL AND quantity IS NOT NULL) FROM purchases
UNION ALL
SELECT 'products', count(*),
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_name IS NOT NULL
                        AND category IS NOT NULL AND price IS NOT NULL) FROM products
"""

RETAIL_PROFILE_SQL = """
SELECT 'users' AS table_name, 'age' AS column_name, count(age) AS count, avg(age) AS mean,
       stddev_samp(age) AS stddev, CAST(min(age) AS DOUBLE) AS min, CAST(max(age) AS DOUBLE) AS max
FROM users
UNION ALL
SELECT 'purchases', 'quantity', count(quantity), avg(quantity), stddev_samp(quantity),
       CAST(min(quantity) AS DOUBLE), CAST(max(quantity) AS DOUBLE) FROM purchases
UNION ALL
SELECT 'products', 'price', count(price), avg(price), stddev_samp(price), min(price), max(price)
FROM products
"""

_NUMBERS = """
SELECT '{0}' AS table_name, '{1}' AS column_name, count(*) AS count, avg({1}) AS mean, stddev_samp({1}) AS stddev,
       CAST(min({1}) AS DOUBLE) AS min, CAST(max({1}) AS DOUBLE) AS max, CAST(NULL AS VARCHAR) AS min_text,
       CAST(NULL AS VARCHAR) AS max_text FROM {2}
"""
_TEXTS = "SELECT '{0}', '{1}', count(*), NULL, NULL, NULL, NULL, min({1}), max({1}) FROM {2}"

CLEAN_SHOP_SUMMARY_SQL = "WITH " + _CLEAN_CTES + """,
r AS (SELECT * FROM products WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
      AND price IS NOT NULL)
""" + " UNION ALL ".join(
    [_NUMBERS.format(t, c, v) for t, c, v in (
        ("users", "user_id", "u"), ("users", "age", "u"), ("purchases", "purchase_id", "p"), ("purchases", "user_id", "p"),
        ("purchases", "product_id", "p"), ("purchases", "quantity", "p"), ("products", "product_id", "r"), ("products", "price", "r"))]
    + [_TEXTS.format(t, c, v) for t, c, v in (
        ("users", "name", "u"), ("users", "email", "u"), ("products", "product_name", "r"), ("products", "category", "r"))])

# Exact counterparts of the two estimates, for checking their error.
EXACT_BUYERS_PER_CATEGORY_SQL = "WITH " + _CLEAN_CTES + """
SELECT category, count(DISTINCT user_id) AS buyers FROM lines GROUP BY category
"""

LINE_AMOUNTS_SQL = "WITH " + _CLEAN_CTES + """
SELECT category, CAST(amount AS DOUBLE) AS amount FROM lines
"""
