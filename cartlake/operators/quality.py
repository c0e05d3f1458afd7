"""Data-quality checks on the raw exports.

No key is declared or enforced on the source tables, so repeated rows,
revised rows, orphans and stray values are legal input.  These operators
find and classify them; none of them drops or repairs a row silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions import fold_name

LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]
TAGGED_LINES = """(SELECT 'prior' AS source_file, * FROM order_products_prior
  UNION ALL SELECT 'train' AS source_file, * FROM order_products_train)"""
LINES = "(SELECT * FROM order_products_prior UNION ALL SELECT * FROM order_products_train)"

QUARANTINE_BAD_LINES_SQL = f"""
SELECT source_file, order_id, product_id, add_to_cart_order, reordered,
  CASE WHEN order_id IS NULL OR product_id IS NULL OR add_to_cart_order IS NULL
            OR reordered IS NULL THEN 'null_field'
       WHEN order_id NOT IN (SELECT order_id FROM basket_orders WHERE order_id IS NOT NULL)
         THEN 'no_order'
       WHEN product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
         THEN 'no_product'
       WHEN reordered NOT IN (0, 1) THEN 'bad_flag'
       WHEN add_to_cart_order < 1 THEN 'bad_position'
  END AS issue
FROM {TAGGED_LINES}
"""
DEDUPE_LINES_SQL = f"""
SELECT order_id, product_id, add_to_cart_order, reordered, count(*) AS copies
FROM {LINES} GROUP BY ALL
"""
ORPHAN_LINES_REPORT_SQL = f"""
WITH t AS (
  SELECT source_file,
         order_id NOT IN (SELECT order_id FROM basket_orders WHERE order_id IS NOT NULL) AS no_o,
         product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) AS no_p
  FROM {TAGGED_LINES})
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE no_o) AS no_order,
       count(*) FILTER (WHERE no_p) AS no_product,
       count(*) FILTER (WHERE no_o AND no_p) AS neither
FROM t GROUP BY source_file
"""
REPEATED_ORDER_PRODUCTS_SQL = f"""
SELECT order_id, product_id, count(*) AS lines,
       count(DISTINCT add_to_cart_order) AS positions, count(DISTINCT reordered) AS reorder_values
FROM {LINES} GROUP BY order_id, product_id HAVING count(*) >= 2
"""
PRODUCT_DIMENSION_ISSUES_SQL = """
SELECT DISTINCT product_id, issue FROM (
  SELECT product_id, 'repeated_id' AS issue FROM products GROUP BY product_id HAVING count(*) >= 2
  UNION ALL SELECT product_id, 'null_name' FROM products WHERE product_name IS NULL
  UNION ALL SELECT product_id, 'null_aisle' FROM products WHERE aisle_id IS NULL
  UNION ALL SELECT product_id, 'unknown_aisle' FROM products
    WHERE aisle_id IS NOT NULL AND aisle_id NOT IN (SELECT aisle_id FROM aisles
                                                    WHERE aisle_id IS NOT NULL)
  UNION ALL SELECT product_id, 'null_department' FROM products WHERE department_id IS NULL
  UNION ALL SELECT product_id, 'unknown_department' FROM products
    WHERE department_id IS NOT NULL
      AND department_id NOT IN (SELECT department_id FROM departments
                                WHERE department_id IS NOT NULL))
"""
SHARED_PRODUCT_NAMES_SQL = """
SELECT product_name, count(DISTINCT product_id) AS num_products FROM products
WHERE product_name IS NOT NULL GROUP BY product_name HAVING count(DISTINCT product_id) >= 2
"""
ORDER_HISTORY_ISSUES_SQL = """
WITH u AS (
  SELECT user_id, max(order_number) AS mx,
         count(DISTINCT order_number) FILTER (WHERE order_number >= 1) AS present,
         count(DISTINCT order_id) FILTER (WHERE eval_set IN ('train', 'test')) AS final_orders
  FROM basket_orders GROUP BY user_id),
r AS (SELECT user_id, count(*) AS repeated_numbers FROM (
        SELECT user_id, order_number FROM basket_orders GROUP BY user_id, order_number
        HAVING count(DISTINCT order_id) >= 2) GROUP BY user_id),
g AS (SELECT user_id, count(DISTINCT order_id) AS null_gaps FROM basket_orders
      WHERE order_number > 1 AND days_since_prior_order IS NULL GROUP BY user_id),
x AS (SELECT u.user_id, CAST(greatest(coalesce(mx, 0), 0) - present AS BIGINT) AS missing_numbers,
             CAST(coalesce(repeated_numbers, 0) AS BIGINT) AS repeated_numbers,
             CAST(coalesce(null_gaps, 0) AS BIGINT) AS null_gaps, final_orders
      FROM u LEFT JOIN r ON u.user_id = r.user_id LEFT JOIN g ON u.user_id = g.user_id)
SELECT * FROM x
WHERE missing_numbers <> 0 OR repeated_numbers <> 0 OR null_gaps <> 0 OR final_orders <> 1
"""
REPEATED_ORDER_IDS_SQL = """
SELECT order_id, sum(n) AS num_rows, count(*) AS versions FROM (
  SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
         days_since_prior_order, count(*) AS n
  FROM basket_orders GROUP BY ALL)
GROUP BY order_id HAVING sum(n) >= 2
"""
CROSS_FILE_LINES_SQL = """
SELECT p.order_id, p.product_id, p.add_to_cart_order, p.reordered, p.n AS prior_copies,
       t.n AS train_copies
FROM (SELECT order_id, product_id, add_to_cart_order, reordered, count(*) AS n
      FROM order_products_prior GROUP BY ALL) p
JOIN (SELECT order_id, product_id, add_to_cart_order, reordered, count(*) AS n
      FROM order_products_train GROUP BY ALL) t
  ON p.order_id = t.order_id AND p.product_id = t.product_id
 AND p.add_to_cart_order = t.add_to_cart_order AND p.reordered = t.reordered
"""


def tagged_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Both line files with a source_file column ('prior' or 'train')."""
    return (prior.select(F.lit("prior").alias("source_file"), *LINE_COLUMNS)
            .unionByName(train.select(F.lit("train").alias("source_file"), *LINE_COLUMNS)))


def _flag_known(lines: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean column telling whether ``key`` occurs in ``keys``."""
    known = (keys.select(key).where(F.col(key).isNotNull()).distinct()
             .withColumn(flag, F.lit(True)))
    return (lines.join(known, key, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def classify_lines(prior: DataFrame, train: DataFrame, orders: DataFrame,
                   products: DataFrame) -> DataFrame:
    """Every raw line with its first problem, or a null issue when it is loadable."""
    return judge_lines(tagged_lines(prior, train), orders, products)


def judge_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines that carry their source_file with their first problem; other columns stay."""
    flagged = _flag_known(_flag_known(lines, orders, "order_id", "has_order"),
                          products, "product_id", "has_product")
    others = [c for c in lines.columns if c not in ("source_file", "issue", *LINE_COLUMNS)]
    any_null = F.lit(False)
    for c in LINE_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    issue = (F.when(any_null, "null_field")
             .when(~F.col("has_order"), "no_order")
             .when(~F.col("has_product"), "no_product")
             .when(~F.col("reordered").isin(0, 1), "bad_flag")
             .when(F.col("add_to_cart_order") < 1, "bad_position"))
    return flagged.select("source_file", *LINE_COLUMNS, *others, issue.alias("issue"))


def dedupe_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*LINE_COLUMNS).agg(F.count("*").alias("copies"))


def orphan_lines_report(prior: DataFrame, train: DataFrame, orders: DataFrame,
                        products: DataFrame) -> DataFrame:
    flagged = _flag_known(_flag_known(tagged_lines(prior, train), orders, "order_id", "has_order"),
                          products, "product_id", "has_product")
    no_o, no_p = ~F.col("has_order"), ~F.col("has_product")
    return flagged.groupBy("source_file").agg(
        F.count("*").alias("lines"), F.count_if(no_o).alias("no_order"),
        F.count_if(no_p).alias("no_product"), F.count_if(no_o & no_p).alias("neither"))


def repeated_order_products(lines: DataFrame) -> DataFrame:
    """Products on two or more lines of one order.

    Each line is shuffled once.  The distinct counts, which take a copy of
    their rows for each counted column, then see repeated lines only.
    """
    key = ["order_id", "product_id"]
    repeated = (lines.select(*key, "add_to_cart_order", "reordered")
                .withColumn("lines", F.count("*").over(Window.partitionBy(*key)))
                .where(F.col("lines") >= 2))
    return (repeated.groupBy(*key)
            .agg(F.count("*").alias("lines"),
                 F.count_distinct("add_to_cart_order").alias("positions"),
                 F.count_distinct("reordered").alias("reorder_values")))


def product_dimension_issues(products: DataFrame, aisles: DataFrame,
                             departments: DataFrame) -> DataFrame:
    products_ = products.select("product_id", "product_name", "aisle_id", "department_id")
    repeats = (products_.groupBy("product_id").agg(F.count("*").alias("n"))
               .where("n >= 2").select("product_id", F.lit("repeated_id").alias("issue")))
    flagged = _flag_known(_flag_known(products_, aisles, "aisle_id", "aisle_known"),
                          departments, "department_id", "department_known")
    issues = F.array_compact(F.array(
        F.when(F.col("product_name").isNull(), F.lit("null_name")),
        F.when(F.col("aisle_id").isNull(), F.lit("null_aisle")),
        F.when(F.col("aisle_id").isNotNull() & ~F.col("aisle_known"), F.lit("unknown_aisle")),
        F.when(F.col("department_id").isNull(), F.lit("null_department")),
        F.when(F.col("department_id").isNotNull() & ~F.col("department_known"),
               F.lit("unknown_department"))))
    row_issues = flagged.select("product_id", F.explode(issues).alias("issue"))
    return repeats.unionByName(row_issues).distinct()


def shared_product_names(products: DataFrame) -> DataFrame:
    return (products.where(F.col("product_name").isNotNull())
            .groupBy("product_name").agg(F.count_distinct("product_id").alias("num_products"))
            .where(F.col("num_products") >= 2))


def normalize_product_names(products: DataFrame) -> DataFrame:
    """Group names that differ only in case, white space or Unicode form.

    Folding runs once per distinct raw name, not once per product row.
    """
    names = products.where(F.col("product_name").isNotNull()).select("product_id", "product_name")
    folded = (names.select("product_name").distinct()
              .withColumn("folded_name", fold_name(F.col("product_name"))))
    return (names.join(folded, "product_name")
            .where(F.col("folded_name") != "")
            .groupBy("folded_name")
            .agg(F.count_distinct("product_id").alias("num_products"),
                 F.count_distinct("product_name").alias("num_spellings")))


def order_history_issues(orders: DataFrame) -> DataFrame:
    per_user = orders.groupBy("user_id").agg(
        F.max("order_number").alias("mx"),
        F.count_distinct(F.when(F.col("order_number") >= 1, F.col("order_number")))
        .alias("present"),
        F.count_distinct(F.when(F.col("eval_set").isin("train", "test"), F.col("order_id")))
        .alias("final_orders"))
    repeated = (orders.groupBy("user_id", "order_number")
                .agg(F.count_distinct("order_id").alias("ids"))
                .where(F.col("ids") >= 2)
                .groupBy("user_id").agg(F.count("*").alias("repeated_numbers")))
    gaps = (orders.where((F.col("order_number") > 1) & F.col("days_since_prior_order").isNull())
            .groupBy("user_id").agg(F.count_distinct("order_id").alias("null_gaps")))
    out = (per_user.join(repeated, "user_id", "left").join(gaps, "user_id", "left")
           .select("user_id",
                   (F.greatest(F.coalesce("mx", F.lit(0)), F.lit(0)) - F.col("present"))
                   .cast("bigint").alias("missing_numbers"),
                   F.coalesce("repeated_numbers", F.lit(0)).cast("bigint")
                   .alias("repeated_numbers"),
                   F.coalesce("null_gaps", F.lit(0)).cast("bigint").alias("null_gaps"),
                   "final_orders"))
    return out.where((F.col("missing_numbers") != 0) | (F.col("repeated_numbers") != 0)
                     | (F.col("null_gaps") != 0) | (F.col("final_orders") != 1))


def repeated_order_ids(orders: DataFrame) -> DataFrame:
    versions = orders.groupBy(*orders.columns).agg(F.count("*").alias("n"))
    return (versions.groupBy("order_id")
            .agg(F.sum("n").alias("num_rows"), F.count("*").alias("versions"))
            .where(F.col("num_rows") >= 2))


def cross_file_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    p = prior.groupBy(*LINE_COLUMNS).agg(F.count("*").alias("prior_copies"))
    t = train.groupBy(*LINE_COLUMNS).agg(F.count("*").alias("train_copies"))
    return p.join(t, LINE_COLUMNS)
