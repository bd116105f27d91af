"""Demand per film, and checks that the rental tables fit together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Links between the rental tables: (table, column, table that it points to, key there).
LINKS = (
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("payment", "rental_id", "rental", "rental_id"),
)


def film_peak_demand(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """(film_id, title, copies, peak_out, peak_at): the most rentals of a film out at one instant.

    A rental is out from its rental date up to, but not at, its return date. The number out
    is a running sum of departures and returns. It is taken in two steps, over the days of a film
    and over the instants of one day, so that no film's whole history meets in one task.
    """
    out = rental.where("return_date is null or return_date > rental_date")
    moves = F.array(F.struct(F.col("rental_date").alias("at"), F.lit(1).alias("change")),
                    F.struct(F.col("return_date").alias("at"), F.lit(-1).alias("change")))
    copies = inventory.where("film_id is not null").select("inventory_id", "film_id")
    changes = (out.select("inventory_id", F.explode(moves).alias("m")).where("m.at is not null")
               .join(copies, "inventory_id").groupBy("film_id", F.col("m.at").alias("at"))
               .agg(F.sum("m.change").alias("change")).withColumn("day", F.to_date("at")))

    days = changes.groupBy("film_id", "day").agg(F.sum("change").alias("change"))
    earlier_days = Window.partitionBy("film_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select("film_id", "day", F.coalesce(F.sum("change").over(earlier_days), F.lit(0)).alias("opening"))
    same_day = Window.partitionBy("film_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = (changes.withColumn("change", F.sum("change").over(same_day)).join(opening, ["film_id", "day"])
              .select("film_id", "at", (F.col("opening") + F.col("change")).alias("level")))
    # The smallest struct has the highest level and, among equals, the earliest instant.
    peaks = (levels.groupBy("film_id").agg(F.min(F.struct((-F.col("level")).alias("minus"), "at")).alias("peak"))
             .where("peak.minus < 0"))
    owned = copies.groupBy("film_id").agg(F.count("*").alias("copies"))
    return (film.select("film_id", "title").join(owned, "film_id", "left").join(peaks, "film_id", "left")
            .select("film_id", "title", F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
                    F.coalesce(-F.col("peak.minus"), F.lit(0)).cast("bigint").alias("peak_out"),
                    F.col("peak.at").alias("peak_at")))


def broken_links(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, id, broken_rows) for every id of :data:`LINKS` that points to no row.

    Rows are counted per id before the join, so a frequent id is one row there. Missing ids
    (NULL) point nowhere and share one row per column.
    """
    def check(table: str, column: str, target: str, key: str) -> DataFrame:
        used = tables[table].groupBy(F.col(column).alias("id")).agg(F.count("*").alias("broken_rows"))
        return (used.join(tables[target].select(F.col(key).alias("id")), "id", "left_anti")
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "id", "broken_rows"))

    return reduce(DataFrame.unionByName, [check(*link) for link in LINKS])


def rental_payment_match(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """(rental_id, status, payments, amount, repeated_rows) for every rental and every paid-for id.

    Payment rows with one payment_id are copies and count once; the rest of them is reported
    as ``repeated_rows``. Payments without a rental_id share one row.
    """
    single = payment.groupBy("payment_id").agg(
        F.first(F.struct("rental_id", "amount")).alias("paid"), (F.count("*") - 1).alias("repeated"))
    paid = single.groupBy(F.col("paid.rental_id").alias("rental_id")).agg(
        F.count("*").alias("payments"), F.sum("paid.amount").cast("decimal(22,2)").alias("amount"),
        F.sum("repeated").alias("repeated_rows"))
    known = rental.select("rental_id", F.lit(True).alias("known"))
    status = (F.when(F.col("known").isNull(), "no_rental").when(F.col("payments").isNull(), "unpaid").otherwise("paid"))
    return (known.join(paid, "rental_id", "full")
            .select("rental_id", status.alias("status"), F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                    "amount", F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows")))


FILM_PEAK_DEMAND_SQL = """
WITH out AS (
  SELECT i.film_id, r.rental_date, r.return_date FROM rental r JOIN inventory i USING (inventory_id)
  WHERE i.film_id IS NOT NULL AND (r.return_date IS NULL OR r.return_date > r.rental_date)),
moves AS (
  SELECT film_id, rental_date AS t, 1 AS change FROM out
  UNION ALL SELECT film_id, return_date, -1 FROM out WHERE return_date IS NOT NULL),
levels AS (
  SELECT DISTINCT film_id, t, sum(change) OVER (PARTITION BY film_id ORDER BY t) AS level FROM moves),
peaks AS (SELECT film_id, max(level) AS level FROM levels GROUP BY film_id)
SELECT f.film_id, f.title, (SELECT count(*) FROM inventory i WHERE i.film_id = f.film_id) AS copies,
       CAST(coalesce(p.level, 0) AS BIGINT) AS peak_out,
       (SELECT min(t) FROM levels l WHERE l.film_id = f.film_id AND l.level = p.level) AS peak_at
FROM film f LEFT JOIN peaks p ON p.film_id = f.film_id
"""

BROKEN_LINKS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS id, count(*) AS broken_rows FROM {table} "
    f"WHERE {column} IS NULL OR {column} NOT IN (SELECT {key} FROM {target}) GROUP BY {column}"
    for table, column, target, key in LINKS)

RENTAL_PAYMENT_MATCH_SQL = """
WITH single AS (SELECT DISTINCT payment_id, rental_id, amount FROM payment),
ids AS (SELECT rental_id FROM rental UNION SELECT rental_id FROM payment)
SELECT i.rental_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = i.rental_id) THEN 'no_rental'
            WHEN count(s.payment_id) = 0 THEN 'unpaid' ELSE 'paid' END AS status,
       count(s.payment_id) AS payments, CAST(sum(s.amount) AS DECIMAL(22,2)) AS amount,
       (SELECT count(*) FROM payment p WHERE p.rental_id IS NOT DISTINCT FROM i.rental_id) - count(s.payment_id)
         AS repeated_rows
FROM ids i LEFT JOIN single s ON s.rental_id IS NOT DISTINCT FROM i.rental_id
GROUP BY i.rental_id
"""
