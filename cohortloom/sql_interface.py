"""Spark SQL interface that exposes tables as views and the cohort report as a table function.

After calling ``register``, a session can run queries such as::

    SELECT * FROM ltv_by_cohort(DATE '2025-01-01', DATE '2025-06-30')
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cohortloom.model import (
    CUSTOMERS,
    EVENTS,
    ORDER_ITEMS,
    ORDERS,
    PERSONS,
    PRODUCTS,
    TABLES,
)
from cohortloom.operators import access, attribution, cohorts, profiles, referrals
from cohortloom.rules import WINDOWED
from cohortloom.sources.tables import Tables, file_pattern, open_tables
from cohortloom.sources.warehouse import Warehouse

_REPORT_TABLES = {
    table.name for table in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, EVENTS)
}

# The function body must be SQL text, so it reimplements the steps of ``report.cohort_report`` that
# depend on the date window. Everything else comes from views built on the existing operators.
_REPORT_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION ltv_by_cohort(first_day DATE, last_day DATE) RETURNS TABLE
RETURN
WITH customer_months AS (
    SELECT customer_id, min(day_in_window) AS joined_on, count(sold_at) AS sales,
           sum(revenue) AS spent, sum(margin) AS earned,
           array(min(sold_at), max(sold_at)) AS outer_sales
    FROM (
        SELECT *, IF(date(created_at) BETWEEN first_day AND last_day, date(created_at), NULL)
                  AS day_in_window
        FROM ltv_order_facts
    )
    GROUP BY customer_id, trunc(created_at, 'month')
),
members AS (
    SELECT customer_id, trunc(joined_on, 'month') AS cohort_month, sales, spent, earned,
           transform(outer_sales, sale -> (
               12 * (year(sale) - year(joined_on)) + month(sale) - month(joined_on)
               + CASE WHEN sale >= joined_on THEN -int(day(sale) < day(joined_on))
                      ELSE int(day(sale) + int(sale > date(sale)) > day(joined_on)) END
           ) % 12) AS offsets
    FROM (
        SELECT customer_id, min(joined_on) AS joined_on, sum(sales) AS sales, sum(spent) AS spent,
               sum(earned) AS earned, flatten(collect_list(outer_sales)) AS outer_sales
        FROM customer_months
        GROUP BY customer_id
    )
    WHERE joined_on IS NOT NULL
),
trend AS (
    SELECT cohort_month, sum(spent) AS cohort_spent, sum(earned) AS cohort_earned,
           avg(sum(spent)) OVER recent AS mean_spent, avg(sum(earned)) OVER recent AS mean_earned,
           array(count_if(array_contains(offsets, 0)), count_if(array_contains(offsets, 1)),
                 count_if(array_contains(offsets, 2)), count_if(array_contains(offsets, 3)))
           AS returning
    FROM members
    WHERE sales > 0
    GROUP BY cohort_month
    WINDOW recent AS (ORDER BY cohort_month ROWS 2 PRECEDING)
)
SELECT cohort_month, credited AS campaign, int(buyers) AS customers, int(sales) AS orders,
       zeroifnull(cohort_spent)::decimal(14,2) AS revenue,
       zeroifnull(cohort_earned)::decimal(14,2) AS margin,
       mean_spent::decimal(14,2) AS rev_ma3, mean_earned::decimal(14,2) AS mar_ma3,
       int(zeroifnull(returning[0])) AS m0, int(zeroifnull(returning[1])) AS m1,
       int(zeroifnull(returning[2])) AS m2, int(zeroifnull(returning[3])) AS m3,
       direct AS direct_refs, indirect AS indirect_refs
FROM (
    SELECT cohort_month, IF(sales > 0, campaign, NULL) AS credited,
           zeroifnull(direct_refs) AS direct, zeroifnull(indirect_refs) AS indirect,
           count_if(sales > 0) AS buyers, sum(sales) AS sales
    FROM members LEFT JOIN ltv_customer_traits USING (customer_id)
    GROUP BY ALL
)
LEFT JOIN trend USING (cohort_month)
ORDER BY 1, 2 NULLS LAST, direct_refs, indirect_refs
"""


def register(spark: SparkSession, data_dir: str) -> None:
    """Register a temporary view for every table in a directory or warehouse.

    Also define the ``person_profile`` and ``scoped_events`` views and the ``ltv_by_cohort``
    function if their source tables exist. Nothing is computed until it is queried.
    """
    warehouse = Warehouse(spark, data_dir)
    tables = open_tables(spark, data_dir)
    views = {name: warehouse.read(name) for name in warehouse.table_names()}
    for name, table in TABLES.items():
        if warehouse.folder.exists(f"{name}.parquet"):
            views[name] = tables[table]
    if PERSONS.name in views:
        views["person_profile"] = profiles.select_public_profile(tables.persons)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    if EVENTS.name in views:
        access.create_scoped_view(spark, file_pattern(spark, data_dir, EVENTS))
    if _REPORT_TABLES <= views.keys():
        create_report_function(tables)


def create_report_function(tables: Tables) -> None:
    """Define the table function ``ltv_by_cohort(first_day, last_day)`` in the tables' session."""
    customer_attributes_df = (
        referrals.compute_referral_influence(tables.customers)
        .withColumnRenamed("root_id", "customer_id")
        .join(attribution.get_first_touches(tables.events), "customer_id", "left")
    )
    customer_attributes_df.createOrReplaceTempView("ltv_customer_traits")
    cohorts.get_all_order_facts(tables, WINDOWED.all_time()).createOrReplaceTempView(
        "ltv_order_facts"
    )
    customer_attributes_df.sparkSession.sql(_REPORT_FUNCTION_SQL)
