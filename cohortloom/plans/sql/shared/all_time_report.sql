-- uses: elapsed_rules, calendar_rules, all_time_members, referral_counts
-- The cohort report under both all-time rule sets.
WITH facts AS (
    SELECT 'elapsed' AS rules, * FROM elapsed_rules
    UNION ALL
    SELECT 'calendar', * FROM calendar_rules
),
bought AS (
    SELECT rules, customer_id, count(*) AS sales, sum(exact_revenue) AS spent,
           sum(exact_revenue - exact_cost) AS earned, list(DISTINCT months) AS offsets
    FROM facts
    WHERE months IS NOT NULL
    GROUP BY ALL
),
named AS (
    SELECT rules, customer_id, folded, spelling
    FROM facts SEMI JOIN bought USING (rules, customer_id)
    WHERE spelling IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rules, customer_id ORDER BY folded, spelling) = 1
),
people AS (
    FROM (SELECT unnest(['elapsed', 'calendar']) AS rules, * FROM all_time_members)
    LEFT JOIN bought USING (rules, customer_id)
    LEFT JOIN named USING (rules, customer_id)
    LEFT JOIN referral_counts ON root_id = customer_id
),
totals AS (
    SELECT rules, cohort_month, sum(spent) AS spent, sum(earned) AS earned,
           count_if(0 IN offsets) AS m0, count_if(1 IN offsets) AS m1,
           count_if(2 IN offsets) AS m2, count_if(3 IN offsets) AS m3
    FROM people
    WHERE sales > 0
    GROUP BY ALL
),
trend AS (
    -- Means are cut off at eight places in whole numbers, which can't change their cent.
    SELECT *,
           CAST(sum(spent) OVER recent * 100000000 AS HUGEINT) // count(*) OVER recent
               AS spent_mean,
           CAST(sum(earned) OVER recent * 100000000 AS HUGEINT) // count(*) OVER recent
               AS earned_mean
    FROM totals
    WINDOW recent AS (PARTITION BY rules ORDER BY cohort_month ROWS 2 PRECEDING)
),
grouped AS (
    SELECT rules, cohort_month, folded,
           ifnull(direct_refs, 0) AS direct_refs, ifnull(indirect_refs, 0) AS indirect_refs,
           min(spelling) AS campaign, CAST(count(sales) AS INT) AS customers,
           CAST(ifnull(sum(sales), 0) AS INT) AS orders
    FROM people
    GROUP BY ALL
)
SELECT rules, cohort_month, campaign, customers, orders,
       CAST(ifnull(spent, 0) AS DECIMAL(14, 2)) AS revenue,
       CAST(ifnull(earned, 0) AS DECIMAL(14, 2)) AS margin,
       CAST(CAST(spent_mean AS DECIMAL(28, 0)) * 0.00000001 AS DECIMAL(14, 2)) AS rev_ma3,
       CAST(CAST(earned_mean AS DECIMAL(28, 0)) * 0.00000001 AS DECIMAL(14, 2)) AS mar_ma3,
       CAST(ifnull(COLUMNS('^(m\d)$'), 0) AS INT) AS '\1', direct_refs, indirect_refs
FROM grouped LEFT JOIN trend USING (rules, cohort_month)
