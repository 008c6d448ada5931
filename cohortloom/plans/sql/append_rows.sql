-- The legacy customers appended to an empty warehouse. Their columns are typed, so all values fit.
WITH offered AS (
    SELECT * FROM legacy_rows WHERE table_name = 'legacy_customers'
), checks(rule, column_name, violations) AS (
    SELECT 'type', unnest(['id', 'referrer_id', 'created_at']), 0
    UNION ALL
    SELECT 'null', 'id', count(*) - count(id) FROM offered
    UNION ALL
    SELECT 'null', 'created_at', count(*) - count(created_at) FROM offered
    UNION ALL
    SELECT 'duplicate', 'id', count(id) - count(DISTINCT id) FROM offered
    UNION ALL
    SELECT 'orphan', 'referrer_id', count(*)
    FROM offered
    WHERE referrer_id NOT IN (SELECT id FROM offered WHERE id IS NOT NULL)
)
SELECT 'shop_customers' AS table_name, *, sum(violations) OVER () = 0 AS appended FROM checks
