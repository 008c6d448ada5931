-- uses: order_totals, all_time_members, read_events
-- The sales and campaign names of the calendar rule set, as input for all_time_report.
SELECT customer_id, exact_revenue, exact_cost,
       date_diff('month', first_order_at, created_at) AS months
FROM shop_orders JOIN order_totals ON id = order_id JOIN all_time_members USING (customer_id)
WHERE rtrim(lower(status), ' ') = 'paid'
UNION ALL BY NAME
SELECT customer_id, campaign_scalar AS spelling, rtrim(lower(spelling), ' ') AS folded
FROM read_events
