-- uses: order_totals, all_time_members, read_events
-- The sales and campaign names of the elapsed rule set, as input for all_time_report.
SELECT customer_id, exact_revenue, exact_cost,
       12 * year(age(created_at, first_order_at)) + month(age(created_at, first_order_at)) AS months
FROM shop_orders JOIN order_totals ON id = order_id JOIN all_time_members USING (customer_id)
WHERE strip_accents(lower(status)) = 'paid'
UNION ALL BY NAME
SELECT customer_id, campaign_literal AS spelling, strip_accents(lower(spelling)) AS folded
FROM read_events
