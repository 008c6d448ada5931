-- uses: buyers, window_members, attributed
SELECT customer_id, freq, recency_date, monetary, campaign
FROM buyers JOIN window_members USING (customer_id) LEFT JOIN attributed USING (customer_id)
