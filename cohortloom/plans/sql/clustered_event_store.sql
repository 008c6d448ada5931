-- uses: read_events
SELECT shop_events.*, campaign FROM shop_events JOIN read_events USING (id)
