-- uses: read_events
SELECT id, has_campaign_key, campaign, campaign_literal, campaign_scalar FROM read_events
