-- uses: earliest_touches
FROM earliest_touches
