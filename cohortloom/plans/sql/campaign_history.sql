-- uses: periods
FROM periods
