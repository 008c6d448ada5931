-- uses: window_sales
FROM window_sales
