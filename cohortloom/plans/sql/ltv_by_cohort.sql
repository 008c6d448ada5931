-- uses: window_report
FROM window_report
