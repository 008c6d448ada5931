-- uses: retention_cells
SELECT cohort_month, CAST(count(*) AS INT) AS points,
       exp(regr_intercept(ln(rate), ln(age))) AS rate_month_1,
       rate_month_1 * pow(24, regr_slope(ln(rate), ln(age))) AS rate_month_24
FROM retention_cells
WHERE age >= 1 AND rate > 0
GROUP BY cohort_month
HAVING points >= 3
