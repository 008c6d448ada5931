-- uses: buyers
SELECT * EXCLUDE (earned) FROM buyers
