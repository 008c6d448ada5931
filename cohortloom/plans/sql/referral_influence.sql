-- uses: referral_counts
FROM referral_counts
