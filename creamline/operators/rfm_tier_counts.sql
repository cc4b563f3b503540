-- uses: farmer_rfm
SELECT tier, count(*) AS farmers FROM farmer_rfm GROUP BY tier
