-- uses: farmer_rfm
SELECT count(*) FILTER (WHERE delivery_days < 10) AS farmers,
       (count(*) FILTER (WHERE delivery_days < 10) > 100)::INT AS alert
FROM farmer_rfm
