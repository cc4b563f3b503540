-- uses: period_snapshot, farmers_per_centre, apply_contact_edits
SELECT s.hpc_plant_key, s.hpc_name, s.plant_name, s.plant_code, s.region, s.zone, c.hpr_name,
       c.mobile_no, round(s.mtd, 1) AS mtd, round(s.lm, 1) AS lm, round(s.lmtd, 1) AS lmtd,
       round(s.lymtd, 1) AS lymtd, s.yoy_growth_pct, s.mom_growth_pct,
       coalesce(f.distinct_farmers, 0) AS mtd_farmers, round(s.lm_farmers, 0) AS lm_farmers,
       round(s.mtd_avg_fat, 3) AS mtd_avg_fat, round(s.mtd_rate, 2) AS mtd_rate,
       round(s.mtd_payout, 0) AS mtd_payout
FROM period_snapshot s LEFT JOIN farmers_per_centre f USING (hpc_plant_key)
LEFT JOIN apply_contact_edits c USING (hpc_plant_key)
