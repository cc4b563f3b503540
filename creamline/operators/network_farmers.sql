-- uses: monthly_farmer_summary
WITH f AS (SELECT *, yr * 100 + mth AS ym FROM monthly_farmer_summary
           WHERE farmer_code_seq IS NOT NULL AND farmer_code_seq <> '9999'),
l AS (SELECT max(ym) AS latest FROM f),
p AS (SELECT max(ym) AS previous FROM f, l WHERE ym < l.latest)
SELECT l.latest::INT AS latest_ym, p.previous::INT AS previous_ym,
       (SELECT count(DISTINCT farmer_code) FROM f WHERE ym = l.latest) AS farmers,
       (SELECT count(DISTINCT farmer_code) FROM f WHERE ym = p.previous) AS lm_farmers
FROM l, p
