-- uses: good_deal_rows
WITH admitted AS (SELECT * EXCLUDE (seq) FROM good_deal_rows WHERE seq IS NULL)
SELECT * FROM admitted
UNION ALL BY NAME
SELECT * FROM stored_deals ANTI JOIN admitted USING (id)
