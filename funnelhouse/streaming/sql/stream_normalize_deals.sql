-- uses: good_deal_rows
SELECT * FROM good_deal_rows QUALIFY seq = max(seq) OVER (PARTITION BY id)
