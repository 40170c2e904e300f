-- Classification rows whose asset is not in the dimension.
SELECT * FROM coin_classifications k WHERE NOT EXISTS (SELECT 1 FROM coins c WHERE c.coin_id = k.coin_id)
