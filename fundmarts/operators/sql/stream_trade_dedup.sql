-- Each trade id's earliest delivery.
SELECT DISTINCT t.* FROM raw_trades t
WHERE t.loaded_at = (SELECT min(x.loaded_at) FROM raw_trades x WHERE x.trade_id = t.trade_id)
