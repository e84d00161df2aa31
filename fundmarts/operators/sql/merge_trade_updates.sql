-- Current trades: each trade id's delivery with the greatest load time.
SELECT DISTINCT t.* FROM raw_trades t
WHERE t.loaded_at = (SELECT max(x.loaded_at) FROM raw_trades x WHERE x.trade_id = t.trade_id)
