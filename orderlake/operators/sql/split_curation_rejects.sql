-- Raw rows curation drops, with every rule each breaks in rule order.
SELECT list_filter([
         CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
         CASE WHEN store_id IS NULL THEN 'missing_store_id' END,
         CASE WHEN price IS NULL OR price < 0 THEN 'bad_price' END,
         CASE WHEN ts IS NULL THEN 'bad_timestamp' END], lambda x: x IS NOT NULL) AS reasons,
       order_id, store_id, system, drink, quantity, price, "timestamp", customer_id, note,
       arrival_year, arrival_month, arrival_day, arrival_hour, source_file
FROM parsed
WHERE order_id IS NULL OR store_id IS NULL OR price IS NULL OR price < 0 OR ts IS NULL
